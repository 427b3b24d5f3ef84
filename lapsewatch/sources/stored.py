"""Versioned job outputs that reruns can replace and interrupted jobs cannot corrupt.

Every write goes to a new numbered subdirectory and is committed once its marker file exists:

    purchase_features/version=00000001-full/          a full snapshot
    purchase_features/version=00000002-part-batch7/   the rows inserted or updated by batch 7
    purchase_features/version=00000009-part-batch13-since2/   versions 2 to 8, compacted

Nothing is overwritten or deleted, so readers always see committed data, even during a write.
Each output supports a single writer at a time.
"""

import logging
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsewatch.sources.filesystem import FileSystem

WRITE_MODES = ("overwrite", "error", "ignore", "resume")
MAX_LIVE_VERSIONS = 24

_MARKER = "_FINISHED"
_VERSION_NAME = re.compile(
    r"version=(\d{8})-(full|part)(?:-batch(\d+))?(?:-since(\d+))?"
)

logger = logging.getLogger(__name__)


class Version(NamedTuple):
    """A version directory covering versions `since` to `number`. A full snapshot has `since` 0."""

    number: int
    since: int
    batch: int | None
    path: str


class VersionedFolder:
    """A versioned output in any format, such as a text export or a model.

    Each version records its origin: a fingerprint of the inputs and settings that produced it. The
    `origin` attribute is the default for versions written without one.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self.files = FileSystem(spark, path)
        self.origin = ""

    def exists(self) -> bool:
        return any(self._finished())

    def should_write(self, mode: str, origin: str) -> bool:
        """Return whether an output with the given `origin` should be written under `mode`.

        If the output exists, "overwrite" replaces it, "error" raises and "ignore" skips the write.
        "resume" skips the write only if the origin is unchanged.
        """
        if mode not in WRITE_MODES:
            raise ValueError(f"mode must be one of {WRITE_MODES}, not {mode!r}")
        if mode == "overwrite" or not self.exists():
            return True
        if mode == "error":
            raise FileExistsError(f"{self.path} already holds an output")
        if mode == "resume" and self.latest_origin() != origin:
            return True
        logger.info("Keeping the finished %s", self.path)
        return False

    @contextmanager
    def new_version(
        self,
        full: bool = True,
        batch: int | None = None,
        origin: str = "",
        since: int = 0,
    ) -> Iterator[str]:
        """Yield the path for a new version and commit it if the block succeeds."""
        number = max((version.number for version in self._versions()), default=0) + 1
        folder = f"{self.path}/version={number:08d}-{'full' if full else 'part'}"
        if batch is not None:
            folder += f"-batch{batch}"
        if since:
            folder += f"-since{since}"
        yield folder
        self.files.create(f"{folder}/{_MARKER}", origin or self.origin)
        logger.info("Stored %s", folder)

    def live_folders(self) -> list[str]:
        """Return the paths of committed versions that are not superseded, oldest first."""
        return [version.path for version in self._live()]

    def latest_folder(self) -> str:
        return self.live_folders()[-1]

    def latest_origin(self) -> str:
        return self.files.read(f"{self.latest_folder()}/{_MARKER}")

    def origins(self) -> list[str]:
        """Return the origins of all committed versions, oldest first."""
        return [
            self.files.read(f"{version.path}/{_MARKER}") for version in self._finished()
        ][::-1]

    def superseded_folders(self) -> list[str]:
        """Return the paths of superseded and aborted versions, which a retention job may delete."""
        live = self.live_folders()
        return sorted(
            {v.path for v in self._versions() if v.path < live[-1]}.difference(live)
        )

    def _versions(self) -> list[Version]:
        def parse_version(match: re.Match) -> Version:
            number, version_type, batch, since = match.groups()
            start = 0 if version_type == "full" else int(since or number)
            return Version(
                int(number), start, batch and int(batch), f"{self.path}/{match[0]}"
            )

        matches = map(_VERSION_NAME.fullmatch, self.files.names(self.path))
        return [parse_version(match) for match in matches if match]

    def _is_finished(self, version: Version) -> bool:
        return self.files.exists(f"{version.path}/{_MARKER}")

    def _finished(self) -> Iterator[Version]:
        """Iterate over committed versions, newest first. Commit markers are checked lazily."""
        return filter(self._is_finished, reversed(self._versions()))

    def _live(self) -> list[Version]:
        live: list[Version] = []
        for version in reversed(self._versions()):
            if (not live or version.number < live[-1].since) and self._is_finished(
                version
            ):
                live.append(version)
        if not live:
            raise FileNotFoundError(f"{self.path} holds no finished output")
        return live[::-1]


class StoredTable(VersionedFolder):
    """A versioned Parquet table that supports full overwrites and incremental writes.

    Args:
        key: key columns. If set, `add` upserts: a row replaces any earlier one with the same key.
        partition_by: column to partition each version by.
        schema: required only to read a partitioned table that may be empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: str | None = None,
        schema: StructType | str | None = None,
    ) -> None:
        super().__init__(spark, path)
        self.key = list(key)
        self.partition_by = partition_by
        self._schema = schema

    def state(self, name: str, key: Sequence[str] = ()) -> "StoredTable":
        """Return a state table for the job that maintains this table, stored under its path."""
        return StoredTable(self.spark, f"{self.path}/_state/{name}", key)

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1. Batches are applied in ascending order."""
        return next((v.batch for v in self._finished() if v.batch is not None), -1)

    def has_batch(self, batch: int) -> bool:
        return batch <= self.last_batch()

    def was_built_whole(self) -> bool:
        """Return whether the latest version was written by a non-incremental job (no batch ID)."""
        return next((version.batch is None for version in self._finished()), False)

    def replace(
        self, df: DataFrame, batch: int | None = None, origin: str = ""
    ) -> None:
        with self.new_version(full=True, batch=batch, origin=origin) as folder:
            self._write(df, folder)

    @contextmanager
    def replacing(
        self, df: DataFrame, origin: str = ""
    ) -> Iterator[tuple[DataFrame, str]]:
        """Write `df`, yield the staged DataFrame and its path, then commit the version.

        The block can validate the data or add an export or report. On error, nothing is committed.
        """
        with self.new_version(origin=origin) as folder:
            self._write(df, folder)
            yield self._scan([folder]).drop("version"), folder

    def add(self, df: DataFrame, batch: int) -> None:
        """Write one batch as an incremental version. Idempotent: replaying a batch is a no-op."""
        if not self.has_batch(batch):
            with self.new_version(full=False, batch=batch) as folder:
                self._write(df, folder)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Read the current rows, applying the optional `key_filter` before merging versions."""
        folders = self.live_folders()
        if key_filter or not self.key or len(folders) == 1:
            return self._merged(folders, key_filter)
        base = self._merged(folders[:1])
        updates = self._scan(folders[1:])
        join_condition = [base[name].eqNullSafe(updates[name]) for name in self.key]
        return base.join(updates, join_condition, "left_anti").unionByName(
            self._merged(folders[1:])
        )

    def read_batch(self, batch: int) -> DataFrame:
        """Read the rows that `add` wrote for the given batch."""
        batch_versions = (
            v for v in self._finished() if v.batch == batch and v.since == v.number
        )
        return self._merged([next(batch_versions).path])

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Merge the newest versions, applying `transform`, once `MAX_LIVE_VERSIONS` is exceeded.

        An older version is included only if it is at most twice their combined size, so each row
        is rewritten a logarithmic number of times and a large initial load is left untouched.
        """
        live = self._live()
        if len(live) <= MAX_LIVE_VERSIONS:
            return
        sizes = [self.files.size(version.path) for version in live]
        start_index = len(live) - 2
        while start_index and sizes[start_index - 1] <= 2 * sum(sizes[start_index:]):
            start_index -= 1
        df = transform(self._merged([version.path for version in live[start_index:]]))
        since = live[start_index].since if start_index else 0
        with self.new_version(
            not start_index, self.last_batch(), since=since
        ) as folder:
            self._write(df, folder)

    def _merged(
        self,
        folders: Sequence[str],
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        df = self._scan(folders)
        columns = df.drop("version").columns
        df = key_filter(df) if key_filter else df
        if not self.key or len(folders) == 1:
            return df.drop("version")
        latest_row = F.max_by(F.struct(*columns), "version").alias("row")
        return df.groupBy(*self.key).agg(latest_row).select("row.*")

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder, partitionBy=self.partition_by)
        self._schema = df.schema

    def _scan(self, folders: Iterable[str]) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path)
        if self._schema is not None:
            reader = reader.schema(self._schema)
        return reader.parquet(*folders)


class PartitionedTable(StoredTable):
    """A stored table that supports overwriting individual partitions."""

    def replace_partitions(
        self, df: DataFrame, partition_values: Iterable[object]
    ) -> None:
        """Overwrite the given partitions with `df`. Those with no rows in `df` become empty."""
        with self.new_version(full=False) as folder:
            self._write(df, folder)
            for value in partition_values:
                self.files.make_folder(f"{folder}/{self.partition_by}={value}")

    def live_folders(self) -> list[str]:
        """Return the paths of versions that hold the current data of at least one partition."""
        return sorted(set(self._holders().values()))

    def read(self) -> DataFrame:
        partition_paths = (
            f"{folder}/{name}" for name, folder in self._holders().items()
        )
        return self._scan(partition_paths).drop("version")

    def _holders(self) -> dict[str, str]:
        return {
            name: folder
            for folder in super().live_folders()
            for name in self.files.names(folder)
            if name.startswith(f"{self.partition_by}=")
        }
