"""Batch and streaming readers for the typed input tables."""

from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch import schemas
from lapsewatch.sources.filesystem import FileSystem
from lapsewatch.sources.pace import TriggerConfig
from lapsewatch.sources.stored import StoredTable

# Output subdirectory for the tables loaded from raw files.
LOADED = "loaded"


class Shop(ABC):
    """Lazy access to the four source tables that features are built from."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read a table by its name in `schemas.TABLES`."""

    @property
    def accounts(self) -> DataFrame:
        return self.read("customer_accounts")

    @property
    def receipts(self) -> DataFrame:
        return self.read("receipt_lines")

    @property
    def returns(self) -> DataFrame:
        return self.read("return_lines")

    @property
    def sessions(self) -> DataFrame:
        return self.read("web_sessions")


@dataclass(frozen=True)
class ShopTables(Shop):
    """A data directory with one Parquet file or directory per table, read with declared schemas.

    Tables may use Hive-style `column=value` partitions, on columns inside or outside the schema.
    The output directory of a load or an account merge can also be used as a data directory.
    """

    spark: SparkSession
    data_dir: str

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def has(self, table: str) -> bool:
        return FileSystem(self.spark, self.data_dir).exists(self.path(table))

    def serves(self, table: str) -> bool:
        """Return whether the table is available, at its own Parquet path or as a job output."""
        return self.has(table) or self._stored(table) is not None

    def describe(self, table: str) -> str:
        """Return a fingerprint of the table's path and file metadata."""
        stored_table = self._stored(table)
        path = stored_table.latest_folder() if stored_table else self.path(table)
        return FileSystem(self.spark, self.data_dir).describe(path)

    def read(self, table: str) -> DataFrame:
        schema = schemas.TABLES[table]
        stored_table = self._stored(table)
        if not stored_table:
            return (
                self.spark.read.schema(schema)
                .parquet(self.path(table))
                .select(schema.names)
            )
        df = stored_table.read().filter("outcome IS DISTINCT FROM 'rejected'")
        if schema == schemas.ACCOUNTS and not stored_table.was_built_whole():
            # Streaming ingestion appends every delivery of an account; deduplicate to the latest.
            latest_account = F.max_by(
                F.struct(*schema.names), F.struct("line_id")
            ).alias("account")
            return df.groupBy("customer_id").agg(latest_account).select("account.*")
        return df.select(schema.names)

    def stream(self, table: str, trigger: TriggerConfig) -> DataFrame:
        """Read the table as a file stream, including files that arrive later."""
        schema = schemas.TABLES[table]
        path = self.path(table)
        reader = self.spark.readStream.schema(schema)
        reader = reader.option("maxFilesPerTrigger", trigger.files_per_batch)
        if stored_table := self._stored(table):
            df = reader.parquet(
                _accepted_rows_glob(stored_table, trigger), recursiveFileLookup=True
            )
        elif not self.has(table):
            raise FileNotFoundError(f"{path} does not exist")
        elif self._partition_columns(path) & set(schema.names):
            df = reader.option("basePath", path).parquet(path)
        else:
            # File streams require a directory or a glob; a glob can also match a single file.
            df = reader.parquet(self.path(f"{{{table}}}"), recursiveFileLookup=True)
        return df.select(schema.names)

    @property
    def scores(self) -> DataFrame:
        return self.read("past_scores")

    def _partition_columns(self, folder: str) -> set[str]:
        fs = FileSystem(self.spark, folder)
        for name in fs.names(folder):
            if "=" in name and fs.is_folder(f"{folder}/{name}"):
                return {
                    name.partition("=")[0],
                    *self._partition_columns(f"{folder}/{name}"),
                }
        return set()

    def _stored(self, table: str) -> StoredTable | None:
        """Return the fallback for a missing Parquet table: the merged output, else the loaded one."""
        if self.has(table):
            return None
        schema = f"{schemas.TABLES[table].toDDL()}, line_id bigint, outcome string"
        paths = (f"{self.data_dir}/{table}", f"{self.data_dir}/{LOADED}/{table}")
        candidates = (StoredTable(self.spark, path, schema=schema) for path in paths)
        return next(filter(StoredTable.exists, candidates), None)


def _accepted_rows_glob(table: StoredTable, trigger: TriggerConfig) -> str:
    """Return a glob for the accepted partitions in the live versions of a loaded table."""
    if trigger.interval:
        raise ValueError(
            "a stream cannot watch a loaded table; run it again after each load"
        )
    if table.was_built_whole() and len(table.origins()) > 1:
        raise ValueError(
            f"{table.path} was loaded anew, so a stream would count its rows twice"
        )
    versions = ",".join(folder.rpartition("/")[2] for folder in table.live_folders())
    return f"{table.path}/{{{versions}}}/outcome=accepted"
