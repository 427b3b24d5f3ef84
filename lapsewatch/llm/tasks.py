"""Utilities for running NumPy code on Arrow batches inside Spark tasks."""

import ctypes
import gc
import sys
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

# Process text in slices of this size so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 19

# glibc parameters: M_TRIM_THRESHOLD (-1) limits the freed memory a worker retains, and
# M_MMAP_THRESHOLD (-3) limits the size of allocations served from the heap.
_MALLOPT_SETTINGS = {-1: 1 << 28, -3: 1 << 25}

_PACKAGE = Path(__file__).resolve().parents[1]
_contexts_with_package: "weakref.WeakSet[SparkContext]" = weakref.WeakSet()


def _distribute_package(sc: SparkContext) -> None:
    """Ship this package to the executors once per context, unless it was loaded from an archive."""
    if sc in _contexts_with_package or not _PACKAGE.is_dir():
        return
    archive = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{_PACKAGE.name}-tasks.zip"
    )
    archive.parent.mkdir(exist_ok=True)
    with zipfile.ZipFile(archive, "w", strict_timestamps=False) as zip_file:
        for module in sorted(_PACKAGE.rglob("*.py")):
            zip_file.write(module, module.relative_to(_PACKAGE.parent))
    sc.addPyFile(str(archive))
    _contexts_with_package.add(sc)


def _release_memory() -> None:
    """Release unused memory to the OS, as reused workers would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def _configure_allocator() -> None:
    """Configure malloc to reuse freed memory for large arrays instead of requesting new pages."""
    if sys.platform == "linux" and (
        mallopt := getattr(ctypes.CDLL(None), "mallopt", None)
    ):
        for setting, size in _MALLOPT_SETTINGS.items():
            mallopt(setting, size)


@cache
def _freeze_worker_gc() -> None:
    """Exclude loaded library objects from the garbage collection a worker runs after each task."""
    gc.collect()
    gc.freeze()


def map_batches(
    rows: DataFrame,
    work: Callable[[Batches], Iterable[dict]],
    schema: str | StructType,
    keep_memory: bool = False,
) -> DataFrame:
    """Apply `work` to each partition's batches. It must yield dicts of columns matching `schema`.

    With `keep_memory`, a worker retains freed memory for its next task. This suits many short
    tasks of bounded size, which would otherwise each reallocate that memory from the OS.
    """
    spark = rows.sparkSession
    _distribute_package(spark.sparkContext)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(spark_schema, prefers_large_types=use_large_types)

    def process_partition(batches: Batches) -> Batches:
        if keep_memory:
            _configure_allocator()
        for columns in work(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        _freeze_worker_gc()
        if not keep_memory:
            _release_memory()

    return rows.mapInArrow(process_partition, spark_schema)


def map_texts(
    rows: DataFrame,
    column: str,
    work: Callable[[pa.Array], dict],
    added_schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the binary `column` with the `added_schema` columns, computed per slice by `work`."""
    passthrough_fields = [field for field in rows.schema if field.name != column]

    def process_partition(batches: Batches) -> Iterator[dict]:
        for batch in slice_batches(batches, column, slice_bytes):
            yield {
                field.name: batch[field.name] for field in passthrough_fields
            } | work(batch[column])

    return map_batches(
        rows,
        process_partition,
        StructType([*passthrough_fields, *StructType.fromDDL(added_schema)]),
    )


def slice_batches(
    batches: Batches, column: str, slice_bytes: int = SLICE_BYTES
) -> Batches:
    """Split batches into slices with about `slice_bytes` of `column`. Rows are never split."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).to_numpy().astype(np.int64)
        slice_ids = (np.cumsum(lengths) - lengths) // slice_bytes
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


class ArrayBuffer:
    """Buffers tuples of arrays for concatenation along their last axis."""

    def __init__(self) -> None:
        self._held: list[tuple[np.ndarray, ...]] = []
        self.size = 0

    def add(self, *arrays: np.ndarray) -> int:
        """Append a tuple of arrays and return the total buffered `size`."""
        self._held.append(arrays)
        self.size += arrays[0].shape[-1]
        return self.size

    def joined(self) -> list[np.ndarray]:
        """Return the concatenated arrays and clear the buffer."""
        buffered, self._held, self.size = self._held, [], 0
        return [np.concatenate(arrays, axis=-1) for arrays in zip(*buffered)]


def concat_in_chunks(
    array_tuples: Iterable[tuple[np.ndarray, ...]], min_size: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate array tuples along their last axis into chunks of at least `min_size` elements.

    The final chunk may be smaller.
    """
    buffer = ArrayBuffer()
    for arrays in array_tuples:
        if buffer.add(*arrays) >= min_size:
            yield buffer.joined()
    if buffer.size:
        yield buffer.joined()


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by the integer column `key` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def groups(batches: Batches, key: str) -> Batches:
    """Yield one batch per value of the integer column `key`. Input must be sorted by `key`."""
    for batch in rebatch_by_key(batches, key):
        _, starts = np.unique(batch[key].to_numpy(), return_index=True)
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)
