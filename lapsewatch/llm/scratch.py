"""Intermediate tables materialized to shared storage, so they survive executor loss."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.runtime import new_temp_path

_WRITE_SETTINGS = {
    # Once a table is written, its upstream shuffle files are never read again.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join keys across tasks, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Tasks work on small slices anyway, and both the JVM and Python retain batch buffers.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


@contextmanager
def _temporary_spark_conf(
    spark: SparkSession, values: Mapping[str, str]
) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write `df` to a new Parquet directory and return a DataFrame that reads it back."""
    spark = df.sparkSession
    with _temporary_spark_conf(spark, _WRITE_SETTINGS):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as a new table in shared storage."""
    return write_table(df, new_temp_path(df.sparkSession, label))


class Scratch:
    """Temporary directory for one job's intermediate tables, deleted on exit.

    Adaptive query execution only optimizes a skewed join when both sides come directly from a
    shuffle, so operators materialize an aggregate here before joining it back to its source rows.
    """

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._folder = new_temp_path(spark, label)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        self._files.mkdirs(self._path)
        return self

    def __exit__(self, *_) -> None:
        self._files.delete(self._path, True)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        return write_table(df, f"{self._folder}/{next(self._numbers):03d}-{name}")
