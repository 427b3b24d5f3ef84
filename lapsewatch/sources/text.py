"""TSV exports with a header, for consumers outside Spark. Nulls are written as empty fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsewatch.runtime import shuffle_partitions

_CSV_OPTIONS = {"sep": "\t", "header": True}

# Part numbers are padded to five digits, so name order matches numeric order only up to this limit.
MAX_SORTED_FILES = 100_000


def write_text(df: DataFrame, folder: str, sort_by: str | None = None) -> None:
    """Write TSV files to a new directory. `sort_by` sorts rows globally, in file name order."""
    if sort_by is not None:
        if shuffle_partitions(df.sparkSession) > MAX_SORTED_FILES:
            df = df.repartitionByRange(MAX_SORTED_FILES, sort_by).sortWithinPartitions(
                sort_by
            )
        else:
            df = df.orderBy(sort_by)
    df.write.csv(folder, **_CSV_OPTIONS)


def read_text(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a TSV export with the given schema, failing on malformed records."""
    return spark.read.csv(folder, schema, mode="FAILFAST", **_CSV_OPTIONS)


def export_sort_key() -> Column:
    """Return a sort key that orders `read_text` rows by file name, then position in the file."""
    return F.struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )
