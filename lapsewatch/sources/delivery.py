"""Readers for raw deliveries: four folders of headerless, unquoted, tab-separated part files.

A data directory contains a delivery either as raw files or archived line by line in the
`export_lines` table. Both are read into the same schema:

    line_id     unique line ID, increasing in delivery order within a folder
    folder      the feed that the line belongs to
    file_name   the file path relative to that folder
    line_text   the line without its terminator

For raw files, delivery order is file name order, and the last ten digits of `line_id` are the
1-based line number within the file.
"""

import fnmatch
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapsewatch import schemas
from lapsewatch.runtime import broadcast_if_small, materialize
from lapsewatch.sources.filesystem import FileSystem
from lapsewatch.sources.pace import TriggerConfig
from lapsewatch.sources.tables import ShopTables

ARCHIVE_TABLE = "export_lines"
NULL_TOKEN = r"\N"
IDS_PER_FILE = 10**10

# Split on line feeds only, so carriage returns embedded in free text are preserved.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


@dataclass(frozen=True)
class Feed:
    """Ingestion settings for one folder of a delivery.

    Attributes:
        folder: folder name within the delivery.
        table: target table; fields map to its columns by position.
        file_pattern: glob that file names must match.
        null_token: string parsed as null, in addition to the empty field.
        key: non-null deduplication key; the last delivered line is kept for each value.
        max_rejected_share: maximum fraction of rejected lines; above it, a load fails unpublished.
        date_formats: accepted date formats, such as "dd/MM/yyyy". The first that parses to a
            valid date is used. If empty, only "yyyy-MM-dd" is accepted.
    """

    folder: str
    table: str
    file_pattern: str = "0*"
    null_token: str = NULL_TOKEN
    key: str | None = None
    max_rejected_share: float = 1.0
    date_formats: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return schemas.TABLES[self.table]

    def reads_file(self) -> Column:
        """Return a predicate matching this feed's files, excluding hidden files and subfolders."""
        name_regex = rf"^(?![_.])(?=[^/]*\z){fnmatch.translate(self.file_pattern)}"
        return (F.col("folder") == self.folder) & F.col("file_name").rlike(name_regex)


CUSTOMER_FEED = Feed("customer", "customer_accounts", key="customer_id")
RECEIPT_FEED = Feed("receipts", "receipt_lines")
RETURN_FEED = Feed("returns", "return_lines")
SESSION_FEED = Feed("websessions", "web_sessions", file_pattern="*")

PURCHASE_FEEDS = (CUSTOMER_FEED, RECEIPT_FEED, RETURN_FEED)
FEEDS = (*PURCHASE_FEEDS, SESSION_FEED)


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read lines from the files that match `feed`. Other files are never opened."""
    tables = ShopTables(spark, data_dir)
    if tables.has(ARCHIVE_TABLE):
        lines = tables.read(ARCHIVE_TABLE)
    else:
        text_df = spark.read.text(f"{data_dir}/{feed.folder}", **_TEXT_OPTIONS)
        lines = _add_file_location(text_df, FileSystem(spark, data_dir).depth(data_dir))
    return add_line_ids(lines.filter(feed.reads_file()))


def read_all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read lines from every folder of a delivery, including those with no configured feed."""
    tables = ShopTables(spark, data_dir)
    if tables.has(ARCHIVE_TABLE):
        return tables.read(ARCHIVE_TABLE)
    text_df = spark.read.text(data_dir, **_TEXT_OPTIONS)
    return add_line_ids(
        _add_file_location(text_df, FileSystem(spark, data_dir).depth(data_dir))
    )


def read_files(spark: SparkSession, path: str, file_pattern: str = "*") -> DataFrame:
    """Read lines from a file, or recursively from a directory's matching non-hidden files."""
    text_df = spark.read.text(path, pathGlobFilter=file_pattern, **_TEXT_OPTIONS)
    lines = _add_file_location(text_df, FileSystem(spark, path).depth(path) - 1)
    file_name = F.expr("if(file_name = '', folder, file_name)")
    return add_line_ids(lines.withColumn("file_name", file_name))


def describe_feed_source(spark: SparkSession, data_dir: str, feed: Feed) -> str:
    """Return a fingerprint of the feed's source path, file metadata and settings."""
    tables = ShopTables(spark, data_dir)
    path = (
        tables.path(ARCHIVE_TABLE)
        if tables.has(ARCHIVE_TABLE)
        else f"{data_dir}/{feed.folder}"
    )
    return f"{FileSystem(spark, data_dir).describe(path)} as {feed}"


def stream_delivery(
    spark: SparkSession, data_dir: str, trigger: TriggerConfig
) -> DataFrame:
    """Stream lines from all four feed folders. Pass each micro-batch through `add_line_ids`."""
    tables = ShopTables(spark, data_dir)
    if tables.has(ARCHIVE_TABLE):
        return tables.stream(ARCHIVE_TABLE, trigger)
    fs = FileSystem(spark, data_dir)
    if not fs.exists(data_dir):
        raise FileNotFoundError(f"{data_dir} does not exist")
    folders = ",".join(feed.folder for feed in FEEDS)
    reader = spark.readStream.option("maxFilesPerTrigger", trigger.files_per_batch)
    return _add_file_location(
        reader.text(f"{data_dir}/{{{folders}}}", **_TEXT_OPTIONS), fs.depth(data_dir)
    )


def add_line_ids(lines: DataFrame, file_offset: int = 0) -> DataFrame:
    """Add `line_id` to raw file lines, numbering their files after `file_offset` earlier files.

    A first pass counts the lines in each input split, which avoids shuffling the text or numbering
    each file in a single task. The IDs do not depend on the split size.
    """
    if "line_id" in lines.columns:
        return lines
    file_cols = ["folder", "file_name"]
    split_cols = ["folder", "file_name", "block_start"]
    indexed_lines = lines.withColumn("place", F.monotonically_increasing_id())
    # Feeds are read separately, so encode the feed in the file number's last digit for uniqueness.
    feed_digit = F.array_position(
        F.lit([feed.folder for feed in FEEDS]), F.col("folder")
    )
    file_number = (
        10 * (file_offset + F.dense_rank().over(Window.orderBy(*file_cols)))
        + feed_digit
    )
    last_line = F.sum("lines").over(
        Window.partitionBy(*file_cols).orderBy("block_start")
    )
    offsets = (
        indexed_lines.groupBy(*split_cols)
        .agg(F.count("*").alias("lines"), F.max("place").alias("last_place"))
        .withColumn(
            "shift", file_number * IDS_PER_FILE + last_line - F.col("last_place")
        )
        .select(*split_cols, "shift")
    )
    return indexed_lines.join(
        broadcast_if_small(materialize(offsets)), split_cols, "left"
    ).selectExpr("place + shift AS line_id", *file_cols, "line_text")


def _add_file_location(text_df: DataFrame, depth: int) -> DataFrame:
    """Add folder and file columns to a text scan, relative to a base path `depth` levels deep."""
    # This is evaluated for every row, so count slashes instead of matching a regex.
    url = "_metadata.file_path"
    levels = f"{depth + 2} + if(contains({url}, '://'), 2, 0)"
    folder_url = f"substring_index({url}, '/', {levels})"

    def url_decode(expr: str) -> str:
        return (
            f"if(contains({url}, '%'), url_decode(replace({expr}, '+', '%2B')), {expr})"
        )

    return text_df.selectExpr(
        url_decode(f"substring_index({folder_url}, '/', -1)") + " AS folder",
        url_decode(f"substring({url}, length({folder_url}) + 2)") + " AS file_name",
        "_metadata.file_block_start AS block_start",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )
