"""Queries that scan, ingest and build features directly from raw delivery files."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch import schemas
from lapsewatch.operators import inference, parsing
from lapsewatch.plans.features import (
    PURCHASE_TABLE,
    SESSION_TABLE,
    build_feature_tables,
)
from lapsewatch.plans.ingest import load_delivery, quarantine_delivery, upsert_accounts
from lapsewatch.plans.undeclared import load_lines_with_inferred_schema
from lapsewatch.queries.defaults import SPEC
from lapsewatch.runtime import new_temp_path
from lapsewatch.sources.delivery import (
    CUSTOMER_FEED,
    PURCHASE_FEEDS,
    RECEIPT_FEED,
    RETURN_FEED,
    SESSION_FEED,
    Feed,
    read_all_lines,
    read_feed,
)
from lapsewatch.spec import FeatureSpec


def scan_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines of the customer files into typed rows, including redelivered accounts."""
    return _scan(spark, data_dir, CUSTOMER_FEED)


def scan_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines of the numbered receipt files into typed rows without writing a table."""
    return _scan(spark, data_dir, RECEIPT_FEED)


def scan_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines of the numbered return files into typed rows, including duplicates."""
    return _scan(spark, data_dir, RETURN_FEED)


def scan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid lines of the session files into typed rows without writing a table."""
    return _scan(spark, data_dir, SESSION_FEED)


def scan_receipts_by_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all receipt lines, assigning column names by position and inferring their types."""
    lines = read_feed(spark, data_dir, RECEIPT_FEED)
    return inference.parse_with_inferred_types(lines, schemas.RECEIPTS.names)


def delivered_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the creation, purchase or return time of each valid line in the purchase feeds."""
    time_columns = ("date_created", "signal_date", "signal_date")
    feed_dfs = (
        _scan(spark, data_dir, feed).select(
            F.lit(feed.folder).alias("folder"),
            "line_id",
            F.col(column).alias("event_time"),
        )
        for feed, column in zip(PURCHASE_FEEDS, time_columns)
    )
    return reduce(DataFrame.unionByName, feed_dfs)


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, value type counts and inferred type of each purchase feed column."""
    feeds = [(feed, read_feed(spark, data_dir, feed)) for feed in PURCHASE_FEEDS]
    return inference.infer_column_types(feeds)


def ingest_customer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer files into a table, keeping the last delivered record per account."""
    return _ingest(spark, data_dir, CUSTOMER_FEED).select(
        *schemas.ACCOUNTS.names, "line_id"
    )


def ingest_receipt_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the numbered receipt files into a table and quarantine invalid lines."""
    return _ingest(spark, data_dir, RECEIPT_FEED)


def ingest_return_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the numbered return files, preserving free text and quarantining invalid lines."""
    return _ingest(spark, data_dir, RETURN_FEED)


def ingest_session_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all non-hidden session files into a table and quarantine invalid lines."""
    return _ingest(spark, data_dir, SESSION_FEED)


def load_undeclared_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each raw folder as a table with an inferred schema; return per-file column profiles."""
    return load_lines_with_inferred_schema(
        read_all_lines(spark, data_dir), new_temp_path(spark, "delivery")
    )


def quarantine_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected lines from all four feeds, with reasons, so they can be fixed upstream."""
    return quarantine_delivery(spark, data_dir, new_temp_path(spark, "delivery")).read()


def upsert_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered customer records into the stored accounts and return the result."""
    return upsert_accounts(spark, data_dir, new_temp_path(spark, "accounts")).read()


def purchase_features_from_files(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Publish purchase features from raw files and return the text export with row numbers."""
    output_dir = new_temp_path(spark, "features")
    store = build_feature_tables(
        spark, data_dir, output_dir, spec, [PURCHASE_TABLE], from_files=True
    )
    return store.read_numbered_export(PURCHASE_TABLE)


def session_features_from_files(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Publish session features from raw files as a table and a text export; return the table."""
    output_dir = new_temp_path(spark, "features")
    store = build_feature_tables(
        spark, data_dir, output_dir, spec, [SESSION_TABLE], from_files=True
    )
    return store.table(SESSION_TABLE).read()


def _scan(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return parsing.read_accepted(read_feed(spark, data_dir, feed), feed)


def _ingest(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    return load_delivery(
        spark, data_dir, new_temp_path(spark, "delivery"), [feed]
    ).read(feed.table)
