"""Tests that input tables return the same rows regardless of partition layout."""

import pytest

from lapsewatch import schemas
from lapsewatch.queries.catalog import QUERIES
from lapsewatch.sources.pace import TriggerConfig
from lapsewatch.sources.stored import StoredTable
from lapsewatch.sources.tables import ShopTables
from lapsewatch.streaming.runner import start
from tests.support import assert_same_rows, run_duckdb_query, get_reference_sql

# These tables are partitioned by a schema column in addition to the undeclared `landed` column.
PARTITION_COLUMNS = {"receipt_lines": ["division_id"], "past_scores": ["prediction"]}


@pytest.fixture(scope="module")
def partitioned_dir(spark, awkward_dir, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("partitioned")
    for table in schemas.TABLES:
        df = ShopTables(spark, awkward_dir).read(table)
        # Alternate sorted rows between partitions so that duplicates span partitions.
        df = df.coalesce(1).sortWithinPartitions(*df.columns)
        df = df.selectExpr("*", "monotonically_increasing_id() % 2 AS landed")
        partition_columns = ["landed", *PARTITION_COLUMNS.get(table, [])]
        df.write.parquet(f"{data_dir}/{table}.parquet", partitionBy=partition_columns)
    return str(data_dir)


@pytest.mark.parametrize("table", schemas.TABLES)
def test_partitioned_batch_and_streaming_reads_match_unpartitioned(
    spark, awkward_dir, partitioned_dir, output_dir, table
):
    source = ShopTables(spark, partitioned_dir)
    sink = StoredTable(spark, output_dir)
    expected = run_duckdb_query(f"FROM {table}", awkward_dir)
    assert_same_rows(source.read(table), expected)
    assert_same_rows(
        start(
            source.stream(table, TriggerConfig()), sink, sink.add, TriggerConfig()
        ).finish(),
        expected,
    )


@pytest.mark.parametrize(
    "name", ["input_quality_report", "stream_daily_activity", "stream_return_matches"]
)
def test_finds_duplicates_and_matches_across_partitions(
    spark, awkward_dir, partitioned_dir, name
):
    expected = run_duckdb_query(get_reference_sql(name), awkward_dir)
    assert_same_rows(QUERIES[name](spark, partitioned_dir), expected)
