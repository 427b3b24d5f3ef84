"""Streaming ingestion of raw files, with a ledger of per-file load results."""

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators.parsing import rejected_lines
from lapsewatch.plans.ingest import LoadedDelivery, quarantine_table
from lapsewatch.runtime import run_concurrently
from lapsewatch.sources.delivery import FEEDS, Feed, add_line_ids, stream_delivery
from lapsewatch.sources.pace import TriggerConfig
from lapsewatch.sources.stored import StoredTable
from lapsewatch.streaming.runner import Stream, held, accumulate_totals, start


def start_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    feeds: Sequence[Feed] = FEEDS,
) -> Stream:
    """Append incoming lines to the typed tables or the quarantine, and update the ledger.

    The tables are append-only: an account delivered twice appears twice. Jobs that use the output
    directory as their data directory read only the latest record.
    """
    delivery = LoadedDelivery(spark, output_dir)
    quarantine = quarantine_table(spark, output_dir)
    ledger = StoredTable(
        spark, f"{output_dir}/ledger", key=["folder", "file_name", "is_read"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        file_offset = ledger.read().count() if ledger.exists() else 0
        with held(add_line_ids(batch_df, file_offset)) as lines:
            load_actions = [
                partial(delivery.append, lines, feed, batch_id) for feed in feeds
            ]
            rejected_dfs = map(rejected_lines, run_concurrently(spark, load_actions))
            quarantine.add(reduce(DataFrame.unionByName, rejected_dfs), batch_id)
            entries = _build_ledger_entries(
                lines, quarantine.read_batch(batch_id), feeds
            )
            ledger.add(accumulate_totals(ledger, entries), batch_id)
        quarantine.compact()

    return start(stream_delivery(spark, data_dir, pace), ledger, process_batch, pace)


def _build_ledger_entries(
    lines: DataFrame, rejected_df: DataFrame, feeds: Sequence[Feed]
) -> DataFrame:
    file_cols = ("folder", "file_name")
    return (
        lines.selectExpr(*file_cols, "false AS is_reject")
        .union(rejected_df.selectExpr(*file_cols, "true AS is_reject"))
        .groupBy(*file_cols)
        .agg(
            F.expr("count_if(NOT is_reject) AS total_lines"),
            F.expr("count_if(is_reject) AS rejected_lines"),
        )
        .withColumn("is_read", reduce(or_, (feed.reads_file() for feed in feeds)))
        .selectExpr(
            *file_cols,
            "is_read",
            "total_lines",
            "if(is_read, total_lines - rejected_lines, 0) AS accepted_lines",
            "rejected_lines",
        )
    )
