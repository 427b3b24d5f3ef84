"""Streaming aggregations of web sessions: daily traffic per site and customer activity spells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.digests import row_digest
from lapsewatch.operators.traffic import SPELL_GAP_DAYS, activity_periods
from lapsewatch.plans.history import TimeOrderedRows
from lapsewatch.sources.pace import TriggerConfig
from lapsewatch.sources.stored import StoredTable
from lapsewatch.sources.tables import ShopTables
from lapsewatch.streaming.runner import (
    Stream,
    held,
    accumulate_totals,
    start,
    start_upserts,
)


def start_daily_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
) -> Stream:
    """Maintain daily traffic per site, ignoring redelivered sessions and including late ones.

    Sessions have no ID, so they are deduplicated on the SHA-256 digest of all their columns.
    """
    daily_table = StoredTable(
        spark, f"{output_dir}/daily_activity", key=["activity_date", "site"]
    )
    history = TimeOrderedRows(daily_table.state("seen_sessions"), "day")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not history.table.has_batch(batch_id):
            with held(batch.distinct()) as distinct_df:
                seen_digests_df = history.recall(distinct_df, ["digest"]).select(
                    "digest"
                )
                history.remember(
                    distinct_df.join(seen_digests_df, "digest", "left_anti"), batch_id
                )
        increments_df = (
            history.table.read_batch(batch_id)
            .groupBy(F.expr("date_from_unix_date(day) AS activity_date"), "site")
            .agg(
                F.expr("count(*) AS sessions"),
                F.expr("coalesce(sum(page_views), 0) AS page_views"),
                F.expr("coalesce(sum(units), 0) AS units_purchased"),
                F.expr("count_if(units > 0) AS buying_sessions"),
            )
        )
        daily_table.add(accumulate_totals(daily_table, increments_df), batch_id)

    sessions_df = ShopTables(spark, data_dir).stream("web_sessions", pace)
    session_metrics_df = sessions_df.filter("start_time IS NOT NULL").select(
        row_digest(sessions_df.schema).alias("digest"),
        F.expr("unix_date(to_date(start_time)) AS day"),
        "site",
        F.expr("page_view_count AS page_views"),
        F.expr("products_purchased_total_count AS units"),
    )
    return start(session_metrics_df, daily_table, process_batch, pace)


def start_activity_periods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    pace: TriggerConfig = TriggerConfig(),
    gap_days: int = SPELL_GAP_DAYS,
) -> Stream:
    """Maintain the activity periods table used by `operators.traffic.build_activity_spells`.

    A late session can merge two spells, but it only ever extends one period, so stored rows never
    need to be retracted. State is one row per customer and active period.
    """
    sessions_df = ShopTables(spark, data_dir).stream("web_sessions", pace)
    periods_table = StoredTable(
        spark, f"{output_dir}/activity_periods", key=["customer_id", "period"]
    )
    return start_upserts(activity_periods(sessions_df, gap_days), periods_table, pace)
