"""Web analytics: conversion funnel, pre-purchase browsing, active customers and activity spells."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.dates import day_interval, start_of_day
from lapsewatch.operators.accounts import labelled_accounts
from lapsewatch.operators.orders import RECEIPT_KEY, get_order_times
from lapsewatch.operators.running import with_skew_aware_running_totals
from lapsewatch.operators.skew import hot_keys
from lapsewatch.runtime import shuffle_partitions

ACTIVE_WINDOWS = (1, 7, 30)
SPELL_GAP_DAYS = 30

# 2^14 registers give distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14

_FUNNEL_STAGES = {
    "viewed": "product_view_count > 0",
    "saved": "products_saved_for_later_from_product_page_count > 0"
    " OR products_saved_for_later_from_category_page_count > 0",
    "bagged": "products_added_to_bag_count > 0",
    "purchased": "products_purchased_total_count > 0",
    "abandoned": "products_added_to_bag_count > 0"
    " AND coalesce(products_purchased_total_count, 0) <= 0",
}


def browsing_funnel(accounts: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count sessions at each funnel stage (product view to purchase) by month, site and label."""
    count_columns = ["sessions", *_FUNNEL_STAGES]
    return (
        sessions.filter("start_time IS NOT NULL")
        .groupBy(
            "customer_id", F.expr("trunc(start_time, 'month') AS month_start"), "site"
        )
        .agg(
            F.expr("count(*) AS sessions"),
            *(
                F.expr(f"count_if({predicate}) AS {stage}")
                for stage, predicate in _FUNNEL_STAGES.items()
            ),
        )
        .join(labelled_accounts(accounts), "customer_id")
        .groupBy("month_start", "site", "label")
        .agg(
            F.expr("count(*) AS customers"),
            *(F.expr(f"sum({c}) AS {c}") for c in count_columns),
        )
        .selectExpr(
            "month_start",
            "site",
            "label",
            "sessions",
            "customers",
            *_FUNNEL_STAGES,
            "purchased / sessions AS conversion",
        )
    )


def browsing_before_purchase(
    receipts: DataFrame, sessions: DataFrame, lookback_days: int = 7
) -> DataFrame:
    """Compute each order's lookback browsing totals and the latest session as of the order time.

    To avoid a range join, orders and sessions are unioned into one timeline per customer. Each
    order subtracts the running totals just before its lookback window from those just after it.
    """
    start_edge, session_edge, end_edge = -1, 0, 1
    session_events = sessions.dropna(subset=["customer_id", "start_time"]).selectExpr(
        "customer_id",
        "start_time AS moment",
        f"{session_edge} AS edge",
        "1 AS visits",
        "product_view_count AS views",
        "start_time AS visited_at",
    )
    boundary_events = get_order_times(receipts).selectExpr(
        *RECEIPT_KEY,
        f"""stack(2, ordered_at - INTERVAL {lookback_days:d} DAYS, {start_edge}, ordered_at, {end_edge})
            AS (moment, edge)""",
    )
    customer_ids = (
        sessions.select("customer_id").union(receipts.select("customer_id")).dropna()
    )
    timeline = with_skew_aware_running_totals(
        session_events.unionByName(boundary_events, allowMissingColumns=True),
        ["customer_id"],
        ["moment", "edge"],
        hot_keys(customer_ids, ["customer_id"]),
        sums=["visits", "views"],
        maxima=["visited_at"],
    )
    return (
        timeline.filter(f"edge != {session_edge}")
        .groupBy(*RECEIPT_KEY)
        .agg(
            F.expr("max(moment) AS ordered_at"),
            F.expr(f"sum(edge * visits_before) AS sessions_{lookback_days}d"),
            F.expr(f"sum(edge * views_before) AS product_views_{lookback_days}d"),
            F.expr("max(visited_at_before) AS last_session_at"),
        )
    )


def estimate_active_customers(
    sessions: DataFrame, windows: Sequence[int] = ACTIVE_WINDOWS
) -> DataFrame:
    """Estimate distinct active customers over trailing N-day windows for each day with traffic.

    Sessions are aggregated into one HyperLogLog sketch per day, then unioned for each window.
    """
    daily_sketches = (
        sessions.dropna(subset=["customer_id", "start_time"])
        .groupBy(F.expr("CAST(start_time AS DATE) AS day"))
        .agg(
            F.expr("count(*) AS sessions"),
            F.expr(f"hll_sketch_agg(customer_id, {SKETCH_BITS}) AS visitors"),
        )
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {max(windows) - 1})) AS age"
        )
        .groupBy(F.expr("date_add(day, age) AS activity_date"))
        .agg(
            F.expr("sum(sessions) FILTER (WHERE age = 0) AS sessions"),
            *(
                F.expr(
                    f"hll_sketch_estimate(hll_union_agg(visitors) FILTER (WHERE age < {n}))"
                    f" AS active_{n}d"
                )
                for n in windows
            ),
        )
        .filter("sessions IS NOT NULL")
    )


def find_heavy_visitors(sessions: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find customers who account for at least `min_share` of all identified sessions.

    A frequent-items sketch yields at most 2 / `min_share` candidates, with no false negatives.
    A second pass counts only those candidates, which avoids shuffling every customer ID.
    """
    customer_ids = sessions.select("customer_id").dropna()
    # One task merges all sketches, so their number must not grow with the input splits.
    spark = sessions.sparkSession
    num_partitions = max(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    candidates = (
        customer_ids.coalesce(num_partitions)
        .freqItems(["customer_id"], min_share / 2)
        .first()[0]
    )
    customer_id = F.col("customer_id")
    return (
        customer_ids.groupBy(
            F.when(customer_id.isin(candidates), customer_id).alias("customer_id")
        )
        .agg(F.count("*").alias("estimated_sessions"))
        .selectExpr("*", "sum(estimated_sessions) OVER () AS total_sessions")
        .filter(
            f"customer_id IS NOT NULL AND estimated_sessions >= {min_share} * total_sessions"
        )
    )


def activity_periods(sessions: DataFrame, gap_days: int = SPELL_GAP_DAYS) -> DataFrame:
    """Compute each customer's first visit, last visit and session count per `gap_days` period.

    Periods are tumbling windows, so no gap within one is long enough to end a spell, and these
    aggregates are sufficient for `build_activity_spells`. Streaming input is supported:
    late-arriving sessions update their period.
    """
    return (
        sessions.dropna(subset=["customer_id", "start_time"])
        .groupBy(
            "customer_id",
            F.expr(
                f"floor(unix_date(CAST(start_time AS DATE)) / {gap_days:d}) AS period"
            ),
        )
        .agg(
            F.expr("min(start_time) AS first_visit"),
            F.expr("max(start_time) AS last_visit"),
            F.expr("count(*) AS sessions"),
        )
    )


def build_activity_spells(
    periods: DataFrame, as_of: date, gap_days: int = SPELL_GAP_DAYS
) -> DataFrame:
    """Sessionize `activity_periods` into spells separated by inactivity longer than `gap_days`.

    `came_back` marks a spell followed by another. `lapsed` marks a final spell that ended more
    than `gap_days` before `as_of`. The window functions process one row per customer and period.
    """
    period_window = Window.partitionBy("customer_id").orderBy("period")
    inactivity_gap = F.col("first_visit") - F.lag("last_visit").over(period_window)
    spells = (
        periods.withColumn("resumes", inactivity_gap > day_interval(gap_days))
        .withColumn("spell", F.count_if("resumes").over(period_window))
        .groupBy("customer_id", "spell")
        .agg(
            F.expr("min(first_visit) AS spell_start"),
            F.expr("max(last_visit) AS spell_end"),
            F.expr("sum(sessions) AS sessions"),
        )
    )
    is_inactive = F.col("spell_end") < start_of_day(as_of - timedelta(gap_days))
    return (
        spells.selectExpr(
            "*", "spell < max(spell) OVER (PARTITION BY customer_id) AS came_back"
        )
        .withColumn("lapsed", ~F.col("came_back") & is_inactive)
        .drop("spell")
    )
