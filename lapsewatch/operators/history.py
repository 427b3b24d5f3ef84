"""Time-based features: snapshots, recency and purchase intervals."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.dates import interval_to_days, start_of_day, whole_days_until
from lapsewatch.functions.numbers import sum_money, null_to_zero
from lapsewatch.operators.orders import RECEIPT_KEY, get_order_times
from lapsewatch.operators.running import with_skew_aware_running_totals
from lapsewatch.operators.skew import HotKeys, hot_keys

RECENT_WINDOW_DAYS = (30, 90, 365)

SNAPSHOT_SCHEMA = (
    "snapshot_date date, customer_id bigint, sum_orders double, sum_item_qty bigint,"
    " count_orders bigint, return_count bigint, session_count bigint, mean_page_view_count double"
)


def feature_snapshots(
    accounts: DataFrame,
    receipts: DataFrame,
    returns: DataFrame,
    sessions: DataFrame,
    dates: Sequence[date],
) -> DataFrame:
    """Compute each account's main features as of the start of each day in `dates`.

    An account appears from the first date after its creation. Each activity row is assigned to the
    first snapshot that covers it, later snapshots use running sums, and those without new activity
    are forward-filled last. This avoids shuffling a copy of each row for every date.
    """
    dates = sorted(set(dates))
    if not dates:
        raise ValueError("at least one snapshot date is needed")

    def assign_snapshot(df: DataFrame, time_col: str, *measures: str) -> DataFrame:
        is_before = [f"{time_col} < TIMESTAMP_NTZ '{day}'" for day in dates]
        cases = " ".join(
            f"WHEN {cond} THEN {step}" for step, cond in enumerate(is_before)
        )
        eligible = df.filter(f"customer_id IS NOT NULL AND {is_before[-1]}")
        return eligible.selectExpr(
            "customer_id", f"CASE {cases} END AS step", *measures
        )

    event_dfs = [
        assign_snapshot(accounts, "date_created", "1 AS openings"),
        assign_snapshot(receipts, "signal_date", "price", "item_qty"),
        assign_snapshot(
            get_order_times(receipts.filter("price IS NOT NULL")),
            "ordered_at",
            "1 AS orders",
        ),
        assign_snapshot(
            returns.filter("return_id IS NOT NULL"), "signal_date", "1 AS returns"
        ),
        assign_snapshot(
            sessions,
            "start_time",
            "1 AS sessions",
            "page_view_count AS page_views",
            "CAST(page_view_count IS NOT NULL AS INT) AS measured_sessions",
        ),
    ]
    events = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), event_dfs)
    measures = events.drop("customer_id", "step").columns
    by_step = "OVER (PARTITION BY customer_id ORDER BY step)"
    dates_sql = ", ".join(f"DATE '{day}'" for day in dates)
    return (
        events.groupBy("customer_id", "step")
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in measures))
        .selectExpr(
            "customer_id",
            "step",
            f"lead(step, 1, {len(dates)}) {by_step} AS next_step",
            *(f"sum({name}) {by_step} AS {name}" for name in measures),
        )
        .filter("openings > 0")
        .selectExpr(
            f"explode(slice(array({dates_sql}), step + 1, next_step - step)) AS snapshot_date",
            "customer_id",
            "CAST(price AS DOUBLE) AS sum_orders",
            "item_qty AS sum_item_qty",
            "coalesce(orders, 0) AS count_orders",
            "coalesce(returns, 0) AS return_count",
            "coalesce(sessions, 0) AS session_count",
            "try_divide(page_views, measured_sessions) AS mean_page_view_count",
        )
    )


def compute_recent_activity(
    accounts: DataFrame,
    receipts: DataFrame,
    sessions: DataFrame,
    as_of: date,
    windows: Sequence[int] = RECENT_WINDOW_DAYS,
) -> DataFrame:
    """Compute each account's order and session recency, and orders, spend and sessions per window.

    An N-day window runs from N days before `as_of` (inclusive) to the start of `as_of` (exclusive).
    """
    cutoff = start_of_day(as_of)

    def in_window(time_col: str, days: int) -> Column:
        return F.col(time_col) >= start_of_day(as_of - timedelta(days))

    order_stats = (
        receipts.filter(F.col("signal_date") < cutoff)
        .groupBy(*RECEIPT_KEY)
        .agg(
            F.max("signal_date").alias("latest"),
            *(
                F.sum(F.when(in_window("signal_date", n), F.col("price"))).alias(
                    f"spend_{n}d"
                )
                for n in windows
            ),
        )
        .groupBy("customer_id")
        .agg(
            whole_days_until(F.max("latest"), as_of).alias("days_since_order"),
            *(sum_money(f"spend_{n}d").alias(f"spend_{n}d") for n in windows),
            *(
                F.count(F.when(in_window("latest", n), F.col("receipt_id"))).alias(
                    f"orders_{n}d"
                )
                for n in windows
            ),
        )
    )
    session_stats = (
        sessions.filter(F.col("start_time") < cutoff)
        .groupBy("customer_id")
        .agg(
            whole_days_until(F.max("start_time"), as_of).alias("days_since_session"),
            *(
                F.count_if(in_window("start_time", n)).alias(f"sessions_{n}d")
                for n in windows
            ),
        )
    )
    total_cols = [
        f"{metric}_{n}d" for n in windows for metric in ("orders", "spend", "sessions")
    ]
    return (
        accounts.join(order_stats, "customer_id", "left")
        .join(session_stats, "customer_id", "left")
        .select("customer_id", "days_since_order", "days_since_session", *total_cols)
        .fillna(0, subset=total_cols)
    )


def compute_purchase_gaps(
    accounts: DataFrame, receipts: DataFrame, as_of: date
) -> DataFrame:
    """Summarize the days between consecutive orders for accounts with at least two orders.

    A customer is `overdue` when the time since their last order exceeds their longest gap.
    """
    cutoff = start_of_day(as_of)
    orders, skewed_keys = _consecutive_orders(receipts, as_of)
    histogram = (
        orders.filter("ordered_at_before IS NOT NULL")
        .groupBy("customer_id", F.expr("ordered_at - ordered_at_before AS gap"))
        .agg(F.count("*").alias("times"), F.max("ordered_at").alias("last_order"))
    )
    ranked = with_skew_aware_running_totals(
        histogram, ["customer_id"], ["gap"], skewed_keys, sums=["times"]
    )
    ranked = ranked.withColumns(
        {
            "gap_days": interval_to_days(F.col("gap")),
            "gaps": F.col("times_total"),
            "gaps_up_to": F.col("times_before") + F.col("times"),
        }
    )
    mean_gap = interval_to_days(F.expr("sum(gap * times)")) / F.sum("times")
    gap_stats = ranked.groupBy("customer_id").agg(
        F.expr("sum(times) + 1 AS order_count"),
        F.expr("min(gap_days) AS min_gap_days"),
        F.expr(
            """(min(gap_days) FILTER (WHERE 2 * gaps_up_to >= gaps)
                + min(gap_days) FILTER (WHERE 2 * gaps_up_to > gaps)) / 2 AS median_gap_days"""
        ),
        mean_gap.alias("mean_gap_days"),
        F.expr("max(gap_days) AS max_gap_days"),
        (cutoff - F.max("last_order") > F.max("gap")).alias("overdue"),
    )
    return gap_stats.join(accounts.select("customer_id"), "customer_id")


def repurchase_survival(
    accounts: DataFrame, receipts: DataFrame, as_of: date
) -> DataFrame:
    """Estimate the Kaplan-Meier probability of no repeat order within `wait_days`, per tier.

    Each order starts an interval. A customer's last interval is right-censored (`still_open`) at
    `as_of`: it counts as at risk for its observed duration, not as a customer who never reorders.
    """
    orders, _ = _consecutive_orders(receipts, as_of)
    # A first order has no predecessor, so each customer has one null `wait_days` row, reused as the
    # censored interval. Grouping by whole days also bounds each customer's window partition size.
    intervals = orders.groupBy(
        "customer_id",
        F.expr("extract(DAY FROM ordered_at - ordered_at_before) AS wait_days"),
    ).agg(F.count("*").alias("waits"), F.max("ordered_at").alias("last_order"))
    days_since_order = whole_days_until(
        F.max("last_order").over(Window.partitionBy("customer_id")), as_of
    )
    by_tier = Window.partitionBy("premier")
    longest_first = by_tier.orderBy(F.desc("wait_days"))
    at_risk = F.sum(F.col("reordered") + F.col("still_open")).over(longest_first)
    survival = F.product(1 - F.col("reordered") / F.col("at_risk")).over(
        by_tier.orderBy("wait_days")
    )
    return (
        intervals.withColumn("is_open", F.isnull("wait_days"))
        .withColumn("wait_days", F.nvl("wait_days", days_since_order))
        .join(accounts.select("customer_id", "premier"), "customer_id")
        .groupBy("premier", "wait_days")
        .agg(
            F.expr("sum(if(is_open, 0, waits)) AS reordered"),
            F.expr("count_if(is_open) AS still_open"),
        )
        .select(
            "premier", "wait_days", at_risk.alias("at_risk"), "reordered", "still_open"
        )
        .withColumn("survival", survival)
    )


def _consecutive_orders(
    receipts: DataFrame, as_of: date
) -> tuple[DataFrame, HotKeys | None]:
    """Return the orders before `as_of` with `ordered_at_before`, and the skewed customer keys."""
    lines = receipts.filter(F.col("signal_date") < start_of_day(as_of))
    skewed_keys = hot_keys(lines, ["customer_id"])
    order_times = get_order_times(lines).drop("receipt_id")
    keys, order_by = ["customer_id"], ["ordered_at"]
    return (
        with_skew_aware_running_totals(
            order_times, keys, order_by, skewed_keys, maxima=order_by
        ),
        skewed_keys,
    )


def label_by_inactivity(
    examples: DataFrame, receipts: DataFrame, start: date, horizon_days: int
) -> DataFrame:
    """Relabel examples: 1 if the customer has no purchase in the `horizon_days` from `start`."""
    purchased_at = F.col("signal_date")
    end = start + timedelta(horizon_days)
    buyers = (
        receipts.filter(
            (purchased_at >= start_of_day(start)) & (purchased_at < start_of_day(end))
        )
        .select("customer_id")
        .distinct()
        .withColumn("bought", F.lit(1))
    )
    return (
        examples.join(buyers, "customer_id", "left")
        .withColumn("label", 1 - null_to_zero("bought"))
        .drop("bought")
    )
