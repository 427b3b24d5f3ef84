"""Incremental per-customer aggregates: exact sums, counts and min/max, updated by batch deltas.

A delta has the same columns as the aggregate it updates. `min_...` and `max_...` columns merge
by min and max, and all others are summed. Features are derived from the aggregates row by row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.orders import RECEIPT_KEY, with_mean_order
from lapsewatch.spec import FeatureSpec

_MEASURES = ("amount", "items")
_HAS_RECEIPT_ID_FILTER = "FILTER (WHERE receipt_id IS NOT NULL)"

MIN_MAX_COLUMNS = [
    f"{agg_func}_{measure}" for measure in _MEASURES for agg_func in ("min", "max")
]
RETRACTED_MIN_MAX_COLUMNS = [f"{column}_vacated" for column in MIN_MAX_COLUMNS]

# SQL predicate: true if a merged order min or max equals a receipt total that has since changed.
HAS_STALE_MIN_MAX = f"coalesce({' OR '.join(map('{} = {}'.format, MIN_MAX_COLUMNS, RETRACTED_MIN_MAX_COLUMNS))}, false)"


def merge_aggregates(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    def build_merge_expr(name: str, dtype: str) -> str:
        agg_func = name[:3] if name.startswith(("min_", "max_")) else "sum"
        return f"CAST({agg_func}({name}) AS {dtype}) AS {name}"

    agg_exprs = (
        build_merge_expr(name, dtype)
        for name, dtype in deltas.dtypes
        if name != "customer_id"
    )
    combined = deltas.unionByName(stored, allowMissingColumns=True)
    return combined.groupBy("customer_id").agg(*map(F.expr, agg_exprs))


def compute_order_deltas(
    incoming: DataFrame, existing: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Compute per-customer order deltas from `incoming` and `existing` totals of the same receipts.

    Both inputs come from `compute_receipt_totals`. A late-arriving line changes its receipt's
    total, but a min or max cannot retract the old value. `RETRACTED_MIN_MAX_COLUMNS` hold the
    lowest previous total that increased and the highest that decreased.
    """
    code_columns = [f"{column}_{code}" for column, code in spec.line_codes]
    receipt_exprs = [
        f"sum({name}) FILTER (WHERE is_new) AS {name}" for name in code_columns
    ]
    customer_exprs = [f"sum({name}) AS {name}" for name in code_columns]
    for name in _MEASURES:
        receipt_exprs += [
            f"sum({name}) AS {name}",
            f"sum({name}) FILTER (WHERE is_new) AS added_{name}",
            f"sum({name}) FILTER (WHERE NOT is_new) AS old_{name}",
        ]
        customer_exprs += [
            f"sum(added_{name}) AS total_{name}",
            f"sum(added_{name}) {_HAS_RECEIPT_ID_FILTER} AS numbered_{name}",
            f"count({name}) {_HAS_RECEIPT_ID_FILTER} - count(old_{name}) AS orders_with_{name}",
            f"min({name}) {_HAS_RECEIPT_ID_FILTER} AS min_{name}",
            f"max({name}) {_HAS_RECEIPT_ID_FILTER} AS max_{name}",
            f"min(old_{name}) FILTER (WHERE {name} > old_{name}) AS min_{name}_vacated",
            f"max(old_{name}) FILTER (WHERE {name} < old_{name}) AS max_{name}_vacated",
        ]
    receipts = (
        _union_with_new_flag(incoming, existing)
        .groupBy(*RECEIPT_KEY)
        .agg(*map(F.expr, receipt_exprs))
    )
    return receipts.groupBy("customer_id").agg(*map(F.expr, customer_exprs))


def compute_order_min_max(partial_totals: DataFrame) -> DataFrame:
    """Compute `MIN_MAX_COLUMNS` per customer from every batch's `compute_receipt_totals` output."""
    return (
        partial_totals.filter("receipt_id IS NOT NULL")
        .groupBy(*RECEIPT_KEY)
        .agg(*(F.sum(name).alias(name) for name in _MEASURES))
        .groupBy("customer_id")
        .agg(
            *(
                F.expr("{}({})".format(*name.split("_"))).alias(name)
                for name in MIN_MAX_COLUMNS
            )
        )
    )


def finalize_order_statistics(aggregates: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Derive the output of `orders.compute_order_statistics` from incremental aggregates."""
    order_stats = aggregates.selectExpr(
        "customer_id",
        "CAST(total_amount AS DOUBLE) AS sum_orders",
        "CAST(numbered_amount AS DOUBLE) AS numbered_amount",
        "CAST(min_amount AS DOUBLE) AS min_order",
        "CAST(max_amount AS DOUBLE) AS max_order",
        "orders_with_amount AS count_orders",
        "total_items AS sum_item_qty",
        "min_items AS min_item_qty",
        "try_divide(numbered_items, orders_with_items) AS mean_item_qty",
        "max_items AS max_item_qty",
        *(f"{column}_{code}" for column, code in spec.line_codes),
    )
    return with_mean_order(order_stats).select("customer_id", *spec.order_features)


def find_newly_returned_receipts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Find receipts that get their first purchase-return match in the incoming batch.

    Both inputs come from `returns.select_matchable_lines`.
    """
    return (
        _union_with_new_flag(incoming, existing)
        .groupBy(*RECEIPT_KEY, "product_id")
        .agg(
            F.expr("any(is_return) AND any(NOT is_return) AS matches"),
            F.expr(
                "any(is_return AND NOT is_new) AND any(NOT (is_return OR is_new)) AS matched"
            ),
        )
        .filter("matches")
        .groupBy(*RECEIPT_KEY)
        .agg(F.expr("any(matched) AS matched"))
        .filter("NOT matched")
        .select(*RECEIPT_KEY)
    )


def compute_session_deltas(sessions: DataFrame, spec: FeatureSpec) -> DataFrame:
    agg_exprs = ["count(*) AS session_count"]
    for counter in spec.counters:
        agg_exprs += [
            f"{f}({counter}) AS {f}_{counter}" for f in ("min", "max", "sum", "count")
        ]
        agg_exprs.append(f"count_if({counter} != 0) AS nonzero_{counter}")
    identified_sessions = sessions.filter("customer_id IS NOT NULL")
    return identified_sessions.groupBy("customer_id").agg(*map(F.expr, agg_exprs))


def finalize_session_statistics(aggregates: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Derive the output of `sessions.compute_session_statistics` from incremental aggregates."""
    session_stats = aggregates.selectExpr(
        "*",
        *(f"try_divide(sum_{c}, count_{c}) AS mean_{c}" for c in spec.counters),
        *(f"nonzero_{c} / session_count AS p_not0_{c}" for c in spec.counters),
    )
    return session_stats.select("customer_id", *spec.session_features)


def _union_with_new_flag(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    new = incoming.withColumn("is_new", F.lit(True))
    old = existing.withColumn("is_new", F.lit(False))
    return new.unionByName(old)
