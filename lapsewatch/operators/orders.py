"""Per-customer order features: spend, frequency, where they buy and payment source.

Lines are aggregated by receipt, then by customer. Both steps use partial aggregation before the
shuffle, so a very large receipt or customer does not cause task skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.spec import FeatureSpec

RECEIPT_KEY = ("customer_id", "receipt_id")


def compute_receipt_totals(receipts: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Compute the amount, item quantity and line count per code for each receipt.

    A customer's lines without a receipt id form one group. `price` is already the line total, so
    it is not multiplied by the quantity.
    """
    return (
        receipts.filter("customer_id IS NOT NULL")
        .groupBy(*RECEIPT_KEY)
        .agg(
            F.expr("sum(price) AS amount"),
            F.expr("sum(item_qty) AS items"),
            *(
                F.expr(f"count_if({column} = {code}) AS {column}_{code}")
                for column, code in spec.line_codes
            ),
        )
    )


def compute_order_statistics(receipt_totals: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Aggregate `receipt_totals` (one row per receipt) into per-customer order features.

    Lines without a receipt id count toward the overall sums and code counts, but not as an order.
    """
    id_filter = "FILTER (WHERE receipt_id IS NOT NULL)"
    aggregates = [
        "CAST(sum(amount) AS DOUBLE) AS sum_orders",
        f"CAST(sum(amount) {id_filter} AS DOUBLE) AS numbered_amount",
        f"min(CAST(amount AS DOUBLE)) {id_filter} AS min_order",
        f"max(CAST(amount AS DOUBLE)) {id_filter} AS max_order",
        f"count(amount) {id_filter} AS count_orders",
        "sum(items) AS sum_item_qty",
        f"min(items) {id_filter} AS min_item_qty",
        f"avg(items) {id_filter} AS mean_item_qty",
        f"max(items) {id_filter} AS max_item_qty",
        *(
            f"sum({column}_{code}) AS {column}_{code}"
            for column, code in spec.line_codes
        ),
    ]
    order_stats = receipt_totals.groupBy("customer_id").agg(*map(F.expr, aggregates))
    return with_mean_order(order_stats).select("customer_id", *spec.order_features)


def with_mean_order(order_stats: DataFrame) -> DataFrame:
    """Add `mean_order`, clamped to [`min_order`, `max_order`] to guard against rounding error."""
    mean_order = "greatest(min_order, least(max_order, try_divide(numbered_amount, count_orders)))"
    return order_stats.withColumn("mean_order", F.expr(mean_order))


def order_features(
    accounts: DataFrame, receipts: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Return each account's order features; all are null, even counts, if it has no purchases."""
    order_stats = compute_order_statistics(compute_receipt_totals(receipts, spec), spec)
    return accounts.select("customer_id").join(order_stats, "customer_id", "left")


def get_order_times(receipts: DataFrame) -> DataFrame:
    """Return each order's earliest line timestamp as `ordered_at`, skipping null keys and dates."""
    return (
        receipts.dropna(subset=[*RECEIPT_KEY, "signal_date"])
        .groupBy(*RECEIPT_KEY)
        .agg(F.min("signal_date").alias("ordered_at"))
    )
