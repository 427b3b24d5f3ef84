"""Compute return features and match return lines to their original purchases.

Three features have two variants. Existing models were trained on the legacy variant. The
corrected variant matches the feature name and does not depend on how return IDs are assigned:

    feature                legacy                         corrected
    sum_returns            sum of the return IDs          number of return lines with an ID
    ratio_items_returns    items bought / sum_returns     items bought / corrected_sum_returns
    ratio_orders_returns   spend / receipts with returns  orders / receipts with returns
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.numbers import sum_money, null_to_zero, ratio_or_zero
from lapsewatch.operators.accounts import of_known_customers
from lapsewatch.operators.narrowing import build_key_filter
from lapsewatch.operators.orders import RECEIPT_KEY
from lapsewatch.operators.skew import hot_keys, salted_join
from lapsewatch.runtime import run_concurrently, materialize
from lapsewatch.spec import FeatureSpec

LINE_KEY = (*RECEIPT_KEY, "product_code", "is_uncoded")


def with_line_key(lines: DataFrame) -> DataFrame:
    """Add the `LINE_KEY` join columns, which let null product IDs match each other.

    An equi-join on these columns can reuse the partitioning of an upstream aggregation, whereas
    a null-safe join on `product_id` cannot.
    """
    return lines.selectExpr(
        "*",
        "coalesce(product_id, 0) AS product_code",
        "product_id IS NULL AS is_uncoded",
    )


def compute_return_statistics(
    receipts: DataFrame, returns: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Return the `compute_return_counts` aggregates, including `receipts_with_returns`."""
    return compute_return_counts(
        returns, spec, find_returned_receipts(receipts, returns)
    )


def compute_return_counts(
    returns: DataFrame, spec: FeatureSpec, returned_receipts: DataFrame | None = None
) -> DataFrame:
    """Compute per-customer return counts and exact sums, and count `returned_receipts` if given."""
    df = returns.select("customer_id", "source_id", "return_id")
    agg_exprs = [
        *(
            f"count_if(source_id = {code}) AS source_id_{code}"
            for code in spec.return_sources
        ),
        # The sum of a shared account's return IDs overflows a 64-bit integer.
        "sum(CAST(return_id AS DECIMAL(28, 0))) AS sum_returns",
        "count(return_id) AS corrected_sum_returns",
    ]
    if returned_receipts is not None:
        df = df.unionByName(returned_receipts, allowMissingColumns=True)
        agg_exprs.append("count(receipt_id) AS receipts_with_returns")
    return df.groupBy("customer_id").agg(*map(F.expr, agg_exprs))


def select_matchable_lines(receipts: DataFrame, returns: DataFrame) -> DataFrame:
    """Union the keys of purchase and return lines eligible for matching, flagged by `is_return`."""
    keys = (*RECEIPT_KEY, "product_id")
    purchase_lines = receipts.selectExpr(*keys, "false AS is_return")
    return_lines = returns.filter("return_id IS NOT NULL").selectExpr(
        *keys, "true AS is_return"
    )
    return purchase_lines.union(return_lines).filter(
        "customer_id IS NOT NULL AND receipt_id IS NOT NULL"
    )


def find_returned_receipts(receipts: DataFrame, returns: DataFrame) -> DataFrame:
    """Find receipts with a product that the buyer returned under a non-null `return_id`.

    Null product IDs match each other. Aggregating the union of purchase and return lines avoids
    a join: no sort is needed, and duplicate lines are combined before the shuffle.
    """
    return (
        select_matchable_lines(receipts, returns)
        .groupBy(*RECEIPT_KEY, "product_id")
        .agg(F.expr("min(is_return) != max(is_return) AS has_both"))
        .filter("has_both")
        .select(*RECEIPT_KEY)
        .distinct()
    )


def with_return_counts(customers: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the `compute_return_counts` columns, defaulting to 0 for customers without returns."""
    count_columns = [name for name in counts.columns if name != "customer_id"]
    counts = counts.withColumn("sum_returns", F.col("sum_returns").cast("double"))
    joined = customers.join(counts, "customer_id", "left")
    return joined.withColumns({name: null_to_zero(name) for name in count_columns})


def with_return_features(order_features: DataFrame, statistics: DataFrame) -> DataFrame:
    """Add the legacy and corrected return features to a DataFrame that has the order features."""
    return with_return_counts(order_features, statistics).withColumns(
        {
            "ratio_items_returns": ratio_or_zero("sum_item_qty", "sum_returns"),
            "ratio_orders_returns": _per_returned_receipt("sum_orders"),
            "corrected_ratio_items_returns": ratio_or_zero(
                "sum_item_qty", "corrected_sum_returns"
            ),
            "corrected_ratio_orders_returns": _per_returned_receipt("count_orders"),
        }
    )


def match_returns(
    accounts: DataFrame, receipts: DataFrame, returns: DataFrame
) -> DataFrame:
    """Left join the purchase lines of known customers to their return lines."""
    purchase_lines = with_line_key(receipts).withColumnRenamed(
        "signal_date", "bought_at"
    )
    return_lines = with_line_key(returns.dropna(subset=RECEIPT_KEY)).selectExpr(
        *LINE_KEY,
        "true AS is_matched",
        "return_id",
        "item_qty AS returned_qty",
        "signal_date AS returned_at",
    )
    known_purchases, hot_purchase_keys, hot_return_keys = run_concurrently(
        receipts.sparkSession,
        [
            partial(of_known_customers, purchase_lines, accounts),
            partial(hot_keys, purchase_lines, LINE_KEY),
            partial(hot_keys, return_lines, LINE_KEY),
        ],
    )
    joined = salted_join(
        known_purchases,
        return_lines,
        LINE_KEY,
        "left",
        hot_left=hot_purchase_keys,
        hot_right=hot_return_keys,
    )
    return joined.selectExpr(
        "customer_id",
        "receipt_id",
        "product_id",
        "item_qty",
        "price",
        "bought_at",
        "is_matched IS NOT NULL AS is_matched",
        "return_id",
        "returned_qty",
        "returned_at",
    )


def unmatched_returns(
    accounts: DataFrame, receipts: DataFrame, returns: DataFrame
) -> DataFrame:
    """Find return lines with no matching purchase; `reason` identifies the first failed lookup."""
    return_lines = with_line_key(returns)
    purchase_lines = with_line_key(receipts.filter("receipt_id IS NOT NULL"))

    def with_match_flag(
        df: DataFrame, flag_column: str, lookup: DataFrame, keys: tuple[str, ...]
    ) -> DataFrame:
        lookup_keys = (
            lookup.select(*keys).distinct().withColumn(flag_column, F.lit(True))
        )
        return salted_join(
            df, lookup_keys, keys, "left", hot_left=hot_keys_by_key_set[keys]
        )

    key_sets = [("customer_id",), LINE_KEY, RECEIPT_KEY, ("receipt_id",)]
    hot_key_jobs = [partial(hot_keys, return_lines, keys) for keys in key_sets]
    hot_keys_by_key_set = dict(
        zip(key_sets, run_concurrently(returns.sparkSession, hot_key_jobs))
    )
    unmatched = materialize(
        return_lines.select(*LINE_KEY, "product_id", "return_id", "signal_date")
        .transform(with_match_flag, "has_account", accounts, ("customer_id",))
        .transform(with_match_flag, "was_bought", purchase_lines, LINE_KEY)
        .filter("has_account IS NULL OR was_bought IS NULL")
    )
    # Most returns match, so the remaining checks only need the receipts of the few unmatched ones.
    receipt_filter = build_key_filter(unmatched.select("receipt_id").distinct())
    receipt_owners = materialize(
        receipt_filter(purchase_lines.select(*RECEIPT_KEY)).distinct()
    )
    return (
        unmatched.transform(
            with_match_flag, "owns_receipt", receipt_owners, RECEIPT_KEY
        )
        .transform(with_match_flag, "has_receipt", receipt_owners, ("receipt_id",))
        .selectExpr(
            "customer_id",
            "receipt_id",
            "product_id",
            "return_id",
            "signal_date",
            """CASE WHEN has_account IS NULL THEN 'unknown_customer'
                    WHEN has_receipt IS NULL THEN 'unknown_receipt'
                    WHEN owns_receipt IS NULL THEN 'other_buyer'
                    ELSE 'product_not_on_receipt' END AS reason""",
        )
    )


def product_return_rates(receipts: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute lines sold, lines and value returned, and the top reason per non-null product ID."""
    keys = [*RECEIPT_KEY, "product_id"]
    sales_counts = (
        receipts.filter("product_id IS NOT NULL")
        .groupBy("product_id")
        .agg(F.count("*").alias("lines_sold"))
    )
    return_lines = returns.dropna(subset=[*keys, "return_id"])
    # Materialize once for both rates and reasons; this is the only shuffle of all receipt lines.
    matched = materialize(
        receipts.groupBy(*keys)
        .agg(F.count("*").alias("lines"), F.sum("price").alias("value"))
        .join(return_lines.select(*keys).distinct(), keys, "left_semi")
    )
    return_totals = matched.groupBy("product_id").agg(
        F.sum("lines").alias("lines_returned"),
        sum_money("value").alias("returned_value"),
    )

    return_reasons = return_lines.filter("return_reason != ''").select(
        *keys, "return_reason"
    )
    top_reasons = (
        salted_join(
            return_reasons,
            matched,
            keys,
            "left_semi",
            hot_left=hot_keys(return_lines, keys),
        )
        .groupBy("product_id", "return_reason")
        .count()
        .groupBy("product_id")
        .agg(
            F.expr(
                "min(struct(-count AS rarity, return_reason)).return_reason AS top_reason"
            )
        )
    )
    return (
        sales_counts.join(return_totals, "product_id", "left")
        .join(top_reasons, "product_id", "left")
        .fillna(0, subset=["lines_returned", "returned_value"])
        .selectExpr(
            "product_id",
            "lines_sold",
            "lines_returned",
            "lines_returned / lines_sold AS return_rate",
            "returned_value",
            "top_reason",
        )
    )


def _per_returned_receipt(numerator: str) -> Column:
    """Divide `numerator` by `receipts_with_returns`.

    For customers without returns, the result is 0, or null if the numerator is null or also 0.
    """
    return F.expr(
        f"""CASE WHEN receipts_with_returns != 0 THEN {numerator} / receipts_with_returns
                 WHEN {numerator} != 0 THEN 0D END"""
    )
