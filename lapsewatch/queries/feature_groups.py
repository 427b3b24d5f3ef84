"""Queries for individual feature groups, for use when the full feature table is not needed.

Spark prunes unused columns, so `total_spend` never reads the quantity or division columns.
"""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import accounts, returns
from lapsewatch.queries.defaults import SPEC
from lapsewatch.queries.features import (
    order_features,
    profile_features,
    return_features,
    session_features,
)
from lapsewatch.sources.tables import ShopTables
from lapsewatch.spec import FeatureSpec


def encoded_accounts(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Return accounts with their raw attributes replaced by numeric encodings."""
    return accounts.profile_features(ShopTables(spark, data_dir).accounts, spec)


def binary_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's label: 1 if it churned, otherwise 0."""
    return _select_feature_group(profile_features(spark, data_dir), "label")


def premier_one_hot(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """One-hot encode the membership tier."""
    return _select_feature_group(profile_features(spark, data_dir, spec), "premier_.*")


def gender_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gender indicator columns based on exact matches to 'M' and 'F'."""
    return _select_feature_group(profile_features(spark, data_dir), "male|female")


def customer_age(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Compute age as the as-of year minus the year of birth."""
    return _select_feature_group(profile_features(spark, data_dir, spec), "age")


def tenure_days(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Return the number of whole days since each account was created."""
    return _select_feature_group(profile_features(spark, data_dir, spec), "tenure_days")


def total_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum receipt line prices per account."""
    return _select_feature_group(order_features(spark, data_dir), "sum_orders")


def order_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, mean and maximum order value per account."""
    return _select_feature_group(
        order_features(spark, data_dir), "(min|mean|max)_order"
    )


def order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count priced orders per account."""
    return _select_feature_group(order_features(spark, data_dir), "count_orders")


def total_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total quantity purchased per account."""
    return _select_feature_group(order_features(spark, data_dir), "sum_item_qty")


def basket_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's minimum, mean and maximum units per order."""
    return _select_feature_group(
        order_features(spark, data_dir), "(min|mean|max)_item_qty"
    )


def division_counts(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Count each account's receipt lines by product division."""
    return _select_feature_group(
        order_features(spark, data_dir, spec), "division_id_.*"
    )


def source_counts(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Count each account's receipt lines by payment source."""
    return _select_feature_group(order_features(spark, data_dir, spec), "source_id_.*")


def return_source_count(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Count each account's return lines by return source."""
    return _select_feature_group(_return_counts(spark, data_dir, spec), "source_id_.*")


def return_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's return total as a sum of IDs (legacy) and as a count (corrected)."""
    return _select_feature_group(_return_counts(spark, data_dir, SPEC), ".*sum_returns")


def receipts_with_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each account's receipts with at least one return."""
    return _select_feature_group(
        return_features(spark, data_dir), "receipts_with_returns"
    )


def items_per_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratios of units purchased to the legacy and corrected return totals."""
    return _select_feature_group(
        return_features(spark, data_dir), ".*ratio_items_returns"
    )


def spend_per_returned_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide spend and order count by the number of receipts with a return."""
    return _select_feature_group(
        return_features(spark, data_dir), ".*ratio_orders_returns"
    )


def zero_filled_return_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four return features that default to 0 instead of null when there is no data."""
    column_pattern = (
        "source_id_.*|sum_returns|ratio_items_returns|receipts_with_returns"
    )
    return _select_feature_group(return_features(spark, data_dir), column_pattern)


def session_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per account, excluding accounts with no sessions."""
    return _select_feature_group(session_features(spark, data_dir), "session_count")


def session_counter_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum, mean and maximum of each session counter."""
    return _select_feature_group(session_features(spark, data_dir), "(min|mean|max)_.*")


def session_nonzero_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of sessions in which each counter is nonzero."""
    return _select_feature_group(session_features(spark, data_dir), "p_not0_.*")


def _return_counts(spark: SparkSession, data_dir: str, spec: FeatureSpec) -> DataFrame:
    tables = ShopTables(spark, data_dir)
    counts_df = returns.compute_return_counts(tables.returns, spec)
    return returns.with_return_counts(tables.accounts.select("customer_id"), counts_df)


def _select_feature_group(df: DataFrame, names: str) -> DataFrame:
    return df.select("customer_id", df.colRegex(f"`{names}`"))
