"""Queries for feature tables and time-based features."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.functions.dates import month_starts
from lapsewatch.functions.labels import binary_churn_label
from lapsewatch.operators import (
    accounts,
    feature_table,
    history,
    orders,
    returns,
    sessions,
)
from lapsewatch.plans import refresh
from lapsewatch.plans.features import (
    PURCHASE_TABLE,
    SESSION_TABLE,
    FeatureStore,
    backfill_snapshots,
    build_feature_tables,
)
from lapsewatch.queries.defaults import SPEC
from lapsewatch.runtime import new_temp_path
from lapsewatch.sources.tables import ShopTables
from lapsewatch.spec import FeatureSpec


def profile_features(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Return each account's label, tier, gender, age and tenure as numeric columns."""
    profiles_df = accounts.profile_features(ShopTables(spark, data_dir).accounts, spec)
    return profiles_df.select(
        "customer_id", binary_churn_label(), *spec.profile_features
    )


def order_features(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Compute each account's order value, size, frequency, division and payment source features."""
    tables = ShopTables(spark, data_dir)
    return orders.order_features(tables.accounts, tables.receipts, spec)


def return_features(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Compute both the legacy and corrected return features for each account."""
    tables = ShopTables(spark, data_dir)
    features_df = returns.with_return_features(
        order_features(spark, data_dir, spec),
        returns.compute_return_statistics(tables.receipts, tables.returns, spec),
    )
    variant_cols = [
        replace(spec, corrected=corrected).return_features
        for corrected in (False, True)
    ]
    return features_df.select(
        "customer_id", *dict.fromkeys(variant_cols[0] + variant_cols[1])
    )


def session_features(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Compute the session count and counter statistics for each account with a session."""
    tables = ShopTables(spark, data_dir)
    return sessions.session_features(tables.accounts, tables.sessions, spec)


def customer_feature_table(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Return the churn label and all 69 features for each account with a session.

    `data_dir` may also be an output directory with both stored feature tables and no input tables.
    In that case, this query and downstream queries read the stored tables instead of the raw
    activity data. The stored tables must have been built with the same `spec`.
    """
    tables = ShopTables(spark, data_dir)
    store = FeatureStore(spark, data_dir)
    if not tables.has("customer_accounts") and store.is_complete():
        return store.combined(spec).select("customer_id", "churn_label", *spec.features)
    return feature_table.build_customer_features(
        tables.accounts, tables.receipts, tables.returns, tables.sessions, spec
    )


def point_in_time_features(
    spark: SparkSession,
    data_dir: str,
    spec: FeatureSpec = SPEC,
    cutoff: date | None = None,
) -> DataFrame:
    """Compute all features as of `cutoff`, by default three months before the reporting month."""
    tables = ShopTables(spark, data_dir)
    cutoff_spec = replace(spec, as_of=cutoff or month_starts(spec.as_of, 4)[0])
    return feature_table.build_point_in_time_features(
        tables.accounts, tables.receipts, tables.returns, tables.sessions, cutoff_spec
    )


def purchase_feature_table(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Publish the profile, order and return features as a table and as text; return the table."""
    output_dir = new_temp_path(spark, "features")
    store = build_feature_tables(spark, data_dir, output_dir, spec, [PURCHASE_TABLE])
    return store.table(PURCHASE_TABLE).read()


def session_feature_table(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Publish the session features as a table and as text; return the table."""
    output_dir = new_temp_path(spark, "features")
    store = build_feature_tables(spark, data_dir, output_dir, spec, [SESSION_TABLE])
    return store.table(SESSION_TABLE).read()


def exported_session_features(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Publish the session features and read them back from the text export."""
    output_dir = new_temp_path(spark, "features")
    store = build_feature_tables(spark, data_dir, output_dir, spec, [SESSION_TABLE])
    return store.read_export(SESSION_TABLE)


def stored_feature_tables(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Write both feature tables, then load and combine them as the training jobs do."""
    output_dir = new_temp_path(spark, "features")
    return build_feature_tables(
        spark, data_dir, output_dir, spec, export_text=False
    ).combined()


def refresh_purchase_features(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Write purchase features as of two months earlier, then incrementally merge both months."""
    batch_starts = month_starts(spec.as_of, 3)[:2]
    output_dir = new_temp_path(spark, "refresh")
    return refresh.refresh_purchase_features(
        spark, data_dir, output_dir, spec, batch_starts
    ).read()


def monthly_feature_snapshots(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Backfill month-start snapshots of each account's main features for the last 12 months."""
    snapshot_dates = month_starts(spec.as_of, 12)
    snapshots_df = backfill_snapshots(
        spark, data_dir, new_temp_path(spark, "snapshots"), snapshot_dates
    ).read()
    return snapshots_df.select(
        "snapshot_date", *snapshots_df.drop("snapshot_date").columns
    )


def recent_activity_features(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Compute each account's purchase and session recency and 30-, 90- and 365-day activity."""
    tables = ShopTables(spark, data_dir)
    return history.compute_recent_activity(
        tables.accounts, tables.receipts, tables.sessions, spec.as_of
    )


def purchase_gap_features(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Compute each repeat buyer's interpurchase intervals and whether the next order is overdue."""
    tables = ShopTables(spark, data_dir)
    return history.compute_purchase_gaps(tables.accounts, tables.receipts, spec.as_of)
