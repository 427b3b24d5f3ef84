"""Wide feature tables with one row per customer and one column per feature."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.dates import start_of_day
from lapsewatch.operators.accounts import profile_features
from lapsewatch.operators.orders import compute_order_statistics, compute_receipt_totals
from lapsewatch.operators.returns import compute_return_statistics, with_return_features
from lapsewatch.operators.sessions import compute_session_statistics
from lapsewatch.spec import FeatureSpec


def purchase_features(
    accounts: DataFrame, receipts: DataFrame, returns: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Return `churn_label` and the profile, order and return features for every account."""
    return assemble_purchase_features(
        accounts,
        compute_order_statistics(compute_receipt_totals(receipts, spec), spec),
        compute_return_statistics(receipts, returns, spec),
        spec,
    )


def assemble_purchase_features(
    accounts: DataFrame,
    order_stats: DataFrame,
    return_stats: DataFrame,
    spec: FeatureSpec,
) -> DataFrame:
    """Build `purchase_features` from precomputed per-customer order and return statistics."""
    customers = profile_features(accounts, spec).join(
        order_stats, "customer_id", "left"
    )
    return with_return_features(customers, return_stats).select(
        "customer_id", "churn_label", *spec.purchase_features
    )


def combine_features(purchase: DataFrame, browsing: DataFrame) -> DataFrame:
    """Inner join the purchase and browsing features, dropping customers with no sessions."""
    return purchase.join(browsing, "customer_id")


def build_customer_features(
    accounts: DataFrame,
    receipts: DataFrame,
    returns: DataFrame,
    sessions: DataFrame,
    spec: FeatureSpec,
) -> DataFrame:
    """Return `churn_label` and all features for every account with a session.

    All input activity is included, regardless of date. If any of it postdates the label, use
    `build_point_in_time_features` to avoid leakage.
    """
    return combine_features(
        purchase_features(accounts, receipts, returns, spec),
        compute_session_statistics(sessions, spec),
    )


def build_point_in_time_features(
    accounts: DataFrame,
    receipts: DataFrame,
    returns: DataFrame,
    sessions: DataFrame,
    spec: FeatureSpec,
) -> DataFrame:
    """Build customer features using only accounts and activity dated before `spec.as_of`."""
    cutoff = start_of_day(spec.as_of)
    return build_customer_features(
        accounts.filter(F.col("date_created") < cutoff),
        receipts.filter(F.col("signal_date") < cutoff),
        returns.filter(F.col("signal_date") < cutoff),
        sessions.filter(F.col("start_time") < cutoff),
        spec,
    )


def build_window_features(
    accounts: DataFrame,
    receipts: DataFrame,
    returns: DataFrame,
    sessions: DataFrame,
    spec: FeatureSpec,
    window_days: int,
) -> DataFrame:
    """Build point-in-time features using only activity from the last `window_days` days.

    Lifetime totals grow over time, whereas totals over equal-length windows are comparable.
    """
    start = start_of_day(spec.as_of - timedelta(window_days))
    return build_point_in_time_features(
        accounts,
        receipts.filter(F.col("signal_date") >= start),
        returns.filter(F.col("signal_date") >= start),
        sessions.filter(F.col("start_time") >= start),
        spec,
    )
