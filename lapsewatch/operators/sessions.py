"""Browsing features: per-customer aggregates of each web session counter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.spec import FeatureSpec


def compute_session_statistics(sessions: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Compute per-customer browsing features from a batch or streaming DataFrame of sessions.

    Minimum, mean and maximum ignore nulls. `p_not0` is the share of all the customer's sessions
    in which the counter is neither null nor 0.
    """
    agg_exprs = ["count(*) AS session_count"]
    for counter in spec.counters:
        agg_exprs += [
            f"min({counter}) AS min_{counter}",
            f"avg({counter}) AS mean_{counter}",
            f"max({counter}) AS max_{counter}",
            f"count_if({counter} != 0) / count(*) AS p_not0_{counter}",
        ]
    identified_sessions = sessions.filter("customer_id IS NOT NULL")
    return identified_sessions.groupBy("customer_id").agg(*map(F.expr, agg_exprs))


def session_features(
    accounts: DataFrame, sessions: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Compute browsing features for every account with at least one session.

    Sessions are aggregated first, so the join with accounts processes one row per customer.
    """
    return compute_session_statistics(sessions, spec).join(
        accounts, "customer_id", "left_semi"
    )
