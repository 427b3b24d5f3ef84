"""Feature statistics: coverage, distribution and correlation."""

import math
from collections.abc import Sequence
from itertools import combinations

from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.labels import binary_churn_label
from lapsewatch.operators.examples import count_missing, feature_array
from lapsewatch.operators.ranking import ranking_quality
from lapsewatch.runtime import materialize, create_literal_df

TREE_BINS = 32
QUANTILE_RANK_ERROR = 0.001


def feature_name_for_slot(features: Sequence[str]) -> Column:
    """Return a `feature` column that maps the `slot` index to its feature name."""
    return F.expr(f"array({', '.join(map(repr, features))})[slot] AS feature")


def feature_coverage(
    purchase: DataFrame, browsing: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute account counts and churn rate by the first reason for exclusion from training."""
    return (
        purchase.join(browsing, "customer_id", "left")
        .withColumn("missing", count_missing(features))
        .select(
            "churn_label",
            binary_churn_label(),
            F.expr("""CASE WHEN session_count IS NULL THEN 'no_session'
                        WHEN churn_label IS NULL THEN 'no_label'
                        WHEN count_orders IS NULL THEN 'no_receipt'
                        WHEN age IS NULL OR tenure_days IS NULL THEN 'profile_gap'
                        WHEN missing > 0 THEN 'feature_gap'
                        ELSE 'complete' END AS outcome"""),
        )
        .groupBy("outcome")
        .agg(
            F.expr("count(*) AS accounts"),
            F.expr("count(churn_label) AS labelled"),
            F.expr("sum(label) AS leavers"),
        )
        .withColumn("churn_rate", F.try_divide("leavers", "labelled"))
    )


def feature_summary(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute counts, min, max, mean and standard deviation per feature and label."""
    return (
        df.filter("churn_label IS NOT NULL")
        .select(
            binary_churn_label(),
            F.posexplode(feature_array(features)).alias("slot", "value"),
        )
        .groupBy("slot", "label")
        .agg(
            F.expr("count(value) AS value_count"),
            F.expr("count_if(value IS NULL) AS null_count"),
            F.expr("count_if(value = 0) AS zero_count"),
            F.expr("min(value) AS min_value"),
            F.expr("avg(value) AS mean_value"),
            F.expr("max(value) AS max_value"),
            F.expr("stddev_samp(value) AS stddev_value"),
        )
        .select(feature_name_for_slot(features), "*")
        .drop("slot")
    )


def compute_feature_quantiles(
    examples: DataFrame,
    features: Sequence[str],
    bins: int = TREE_BINS,
    rank_error: float = QUANTILE_RANK_ERROR,
) -> DataFrame:
    """Compute each feature's cut points for `bins` equal-frequency bins using mergeable sketches.

    Each cut point is an observed value whose rank is within `rank_error` of the exact quantile.
    """
    percentiles = ", ".join(f"{cut}D / {bins}" for cut in range(1, bins))
    cuts_sql = (
        f"percentile_approx(value, array({percentiles}), {math.ceil(1 / rank_error)})"
    )
    return (
        examples.selectExpr("posexplode(features) AS (slot, value)")
        .groupBy("slot")
        .agg(F.expr("count(*) AS examples"), F.expr(f"{cuts_sql} AS cuts"))
        .select(feature_name_for_slot(features), "examples", F.posexplode("cuts"))
        .selectExpr("feature", "pos + 1 AS cut", "examples", "col AS cut_value")
    )


def feature_separation(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Measure how well each feature alone separates the classes, regardless of scale and outliers.

    `roc_auc` is the probability that a positive row has a higher value than a negative one. `ks`
    is the Kolmogorov-Smirnov statistic; a value near 1 suggests label leakage.
    """
    values = examples.selectExpr("label", "posexplode(features) AS (slot, value)")
    return ranking_quality(values.dropna(), ["slot"], score="value").select(
        "slot",
        feature_name_for_slot(features),
        "positives",
        "negatives",
        "roc_auc",
        "ks",
    )


def feature_drift(
    earlier: DataFrame, later: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Measure each feature's drift between two feature tables, ignoring nulls.

    `chance_higher` is the probability that a later value exceeds an earlier one (0.5 with no
    drift), and `ks` is the Kolmogorov-Smirnov statistic.
    """
    combined = earlier.withColumn("label", F.lit(0)).unionByName(
        later.withColumn("label", F.lit(1))
    )
    values = F.array(*(F.col(name).cast("double") for name in features)).alias(
        "features"
    )
    return feature_separation(combined.select("label", values), features).selectExpr(
        "feature",
        "negatives AS earlier_customers",
        "positives AS later_customers",
        "roc_auc AS chance_higher",
        "ks",
    )


def compute_feature_correlations(
    examples: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute pairwise Pearson correlations of the features and label; null for constants."""
    names = [*features, "label"]
    values = array_to_vector(F.expr("array_append(features, CAST(label AS DOUBLE))"))
    vectors = materialize(examples.select(values.alias("values")))
    row_count = vectors.count()
    matrix = _correlation_matrix(vectors) if row_count > 1 else None

    def get_correlation(a: int, b: int) -> float | None:
        return None if matrix is None or math.isnan(matrix[a][b]) else matrix[a][b]

    pairs = combinations(range(len(names)), 2) if row_count else ()
    return create_literal_df(
        examples.sparkSession,
        ((a, b, names[a], names[b], get_correlation(a, b)) for a, b in pairs),
        "slot_a int, slot_b int, name_a string, name_b string, correlation double",
    )


def _correlation_matrix(vectors: DataFrame) -> list[list[float]]:
    # Spark treats variance below 1e-12 as zero, and some ratio features fall below that.
    # Standardizing first ensures that only constant columns have zero variance.
    scaler = StandardScaler(inputCol="values", outputCol="scaled", withMean=True).fit(
        vectors
    )
    return (
        Correlation.corr(scaler.transform(vectors), "scaled")
        .first()[0]
        .toArray()
        .tolist()
    )
