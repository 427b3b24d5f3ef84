"""Customer segmentation using k-means on selected purchase and browsing features."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.labels import DEFAULT_SEED
from lapsewatch.runtime import run_concurrently, materialize

CLUSTERING_FEATURES = (
    "sum_orders",
    "count_orders",
    "receipts_with_returns",
    "session_count",
    "mean_page_view_count",
    "tenure_days",
)

# Thresholds, in standard deviations, for centroid convergence and for treating a distance as zero.
_CONVERGENCE_TOLERANCE = 0.005
_DISTANCE_EPSILON = 1e-9


def segment_customers(
    examples: DataFrame,
    features: Sequence[str],
    num_segments: int = 8,
    restarts: int = 4,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each example's `label`, scaled features, `segment` and `distance` to its centroid.

    K-means can converge to a poor local optimum, so the restart with the lowest training cost is
    used. Labels are not used for clustering.
    """
    scaled = _scale_features(examples, features)
    if scaled.isEmpty():
        return _with_centroid_distance(scaled.withColumn("segment", F.lit(0)))
    vectors = scaled.withColumn(
        "features", array_to_vector(F.array(*CLUSTERING_FEATURES))
    )
    estimators = [
        KMeans(
            k=num_segments,
            predictionCol="segment",
            maxIter=100,
            tol=_CONVERGENCE_TOLERANCE,
            seed=seed + restart,
        )
        for restart in range(restarts)
    ]
    models = run_concurrently(
        examples.sparkSession, [partial(kmeans.fit, vectors) for kmeans in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    segmented = best_model.transform(vectors).drop("features")
    nonempty_segments = {
        segment for segment, size in enumerate(best_model.summary.clusterSizes) if size
    }
    return fill_empty_segments(
        segmented, sorted(set(range(num_segments)) - nonempty_segments)
    )


def fill_empty_segments(
    segmented: DataFrame, empty_segments: Sequence[int]
) -> DataFrame:
    """Fill each empty segment with the point farthest from its centroid, and add `distance`."""
    for segment in empty_segments:
        outlier = (
            _with_centroid_distance(segmented)
            .orderBy(F.desc("distance"), "customer_id")
            .first()
        )
        if outlier.distance < _DISTANCE_EPSILON:
            break
        matches_outlier = " AND ".join(
            f"{name} = {outlier[name]!r}D" for name in CLUSTERING_FEATURES
        )
        segmented = segmented.withColumn(
            "segment", F.expr(f"if({matches_outlier}, {segment}, segment)")
        )
    return _with_centroid_distance(segmented)


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return each segment's size, churn rate and centroid (in standard deviations from the mean)."""
    return segmented.groupBy("segment").agg(
        F.expr("count(*) AS customers"),
        F.expr("avg(label) AS leaver_share"),
        *_centroid_columns(),
    )


def _centroid_columns() -> list[Column]:
    return [F.expr(f"avg({name}) AS centre_{name}") for name in CLUSTERING_FEATURES]


def _scale_features(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Apply a signed log transform to dampen outliers from shared accounts, then standardize."""
    feature_exprs = {
        name: f"features[{features.index(name)}]" for name in CLUSTERING_FEATURES
    }
    log_scaled = materialize(
        examples.selectExpr(
            "customer_id",
            "label",
            *(
                f"signum({expr}) * log1p(abs({expr})) AS {name}"
                for name, expr in feature_exprs.items()
            ),
        )
    )
    stats = log_scaled.selectExpr(
        *(
            f"array(avg({c}), if(min({c}) < max({c}), stddev_samp({c}), 0))"
            for c in CLUSTERING_FEATURES
        )
    )
    return log_scaled.selectExpr(
        "customer_id",
        "label",
        *(
            (
                f"({name} - ({mean!r}D)) / {stddev!r}D AS {name}"
                if stddev
                else f"0D AS {name}"
            )
            for name, (mean, stddev) in zip(CLUSTERING_FEATURES, stats.first())
        ),
    )


def _with_centroid_distance(segmented: DataFrame) -> DataFrame:
    squared_distance = " + ".join(
        f"pow({name} - centre_{name}, 2)" for name in CLUSTERING_FEATURES
    )
    centroids = F.broadcast(segmented.groupBy("segment").agg(*_centroid_columns()))
    return segmented.join(centroids, "segment").selectExpr(
        *segmented.columns, f"sqrt({squared_distance}) AS distance"
    )
