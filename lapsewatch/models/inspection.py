"""DataFrames that describe fitted models. Only model-sized results are collected to the driver."""

from functools import partial
from itertools import accumulate

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.models.classifiers import ChurnModel
from lapsewatch.models.dataset import VECTOR, with_vector
from lapsewatch.operators.feature_stats import feature_name_for_slot
from lapsewatch.runtime import run_concurrently, new_temp_path, create_literal_df


def coefficients(model: ChurnModel, train: DataFrame) -> DataFrame:
    """Return a logistic model's intercept (slot -1) and coefficients for the log-odds of churn.

    `coefficient` is per unit of the feature; `standardized` is per standard deviation in `train`.
    """
    weights = model.classifier.coefficients.toArray().tolist()
    _, stddevs = _compute_mean_and_stddev(train)
    rows = [(-1, "intercept", model.classifier.intercept, None, None)]
    rows += [
        (slot, name, weights[slot], stddevs[slot], weights[slot] * stddevs[slot])
        for slot, name in enumerate(model.features)
    ]
    schema = "slot int, term string, coefficient double, train_stddev double, standardized double"
    return create_literal_df(train.sparkSession, rows, schema)


def risk_reasons(
    model: ChurnModel, train: DataFrame, examples: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each example's `top_n` features by contribution to a logistic model's churn log-odds.

    A contribution is the coefficient times the feature's deviation from its mean in `train`.
    """
    weights = model.classifier.coefficients.toArray().tolist()
    means, _ = _compute_mean_and_stddev(train)
    contribution = f"{_double_array_sql(weights)}[slot] * (features[slot] - {_double_array_sql(means)}[slot])"
    candidates = f"transform(features, (value, slot) -> struct(-({contribution}) AS relief, slot))"
    return examples.selectExpr(
        "customer_id",
        "features",
        f"posexplode(slice(sort_array({candidates}), 1, {top_n:d}).slot) AS (position, slot)",
    ).select(
        "customer_id",
        F.expr("position + 1 AS reason_rank"),
        feature_name_for_slot(model.features),
        F.expr("features[slot] AS feature_value"),
        F.expr(f"{contribution} AS contribution"),
    )


def tree_size(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Return the tree count, maximum depth and total node count of a tree or boosted model."""
    classifier = model.classifier
    trees = (
        classifier.trees
        if isinstance(classifier, GBTClassificationModel)
        else [classifier]
    )
    size = (
        len(trees),
        max(tree.depth for tree in trees),
        sum(tree.numNodes for tree in trees),
    )
    return create_literal_df(spark, [size], "trees int, depth int, nodes int")


def tree_nodes(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Return one row per decision tree node, with its split rule and training row counts.

    The root is node 1. Node n sends rows whose `feature` is at most `threshold` to node 2n and
    the others to 2n + 1. Both columns are null for leaf nodes.
    """
    # PySpark only exposes tree nodes through the saved model.
    path = new_temp_path(spark, "tree")
    model.classifier.save(path)
    nodes_by_id = {
        node.id: node for node in spark.read.parquet(f"{path}/data").collect()
    }

    rows, queue = [], [(1, nodes_by_id[0])]
    while queue:
        node_id, node = queue.pop(0)
        negatives, positives = map(round, node.impurityStats)
        feature = threshold = None
        if node.leftChild >= 0:
            feature = model.features[node.split.featureIndex]
            threshold = node.split.leftCategoriesOrThreshold[0]
            queue.append((2 * node_id, nodes_by_id[node.leftChild]))
            queue.append((2 * node_id + 1, nodes_by_id[node.rightChild]))
        depth = node_id.bit_length() - 1
        rows.append(
            (
                node_id,
                depth,
                feature,
                threshold,
                negatives + positives,
                positives,
                int(node.prediction),
            )
        )
    schema = (
        "node_id int, depth int, feature string, threshold double,"
        " train_rows bigint, train_positives bigint, prediction int"
    )
    return create_literal_df(spark, rows, schema)


def boosting_curve(model: ChurnModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute ensemble size and mean log loss per boosting round, in one pass over each set.

    `test_gain` is the drop in test loss from the previous round; `is_best` marks the lowest test loss.
    """
    spark = train.sparkSession
    total_nodes = list(accumulate(tree.numNodes for tree in model.classifier.trees))

    def compute_losses(examples: DataFrame) -> list[float | None]:
        if examples.isEmpty():
            return [None] * len(total_nodes)
        # Spark's logistic loss is twice the usual log loss.
        spark_losses = model.classifier.evaluateEachIteration(model.prepare(examples))
        return [loss / 2 for loss in spark_losses]

    train_losses, test_losses = run_concurrently(
        spark, [partial(compute_losses, train), partial(compute_losses, test)]
    )
    has_test_data = None not in test_losses
    best_index = test_losses.index(min(test_losses)) if has_test_data else None
    gains = [
        test_losses[i - 1] - test_losses[i] if has_test_data and i else None
        for i in range(len(total_nodes))
    ]
    return create_literal_df(
        spark,
        (
            (
                i + 1,
                i + 1,
                total_nodes[i],
                train_losses[i],
                test_losses[i],
                gains[i],
                i == best_index,
            )
            for i in range(len(total_nodes))
        ),
        "boosting_round int, trees int, total_nodes int, train_loss double, test_loss double,"
        " test_gain double, is_best boolean",
    )


def feature_importance(spark: SparkSession, model: ChurnModel) -> DataFrame:
    """Rank all features by their share of a tree model's split gain, breaking ties by lowest slot."""
    importances = model.classifier.featureImportances.toArray().tolist()
    ranked_slots = sorted(range(len(importances)), key=lambda slot: -importances[slot])
    cumulative_importances = accumulate(importances[slot] for slot in ranked_slots)
    return create_literal_df(
        spark,
        (
            (rank, slot, model.features[slot], importances[slot], cumulative)
            for rank, (slot, cumulative) in enumerate(
                zip(ranked_slots, cumulative_importances), start=1
            )
        ),
        "importance_rank int, slot int, feature string, importance double,"
        " cumulative_importance double",
    )


def _compute_mean_and_stddev(examples: DataFrame) -> tuple[list[float], list[float]]:
    """Return each feature's mean and sample standard deviation."""
    summary = Summarizer.metrics("mean", "std").summary(F.col(VECTOR))
    means, stddevs = with_vector(examples).select(summary).first()[0]
    return means.toArray().tolist(), stddevs.toArray().tolist()


def _double_array_sql(values: list[float]) -> str:
    return f"array({', '.join(f'{value!r}D' for value in values)})"
