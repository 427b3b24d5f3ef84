"""Evaluation metrics for binary classification.

The functions take any DataFrame with binary `label` and `prediction` columns and group results by
the `by` columns. Label 1 (churned) is the positive class.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.numbers import ratio_or_zero
from lapsewatch.operators.accounts import labelled_accounts
from lapsewatch.operators.skew import lookup_join

# The cells of the confusion matrix as (label, prediction).
CONFUSION_CELLS = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
CLASS_METRICS = ("precision_1", "recall_1", "precision_0", "recall_0")


def labelled_predictions(
    scores: DataFrame, accounts: DataFrame, *columns: str
) -> DataFrame:
    """Join logged scores that have a valid prediction to their account's `label` and `columns`."""
    valid_scores = scores.filter("prediction IN (0, 1)")
    return lookup_join(
        valid_scores, labelled_accounts(accounts, *columns), ["customer_id"]
    )


def prediction_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count rows for each observed (prediction, label) pair."""
    return scored.groupBy(*by, "prediction", "label").agg(F.count("*").alias("n"))


def confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the confusion matrix as the columns `tp`, `fp`, `fn` and `tn`."""
    return scored.groupBy(*by).agg(
        *(
            F.expr(f"count_if(label = {label} AND prediction = {prediction}) AS {cell}")
            for cell, (label, prediction) in CONFUSION_CELLS.items()
        )
    )


def confusion_matrix(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the confusion matrix as four rows, including cells with a zero count."""
    cells = ", ".join(
        f"{label}, {pred}, {cell}" for cell, (label, pred) in CONFUSION_CELLS.items()
    )
    return confusion_counts(scored, by).selectExpr(
        *by, f"stack({len(CONFUSION_CELLS)}, {cells}) AS (label, prediction, n)"
    )


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add the metrics derived from `confusion_counts`. A zero denominator yields 0.

    The micro-averaged F1 score, `micro_f1`, always equals the accuracy.
    """
    accuracy = ratio_or_zero(F.expr("tp + tn"), F.expr("tp + fp + fn + tn"))
    return counts.withColumns(
        {
            "accuracy": accuracy,
            "test_error": 1 - accuracy,
            "micro_f1": accuracy,
            "precision_1": ratio_or_zero("tp", F.expr("tp + fp")),
            "recall_1": ratio_or_zero("tp", F.expr("tp + fn")),
            "precision_0": ratio_or_zero("tn", F.expr("tn + fn")),
            "recall_0": ratio_or_zero("tn", F.expr("tn + fp")),
        }
    )


def classification_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute accuracy, test error, per-class precision and recall, and micro-averaged F1."""
    return with_metrics(confusion_counts(scored, by)).selectExpr(
        *by,
        "tp + fp + fn + tn AS n",
        "accuracy",
        "test_error",
        *CLASS_METRICS,
        "micro_f1",
    )


def segment_metrics(scored: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Compute each run's metrics per value of each dimension, along with its overall accuracy."""
    segments = ", ".join(f"'{name}', CAST({name} AS STRING)" for name in dimensions)
    keys = ("run_name", "dimension", "segment")
    counts = (
        confusion_counts(scored, ["run_name", *dimensions])
        .selectExpr(
            "*", f"stack({len(dimensions)}, {segments}) AS (dimension, segment)"
        )
        .groupBy(*keys)
        .agg(*(F.expr(f"sum({cell}) AS {cell}") for cell in CONFUSION_CELLS))
    )
    run_window = "OVER (PARTITION BY run_name, dimension)"
    return with_metrics(counts).selectExpr(
        *keys,
        "tp + fp + fn + tn AS n",
        "tp + fn AS leavers",
        "tp + fp AS flagged",
        "accuracy",
        "precision_1",
        "recall_1",
        f"sum(tp + tn) {run_window} / sum(tp + fp + fn + tn) {run_window} AS run_accuracy",
    )


def run_agreement(scored: DataFrame) -> DataFrame:
    """Compare each pair of runs on the customers both scored, including McNemar's statistic.

    Each customer counts once per run, using their highest prediction. Customers are first grouped
    by which runs predicted them correctly, so runs are compared per pattern, not per customer.
    """
    pattern_counts = (
        scored.groupBy("customer_id", "run_name")
        .agg(F.expr("max(prediction) = max(label) AS is_right"))
        .groupBy("customer_id")
        .agg(F.expr("sort_array(collect_list(struct(run_name, is_right))) AS verdicts"))
        .groupBy("verdicts")
        .count()
    )
    outcomes = {
        "both_right": "a.is_right AND b.is_right",
        "only_a_right": "a.is_right AND NOT b.is_right",
        "only_b_right": "NOT a.is_right AND b.is_right",
        "both_wrong": "NOT a.is_right AND NOT b.is_right",
    }
    return (
        pattern_counts.selectExpr("*", "posexplode(verdicts) AS (position, a)")
        .selectExpr(
            "count", "a", "explode(slice(verdicts, position + 2, size(verdicts))) AS b"
        )
        .groupBy(F.expr("a.run_name AS run_a"), F.expr("b.run_name AS run_b"))
        .agg(
            F.expr("sum(count) AS customers"),
            *(
                F.expr(f"sum(if({cond}, count, 0)) AS {name}")
                for name, cond in outcomes.items()
            ),
        )
        .selectExpr(
            "*",
            "(both_right + both_wrong) / customers AS agreement",
            "try_divide(pow(only_a_right - only_b_right, 2), only_a_right + only_b_right)"
            " AS mcnemar",
        )
    )
