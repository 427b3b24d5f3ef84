"""Ranking and calibration metrics for predicted churn probabilities.

The metric functions take any DataFrame with a `label` and a `probability` in [0, 1], and group
results by the `by` columns. All metrics are exact, and none sorts an entire run in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.numbers import null_to_zero, ratio_or_zero
from lapsewatch.operators.accounts import labelled_accounts
from lapsewatch.operators.classification import CONFUSION_CELLS, with_metrics
from lapsewatch.operators.running import with_running_totals
from lapsewatch.operators.skew import lookup_join


def labelled_probabilities(scores: DataFrame, accounts: DataFrame) -> DataFrame:
    """Join logged scores that have a valid probability to their account's `label`."""
    valid_scores = scores.filter("probability BETWEEN 0 AND 1")
    return lookup_join(valid_scores, labelled_accounts(accounts), ["customer_id"])


def ranking_quality(
    predictions: DataFrame, by: Sequence[str], score: str = "probability"
) -> DataFrame:
    """Compute ROC AUC, average precision and the Kolmogorov-Smirnov statistic.

    Only the ordering of `score` matters, and ties get half credit in the AUC. All three metrics
    are null for groups that lack either class.
    """
    score_counts = predictions.groupBy(*by, score).agg(
        F.expr("count_if(label = 1) AS leavers"),
        F.expr("count_if(label = 0) AS stayers"),
    )
    curve = with_running_totals(
        score_counts, by, [F.desc(score)], sums=["leavers", "stayers"]
    )
    metric_exprs = {
        "roc_auc": "sum(stayers * (tp - leavers / 2)) / sum(leavers) / sum(stayers)",
        "average_precision": "sum(leavers * (tp / (tp + fp))) / sum(leavers)",
        "ks": "max(abs(try_divide(tp, leavers_total) - try_divide(fp, stayers_total)))",
    }
    return (
        curve.selectExpr(
            "*", "leavers_before + leavers AS tp", "stayers_before + stayers AS fp"
        )
        .groupBy(*by)
        .agg(
            F.expr("sum(leavers) AS positives"),
            F.expr("sum(stayers) AS negatives"),
            *(
                F.expr(
                    f"if(sum(leavers) > 0 AND sum(stayers) > 0, {expr}, NULL) AS {name}"
                )
                for name, expr in metric_exprs.items()
            ),
        )
    )


def threshold_sweep(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion matrix counts and F1 at thresholds of 0, 1, ... 99 percent.

    A row is predicted positive if its probability is strictly above the threshold. `is_best`
    marks the threshold with the highest F1, with ties going to the lowest threshold.
    """
    # Multiplying by 100 can round across a threshold, so compare directly with the nearest one.
    nearest_pct = "CAST(rint(probability * 100) AS INT)"
    bucket_expr = f"{nearest_pct} - CAST(probability <= {nearest_pct} / 100D AS INT) AS threshold_pct"
    bucket_counts = predictions.groupBy(*by, F.expr(bucket_expr)).agg(
        F.expr(
            "struct(count_if(label = 1) AS leavers, count_if(label = 0) AS stayers) AS rows"
        )
    )
    all_thresholds = (
        bucket_counts.groupBy(*by)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(threshold_pct, rows))) AS histogram"
            )
        )
        .selectExpr("*", "explode(sequence(-1, 99)) AS threshold_pct")
        .selectExpr(
            *by, "threshold_pct", "try_element_at(histogram, threshold_pct) AS rows"
        )
    )
    threshold_window = Window.partitionBy(*by).orderBy("threshold_pct")
    positive_window = threshold_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    negative_window = threshold_window.rowsBetween(Window.unboundedPreceding, -1)
    confusion_counts = all_thresholds.withColumns(
        {
            "tp": null_to_zero(F.sum("rows.leavers").over(positive_window)),
            "fp": null_to_zero(F.sum("rows.stayers").over(positive_window)),
            "fn": null_to_zero(F.sum("rows.leavers").over(negative_window)),
            "tn": null_to_zero(F.sum("rows.stayers").over(negative_window)),
        }
    ).filter("threshold_pct >= 0")
    f1_window = Window.partitionBy(*by).orderBy(F.desc("f1"), "threshold_pct")
    return (
        with_metrics(confusion_counts)
        .select(*by, "threshold_pct", *CONFUSION_CELLS, "precision_1", "recall_1")
        .withColumn("f1", ratio_or_zero(F.expr("2 * tp"), F.expr("2 * tp + fp + fn")))
        .withColumn("is_best", F.row_number().over(f1_window) == 1)
    )


def lift_deciles(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute lift and churner capture by decile, highest risk first; `customer_id` breaks ties."""
    ranked = with_running_totals(
        predictions.selectExpr(*by, "probability", "customer_id", "label", "1 AS rows"),
        by,
        [F.desc("probability"), "customer_id"],
        sums=["rows"],
    )
    deciles = ranked.groupBy(
        *by, F.expr("CAST(10 * rows_before DIV rows_total + 1 AS INT) AS decile")
    ).agg(
        F.expr("count(*) AS n"),
        F.expr("sum(label) AS leavers"),
        F.expr("min(probability) AS min_probability"),
        F.expr("max(probability) AS max_probability"),
    )
    group_window = Window.partitionBy(*by)
    total_churners = F.sum("leavers").over(group_window)
    return deciles.withColumns(
        {
            "lift": F.try_divide(
                F.expr("leavers / n"), total_churners / F.sum("n").over(group_window)
            ),
            "cumulative_capture": F.try_divide(
                F.sum("leavers").over(group_window.orderBy("decile")), total_churners
            ),
        }
    )


def compute_calibration(
    predictions: DataFrame, by: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compare predicted and observed churn rates in equal-width probability bins."""
    bin_expr = " + ".join(
        f"CAST(probability >= {i}D / {bins} AS INT)" for i in range(1, bins)
    )
    binned = predictions.groupBy(*by, F.expr(f"{bin_expr} AS bin")).agg(
        F.expr("count(*) AS n"),
        F.expr("avg(probability) AS mean_probability"),
        F.expr("avg(label) AS observed_rate"),
        F.expr("avg(pow(probability - label, 2)) AS brier"),
    )
    group_window = Window.partitionBy(*by)
    weighted_error = F.expr("sum(n * abs(mean_probability - observed_rate))")
    return binned.withColumn(
        "run_calibration_error",
        weighted_error.over(group_window) / F.sum("n").over(group_window),
    )
