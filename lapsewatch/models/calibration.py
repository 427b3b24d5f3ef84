"""Calibration of logged churn probabilities against observed churn rates."""

from functools import partial, reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.accounts import labelled_accounts
from lapsewatch.operators.examples import with_train_test_split
from lapsewatch.operators.skew import hot_keys, salted_join
from lapsewatch.runtime import run_concurrently, materialize

_SCORE_COLUMNS = ("run_name", "customer_id", "probability")


def recalibrate(scores: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each distinct valid score, with `used_in_fit` and its `calibrated_probability`.

    A model that was trained on balanced classes overstates the chance of leaving. For each run, an
    isotonic regression over its labelled customers of the training subset finds the rising curve
    from logged to observed chance. A run without such customers gets null.
    """
    valid_scores = scores.filter("probability BETWEEN 0 AND 1")
    score_counts = valid_scores.groupBy(*_SCORE_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    labels = labelled_accounts(accounts)
    skewed_keys = hot_keys(valid_scores, ["customer_id"])
    labelled = salted_join(
        score_counts, labels, ["customer_id"], "left", hot_left=skewed_keys
    )
    used_in_fit = "label IS NOT NULL AND subset = 'train' AS used_in_fit"
    calibration_df = materialize(
        with_train_test_split(labelled).selectExpr(
            *_SCORE_COLUMNS, used_in_fit, "label", "copies"
        )
    )
    runs = [
        run
        for (run,) in calibration_df.filter("used_in_fit")
        .select("run_name")
        .distinct()
        .collect()
    ]

    def calibrate_run(run: str) -> DataFrame:
        run_scores = calibration_df.filter(F.col("run_name") == run)
        observed_rates = (
            run_scores.filter("used_in_fit")
            .groupBy("probability")
            .agg(
                F.expr("sum(label * copies) / sum(copies) AS label"),
                F.expr("sum(copies) AS copies"),
            )
        )
        regression = IsotonicRegression(
            featuresCol="probability",
            weightCol="copies",
            predictionCol="calibrated_probability",
        )
        return regression.fit(observed_rates).transform(run_scores)

    uncalibrated = calibration_df.filter(~F.col("run_name").isin(runs))
    uncalibrated = uncalibrated.withColumn(
        "calibrated_probability", F.lit(None).cast("double")
    )
    calibrated = run_concurrently(
        scores.sparkSession, [partial(calibrate_run, run) for run in runs]
    )
    return reduce(DataFrame.unionByName, calibrated, uncalibrated).drop(
        "label", "copies"
    )
