"""Queries that evaluate each logged scoring run against the accounts' churn labels."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.models.calibration import recalibrate
from lapsewatch.operators import classification, ranking
from lapsewatch.operators.accounts import SEGMENT_DIMENSIONS
from lapsewatch.sources.tables import ShopTables

_PER_RUN = ["run_name"]


def prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's scores by observed (prediction, label) pair."""
    return classification.prediction_counts(_predictions(spark, data_dir), _PER_RUN)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full 2x2 confusion matrix for each run."""
    return classification.confusion_matrix(_predictions(spark, data_dir), _PER_RUN)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy, test error, per-class precision and recall, and micro F1."""
    return classification.classification_metrics(
        _predictions(spark, data_dir), _PER_RUN
    )


def accuracy_and_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's accuracy and error rate."""
    return classification_metrics(spark, data_dir).select(
        "run_name", "accuracy", "test_error"
    )


def precision_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's precision, one row per label."""
    return classification_metrics(spark, data_dir).selectExpr(
        "run_name", "stack(2, 0, precision_0, 1, precision_1) AS (label, precision)"
    )


def recall_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's recall, one row per label."""
    return classification_metrics(spark, data_dir).selectExpr(
        "run_name", "stack(2, 0, recall_0, 1, recall_1) AS (label, recall)"
    )


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's micro-averaged F1 score."""
    return classification_metrics(spark, data_dir).select("run_name", "micro_f1")


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics by gender, country and tier, along with its overall accuracy."""
    predictions_df = _predictions(spark, data_dir, *SEGMENT_DIMENSIONS)
    return classification.segment_metrics(predictions_df, SEGMENT_DIMENSIONS)


def run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise agreement between runs on the customers that both scored."""
    return classification.run_agreement(_predictions(spark, data_dir))


def ranking_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's threshold-independent metrics: ROC AUC, average precision and KS."""
    return ranking.ranking_quality(_probabilities(spark, data_dir), _PER_RUN)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's precision, recall and F1 at every threshold from 0 to 99 percent."""
    return ranking.threshold_sweep(_probabilities(spark, data_dir), _PER_RUN)


def lift_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's lift and churners captured per score decile, highest risk first."""
    return ranking.lift_deciles(_probabilities(spark, data_dir), _PER_RUN)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed churn rates for each run."""
    return ranking.compute_calibration(_probabilities(spark, data_dir), _PER_RUN)


def recalibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalibrate each run's scores to match observed churn rates."""
    tables = ShopTables(spark, data_dir)
    return recalibrate(tables.scores, tables.accounts)


def _predictions(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    tables = ShopTables(spark, data_dir)
    return classification.labelled_predictions(tables.scores, tables.accounts, *columns)


def _probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = ShopTables(spark, data_dir)
    return ranking.labelled_probabilities(tables.scores, tables.accounts)
