"""Queries that run each streaming job over all available data and return its final table."""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators.traffic import build_activity_spells
from lapsewatch.plans.features import build_feature_tables
from lapsewatch.plans.scoring import train_model
from lapsewatch.queries.defaults import SPEC
from lapsewatch.runtime import new_temp_path
from lapsewatch.spec import FeatureSpec
from lapsewatch.streaming.delivery import start_delivery
from lapsewatch.streaming.features import (
    start_customer_scores,
    start_order_features,
    start_purchase_features,
    start_session_features,
)
from lapsewatch.streaming.monitor import start_model_monitor
from lapsewatch.streaming.returns import start_return_matches
from lapsewatch.streaming.traffic import start_activity_periods, start_daily_activity


def stream_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw lines as they arrive and return total, accepted and rejected counts per file."""
    return start_delivery(spark, data_dir, new_temp_path(spark, "stream")).finish()


def stream_session_features(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Incrementally update each account's session features from the session stream."""
    return start_session_features(
        spark, data_dir, new_temp_path(spark, "stream"), spec
    ).finish()


def stream_order_features(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Incrementally update each buyer's order features from the receipt stream."""
    return start_order_features(
        spark, data_dir, new_temp_path(spark, "stream"), spec
    ).finish()


def stream_purchase_features(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Incrementally update each account's purchase features from the receipt and return streams."""
    stream = start_purchase_features(
        spark, data_dir, new_temp_path(spark, "stream"), spec
    )
    return stream.finish().drop("last_batch")


def stream_return_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match returns to their purchases within 60 days using a stream-stream join."""
    return start_return_matches(
        spark, data_dir, new_temp_path(spark, "stream")
    ).finish()


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the session stream and aggregate daily traffic per site."""
    return start_daily_activity(
        spark, data_dir, new_temp_path(spark, "stream")
    ).finish()


def stream_activity_spells(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Return each customer's activity periods, flagging lapses and reactivations."""
    periods = start_activity_periods(
        spark, data_dir, new_temp_path(spark, "stream")
    ).finish()
    return build_activity_spells(periods, spec.as_of)


def stream_model_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily failures, positive predictions and accuracy per run from the score stream."""
    return start_model_monitor(spark, data_dir, new_temp_path(spark, "stream")).finish()


def stream_customer_scores(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Train and save a class-balanced logistic model, then rescore customers as sessions arrive."""
    output_dir = new_temp_path(spark, "stream")
    build_feature_tables(spark, data_dir, output_dir, spec, export_text=False)
    train_model(spark, output_dir, spec)
    return start_customer_scores(spark, data_dir, output_dir, spec).finish()
