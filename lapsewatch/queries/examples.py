"""Queries that build, split, balance and profile the training examples."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import examples, feature_stats
from lapsewatch.operators.feature_table import purchase_features, build_window_features
from lapsewatch.operators.sessions import compute_session_statistics
from lapsewatch.plans.examples import publish_indexed_examples
from lapsewatch.queries.defaults import SPEC
from lapsewatch.queries.features import customer_feature_table
from lapsewatch.runtime import new_temp_path, materialize
from lapsewatch.sources.tables import ShopTables
from lapsewatch.spec import FeatureSpec


def complete_cases(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Return the feature table rows with no nulls in the churn label or features."""
    return customer_feature_table(spark, data_dir, spec).dropna()


def training_examples(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC, missing: str = "drop"
) -> DataFrame:
    """Build labelled examples with fixed feature order; `missing` is "drop", "zero" or "error"."""
    features_df = customer_feature_table(spark, data_dir, spec)
    return examples.labelled_examples(features_df, spec.features, missing)


def train_test_split(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Assign examples to a deterministic, unstratified 70/30 train/test split."""
    return examples.with_train_test_split(
        training_examples(spark, data_dir, spec)
    ).drop("features")


def balance_classes(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Undersample non-churners in the training set to roughly match the number of churners."""
    train_df = (
        train_test_split(spark, data_dir, spec)
        .filter("subset = 'train'")
        .drop("subset")
    )
    return examples.balance_classes(materialize(train_df))


def class_counts(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Count churners and non-churners in the full, training, balanced and test sets."""
    split_df = materialize(train_test_split(spark, data_dir, spec))
    train_counts = examples.label_counts(split_df.filter("subset = 'train'"))
    return examples.class_counts(split_df, examples.undersampling_filter(train_counts))


def index_labels(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Index labels by descending frequency."""
    return examples.index_labels(training_examples(spark, data_dir, spec))


def index_features(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Write the examples with binary features encoded as categories and return the mapping."""
    examples_df = training_examples(spark, data_dir, spec)
    return publish_indexed_examples(
        examples_df, spec.features, new_temp_path(spark, "examples")
    )


def feature_coverage(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Report counts and churn rates of accounts excluded from training, by exclusion reason."""
    tables = ShopTables(spark, data_dir)
    return feature_stats.feature_coverage(
        purchase_features(tables.accounts, tables.receipts, tables.returns, spec),
        compute_session_statistics(tables.sessions, spec),
        spec.features,
    )


def feature_summary(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Compute each feature's null count, range, mean and standard deviation by churn label."""
    features_df = customer_feature_table(spark, data_dir, spec)
    return feature_stats.feature_summary(features_df, spec.features)


def feature_correlations(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Compute pairwise correlations between all features and the label."""
    examples_df = training_examples(spark, data_dir, spec)
    return feature_stats.compute_feature_correlations(examples_df, spec.features)


def feature_separation(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Measure univariate class separation to detect uninformative features or target leakage."""
    return feature_stats.feature_separation(
        training_examples(spark, data_dir, spec), spec.features
    )


def feature_drift(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC, window_days: int = 91
) -> DataFrame:
    """Measure feature drift between the last two windows (default 13 weeks) to guide retraining.

    Age and tenure are excluded because they increase over time regardless of customer behaviour.
    """
    tables = ShopTables(spark, data_dir)
    source_dfs = (tables.accounts, tables.receipts, tables.returns, tables.sessions)
    baseline_spec = replace(spec, as_of=spec.as_of - timedelta(window_days))
    baseline_df, current_df = (
        build_window_features(*source_dfs, window_spec, window_days)
        for window_spec in (baseline_spec, spec)
    )
    feature_names = [
        name for name in spec.features if name not in ("age", "tenure_days")
    ]
    return feature_stats.feature_drift(baseline_df, current_df, feature_names)


def approx_feature_quantiles(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Compute the 31 approximate quantiles that split each feature into 32 equal-frequency bins."""
    return feature_stats.compute_feature_quantiles(
        training_examples(spark, data_dir, spec), spec.features
    )
