"""Queries that train, compare, explain and apply the churn models."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.dates import month_starts
from lapsewatch.models import inspection, segments, selection
from lapsewatch.models.classifiers import fit_dataset
from lapsewatch.models.dataset import Dataset
from lapsewatch.operators.classification import classification_metrics
from lapsewatch.operators.examples import labelled_examples
from lapsewatch.plans import experiments, scoring
from lapsewatch.plans.deliveries import IncrementalShop
from lapsewatch.plans.examples import publish_segments
from lapsewatch.plans.experiments import TrainingConfig
from lapsewatch.plans.features import build_feature_tables
from lapsewatch.queries.defaults import SPEC
from lapsewatch.queries.examples import training_examples
from lapsewatch.queries.features import customer_feature_table, return_features
from lapsewatch.runtime import run_concurrently, new_temp_path
from lapsewatch.spec import FeatureSpec


def decision_tree_experiment(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC, balance: bool = False
) -> DataFrame:
    """Train and evaluate a decision tree and return its test set scores."""
    return _get_experiment_scores(
        spark, data_dir, spec, TrainingConfig("tree", balance)
    )


def boosted_trees_experiment(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC, balance: bool = False
) -> DataFrame:
    """Train and evaluate gradient-boosted trees and return their test set scores."""
    return _get_experiment_scores(
        spark, data_dir, spec, TrainingConfig("boosted", balance)
    )


def logistic_experiment(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC, balance: bool = False
) -> DataFrame:
    """Train and evaluate a logistic regression model and return its test set scores."""
    return _get_experiment_scores(
        spark, data_dir, spec, TrainingConfig("logistic", balance)
    )


def experiment_from_files(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC, balance: bool = True
) -> DataFrame:
    """Run the logistic regression pipeline end to end from raw files; return test set scores."""
    return _get_experiment_scores(
        spark, data_dir, spec, TrainingConfig("logistic", balance), from_files=True
    )


def experiment_metrics(
    spark: SparkSession,
    data_dir: str,
    spec: FeatureSpec = SPEC,
    training: TrainingConfig = TrainingConfig("tree", balance=True),
) -> DataFrame:
    """Run one experiment, by default a class-balanced decision tree, and return its metrics."""
    return classification_metrics(
        _get_experiment_scores(spark, data_dir, spec, training)
    )


def preview_predictions(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Return five test set customers with their features and decision tree predictions."""
    dataset = _build_dataset(spark, data_dir, spec)
    return experiments.preview(fit_dataset("tree", dataset), dataset.test())


def model_comparison(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Compare all three models, with and without class balancing, on the same train/test split."""
    return selection.compare_models(_build_dataset(spark, data_dir, spec))


def feature_set_comparison(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC, kind: str = "logistic"
) -> DataFrame:
    """Run a feature group ablation and compare the corrected return features with the baseline."""
    base_spec, corrected_spec = (
        replace(spec, corrected=corrected) for corrected in (False, True)
    )
    feature_groups = {
        "profile": base_spec.profile_features,
        "orders": base_spec.order_features,
        "returns": base_spec.return_features,
        "sessions": base_spec.session_features,
    }
    feature_sets = {
        "all": base_spec.features,
        "corrected_returns": corrected_spec.features,
    }
    for group, columns in feature_groups.items():
        feature_sets[f"without_{group}"] = [
            f for f in base_spec.features if f not in columns
        ]

    extra_features = [
        name for name in corrected_spec.features if name not in base_spec.features
    ]
    features_df = customer_feature_table(spark, data_dir, base_spec).join(
        return_features(spark, data_dir, spec).select("customer_id", *extra_features),
        "customer_id",
    )
    features = [*base_spec.features, *extra_features]
    dataset = Dataset.split(labelled_examples(features_df, features), features)
    return selection.compare_feature_sets(dataset, feature_sets, kind)


def logistic_penalty_search(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Compare default and weaker logistic regularisation using three-fold cross-validation."""
    return selection.search_penalty(_build_dataset(spark, data_dir, spec))


def out_of_time_backtest(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Train on purchase churn two quarters before the reporting month; score the next quarter."""
    train_cutoff, test_cutoff, _ = month_starts(spec.as_of, 7)[::3]
    return experiments.backtest(spark, data_dir, spec, train_cutoff, test_cutoff)


def score_all_customers(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Save and reload a class-balanced logistic model, then score every account with a session."""
    output_dir = new_temp_path(spark, "scoring")
    build_feature_tables(spark, data_dir, output_dir, spec, export_text=False)
    scoring.train_model(spark, output_dir, spec)
    return scoring.score_customers(spark, output_dir).read()


def score_new_delivery(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Save a model trained on the typed tables, ingest the delivery and rescore all customers."""
    output_dir = new_temp_path(spark, "scoring")
    shop = IncrementalShop(spark, data_dir, output_dir, spec)
    store = shop.start()
    scoring.train_model(spark, output_dir, spec)
    return (
        shop.apply(data_dir)
        .read()
        .join(store.combined(), "customer_id")
        .select(
            "customer_id",
            "sum_orders",
            "count_orders",
            "receipts_with_returns",
            "session_count",
            "missing_features",
            "previous_probability",
            "probability",
        )
    )


def logistic_coefficients(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Return the logistic intercept and named coefficients; positive values raise churn risk."""
    dataset = _build_dataset(spark, data_dir, spec)
    return inspection.coefficients(fit_dataset("logistic", dataset), dataset.train())


def customer_risk_reasons(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Return the three features that most increase each test set customer's predicted risk."""
    dataset = _build_dataset(spark, data_dir, spec)
    model = fit_dataset("logistic", dataset)
    return inspection.risk_reasons(model, dataset.train(), dataset.test())


def decision_tree_nodes(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Return the decision tree as readable rules, with the training sample count at each node."""
    dataset = _build_dataset(spark, data_dir, spec)
    return experiments.publish_tree_rules(
        dataset, new_temp_path(spark, "experiment")
    ).read()


def tree_model_summary(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Return the tree count, depth and node count of both tree models."""
    dataset = _build_dataset(spark, data_dir, spec)

    def fit_and_summarise(kind: str) -> DataFrame:
        summary = inspection.tree_size(spark, fit_dataset(kind, dataset))
        return summary.select(F.lit(kind).alias("model"), "*")

    summaries = run_concurrently(
        spark, [partial(fit_and_summarise, kind) for kind in ("tree", "boosted")]
    )
    return reduce(DataFrame.unionByName, summaries)


def boosting_round_curve(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Return the ensemble size, training loss and test loss after each boosting round."""
    dataset = _build_dataset(spark, data_dir, spec)
    model = fit_dataset("boosted", dataset)
    return inspection.boosting_curve(model, dataset.train(), dataset.test())


def boosted_feature_importance(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Rank features by their share of the split gain in the boosted trees."""
    model = fit_dataset("boosted", _build_dataset(spark, data_dir, spec))
    return inspection.feature_importance(spark, model)


def customer_segments(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Assign each example to one of eight behaviour segments, with its distance to the centroid."""
    return _build_segments(spark, data_dir, spec).select(
        "customer_id", "label", "segment", "distance"
    )


def segment_profiles(
    spark: SparkSession, data_dir: str, spec: FeatureSpec = SPEC
) -> DataFrame:
    """Return the size, centroid and churn rate of each behaviour segment."""
    return segments.segment_profiles(_build_segments(spark, data_dir, spec))


def _build_dataset(spark: SparkSession, data_dir: str, spec: FeatureSpec) -> Dataset:
    return Dataset.split(training_examples(spark, data_dir, spec), spec.features)


def _build_segments(spark: SparkSession, data_dir: str, spec: FeatureSpec) -> DataFrame:
    examples = training_examples(spark, data_dir, spec)
    return publish_segments(
        examples, spec.features, new_temp_path(spark, "segments")
    ).read()


def _get_experiment_scores(
    spark: SparkSession,
    data_dir: str,
    spec: FeatureSpec,
    training: TrainingConfig,
    from_files: bool = False,
) -> DataFrame:
    output_dir = new_temp_path(spark, "experiment")
    return experiments.run_experiment(
        spark, data_dir, output_dir, spec, training, from_files=from_files
    ).scores
