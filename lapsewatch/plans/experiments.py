"""Experiments: train a model, score held-out customers and report evaluation metrics."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.functions.labels import DEFAULT_SEED
from lapsewatch.models import inspection
from lapsewatch.models.classifiers import ChurnModel, fit_dataset, fit_model
from lapsewatch.models.dataset import Dataset
from lapsewatch.operators.classification import classification_metrics, confusion_matrix
from lapsewatch.operators.examples import (
    TRAIN_SHARE,
    labelled_examples,
    assemble_features,
)
from lapsewatch.operators.feature_table import build_point_in_time_features
from lapsewatch.operators.history import label_by_inactivity
from lapsewatch.plans.features import FeatureStore, build_feature_tables
from lapsewatch.plans.reports import Report, write_report
from lapsewatch.runtime import run_concurrently, materialize
from lapsewatch.sources.delivery import FEEDS, Feed
from lapsewatch.sources.stored import StoredTable
from lapsewatch.sources.tables import ShopTables
from lapsewatch.spec import FeatureSpec

PREVIEW_ROWS = 5
SCORE_COLUMNS = ("customer_id", "label", "prediction", "probability")


@dataclass(frozen=True)
class TrainingConfig:
    """Model training settings.

    Attributes:
        kind: "tree", "boosted" or "logistic".
        balance: downsample non-churners in the training set to match the number of churners.
        missing: null feature handling: "drop" the example, impute "zero", or raise an "error".
        train_share: fraction of the examples used for training; the rest is held out.
        seed: random seed for the train/test split and downsampling.
    """

    kind: str = "logistic"
    balance: bool = False
    missing: str = "drop"
    train_share: float = TRAIN_SHARE
    seed: int = DEFAULT_SEED

    @property
    def run_name(self) -> str:
        return f"{self.kind}_{'balanced' if self.balance else 'plain'}"

    def dataset(self, store: FeatureStore, spec: FeatureSpec) -> Dataset:
        """Build a train/test split of labelled examples from the two stored feature tables."""
        examples = labelled_examples(store.combined(), spec.features, self.missing)
        return Dataset.split(examples, spec.features, self.train_share, self.seed)


@dataclass(frozen=True)
class ExperimentResult:
    """A fitted model, its stored scores for the held-out customers, and its report."""

    model: ChurnModel
    scores: DataFrame
    report: Report


def run_experiment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    spec: FeatureSpec,
    config: TrainingConfig = TrainingConfig(),
    *,
    from_files: bool = False,
    feeds: Sequence[Feed] = FEEDS,
    mode: str = "resume",
) -> ExperimentResult:
    """Build both feature tables from `data_dir`, train and evaluate a model, and write a report.

    `mode` is the write mode of the feature tables. By default, completed tables in `output_dir`
    with the same inputs and `spec` are reused, so experiments share them and an interrupted
    run resumes. Pass "ignore" to train on tables maintained by streaming or refresh jobs.
    """
    store = build_feature_tables(
        spark,
        data_dir,
        output_dir,
        spec,
        from_files=from_files,
        feeds=feeds,
        export_text=False,
        mode=mode,
    )
    dataset = config.dataset(store, spec)
    model = fit_dataset(config.kind, dataset, config.balance)

    def describe_model() -> DataFrame:
        if config.kind == "logistic":
            return inspection.coefficients(model, dataset.train(config.balance))
        return inspection.tree_size(spark, model)

    table = StoredTable(spark, f"{output_dir}/experiments/{config.run_name}")
    with table.replacing(model.score(dataset.test()).select(*SCORE_COLUMNS)) as (
        scores,
        folder,
    ):
        sections = {
            "class_counts": dataset.class_counts,
            "model": describe_model,
            "preview": partial(preview, model, dataset.test()),
            "confusion_matrix": partial(confusion_matrix, scores),
            "metrics": partial(classification_metrics, scores),
        }
        report = write_report(spark, folder, sections)
    return ExperimentResult(model, scores, report)


def publish_tree_rules(dataset: Dataset, output_dir: str) -> StoredTable:
    """Fit a decision tree and write its rules as a table, with a report of the tree size."""
    spark = dataset.examples.sparkSession
    model = fit_dataset("tree", dataset)
    rules = StoredTable(spark, f"{output_dir}/tree_rules")
    with rules.replacing(inspection.tree_nodes(spark, model)) as (_, folder):
        write_report(
            spark, folder, {"model": partial(inspection.tree_size, spark, model)}
        )
    return rules


def preview(
    model: ChurnModel, examples: DataFrame, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Score the first `rows` examples by customer ID, keeping their features."""
    return model.score(examples.orderBy("customer_id").limit(rows))


def backtest(
    spark: SparkSession,
    data_dir: str,
    spec: FeatureSpec,
    train_cutoff: date,
    test_cutoff: date,
    horizon_days: int = 90,
    model_type: str = "logistic",
) -> DataFrame:
    """Train on features as of `train_cutoff` and score features as of `test_cutoff`.

    At each cutoff the label is whether the customer makes no purchase in the next `horizon_days`.
    The stored churn label is not used, so no data after `test_cutoff` leaks into the model.
    """
    if train_cutoff + timedelta(horizon_days) > test_cutoff:
        raise ValueError("the training labels must be known by the test cutoff")
    shop = ShopTables(spark, data_dir)

    def build_examples(cutoff: date) -> DataFrame:
        features_df = build_point_in_time_features(
            shop.accounts,
            shop.receipts,
            shop.returns,
            shop.sessions,
            replace(spec, as_of=cutoff),
        )
        assembled_df = assemble_features(features_df, spec.features).select(
            "customer_id", "features"
        )
        return materialize(
            label_by_inactivity(assembled_df, shop.receipts, cutoff, horizon_days)
        )

    cutoffs = (train_cutoff, test_cutoff)
    train_df, test_df = run_concurrently(
        spark, [partial(build_examples, cutoff) for cutoff in cutoffs]
    )
    return (
        fit_model(model_type, train_df, spec.features)
        .score(test_df)
        .select(*SCORE_COLUMNS)
    )
