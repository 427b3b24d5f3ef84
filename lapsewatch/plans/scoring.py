"""Train and save a model, then reuse it for batch scoring of all customers."""

from pyspark.sql import SparkSession

from lapsewatch.models.classifiers import ChurnModel, fit_dataset
from lapsewatch.plans.experiments import TrainingConfig
from lapsewatch.plans.features import FeatureStore
from lapsewatch.sources.stored import StoredTable, VersionedFolder
from lapsewatch.spec import FeatureSpec


def train_model(
    spark: SparkSession,
    output_dir: str,
    spec: FeatureSpec,
    config: TrainingConfig = TrainingConfig(balance=True),
) -> ChurnModel:
    """Fit a model on the feature tables in `output_dir` and save it with its feature order."""
    dataset = config.dataset(FeatureStore(spark, output_dir), spec)
    model = fit_dataset(config.kind, dataset, config.balance)
    with _saved_models(spark, output_dir).new_version() as folder:
        model.save(folder)
    return model


def load_model(spark: SparkSession, output_dir: str) -> ChurnModel:
    """Load the latest model saved by `train_model`."""
    return ChurnModel.load(_saved_models(spark, output_dir).latest_folder())


def score_customers(spark: SparkSession, output_dir: str) -> StoredTable:
    """Score every customer in the stored feature tables, labelled or not, with the saved model."""
    model = load_model(spark, output_dir)
    scores = StoredTable(spark, f"{output_dir}/scores")
    scores.replace(model.score_table(FeatureStore(spark, output_dir).combined()))
    return scores


def _saved_models(spark: SparkSession, output_dir: str) -> VersionedFolder:
    return VersionedFolder(spark, f"{output_dir}/model")
