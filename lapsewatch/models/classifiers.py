"""A common interface to the three churn classifiers.

They train directly on `label` rather than on a frequency-ordered index, so 1 means churn in every
prediction, probability and coefficient, regardless of which class is the majority.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    ProbabilisticClassificationModel,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.labels import DEFAULT_SEED
from lapsewatch.models.categories import INDEXED_VECTOR, fit_indexer
from lapsewatch.models.dataset import VECTOR, Dataset, with_vector
from lapsewatch.operators.examples import count_missing, label_counts, assemble_features

# minInfoGain prevents splits whose gain is only floating-point noise.
_TREE_PARAMS = {
    "maxDepth": 5,
    "maxBins": 32,
    "minInfoGain": 1e-12,
    "seed": DEFAULT_SEED,
}

_CLASSIFIERS = {
    "tree": (DecisionTreeClassifier, {"impurity": "gini", **_TREE_PARAMS}),
    "boosted": (GBTClassifier, {"maxIter": 10, "stepSize": 0.1, **_TREE_PARAMS}),
    "logistic": (LogisticRegression, {"maxIter": 20, "regParam": 0.5}),
}
MODEL_KINDS = tuple(_CLASSIFIERS)


@dataclass(frozen=True)
class ChurnModel:
    """Fitted pipeline stages, ending with the classifier, and the feature order they expect."""

    features: Sequence[str]
    stages: Sequence[Transformer]

    @property
    def classifier(self) -> ProbabilisticClassificationModel:
        return self.stages[-1]

    def prepare(self, examples: DataFrame) -> DataFrame:
        """Add the feature vector and apply the preprocessing stages."""
        return PipelineModel(list(self.stages[:-1])).transform(with_vector(examples))

    def score(self, examples: DataFrame) -> DataFrame:
        """Add the `prediction` and churn `probability` columns to the examples."""
        return self.classifier.transform(self.prepare(examples)).select(
            *examples.columns,
            F.expr("CAST(prediction AS INT) AS prediction"),
            vector_to_array("probability")[1].alias("probability"),
        )

    def score_table(self, table: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Score every row of a feature table, counting null features and imputing them with 0."""
        with_missing_count = table.withColumn(
            "missing_features", count_missing(self.features)
        )
        examples = assemble_features(with_missing_count, self.features, missing="zero")
        projected = examples.select(
            "customer_id", *passthrough_columns, "missing_features", "features"
        )
        return self.score(projected).drop("features")

    def save(self, path: str) -> None:
        """Save as a plain Spark pipeline whose first stage records the feature order."""
        assembler = VectorAssembler(inputCols=list(self.features), outputCol=VECTOR)
        PipelineModel([assembler, *self.stages]).save(path)

    @classmethod
    def load(cls, path: str) -> "ChurnModel":
        assembler, *stages = PipelineModel.load(path).stages
        return cls(assembler.getInputCols(), stages)


def fit_model(
    kind: str,
    train: DataFrame,
    features: Sequence[str],
    population: DataFrame | None = None,
    train_counts: Counter | None = None,
    **params: object,
) -> ChurnModel:
    """Fit a "tree", "boosted" or "logistic" model; `params` override its default Spark parameters.

    The boosted model treats features with at most two distinct values in `population` (default:
    `train`) as categorical. The population's labels are never used. Pass precomputed label counts
    as `train_counts` to skip the scan that checks that both classes are present.
    """
    if kind not in _CLASSIFIERS:
        raise ValueError(f"kind must be one of {MODEL_KINDS}, not {kind!r}")
    train_counts = train_counts or label_counts(train)
    if not (train_counts[0] and train_counts[1]):
        raise ValueError(
            f"training needs both classes, but has {train_counts[1]} leavers and {train_counts[0]} stayers"
        )
    classifier_cls, defaults = _CLASSIFIERS[kind]
    prepared = with_vector(train)
    stages = []
    features_column = VECTOR
    if kind == "boosted":
        indexer = fit_indexer(train if population is None else population)
        prepared = indexer.transform(prepared)
        stages = [indexer]
        features_column = INDEXED_VECTOR
    # Declare two classes in the metadata so that Spark does not scan for the maximum label.
    prepared = prepared.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
    classifier = classifier_cls(
        featuresCol=features_column, **{**defaults, **params}
    ).fit(prepared)
    return ChurnModel(features, [*stages, classifier])


def fit_dataset(kind: str, dataset: Dataset, balance: bool = False) -> ChurnModel:
    """Call `fit_model` on a dataset's training examples."""
    train = dataset.train(balance)
    return fit_model(
        kind, train, dataset.features, dataset.examples, dataset.train_counts
    )
