"""Model selection. Candidate models are fitted concurrently on the same dataset."""

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import product
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.labels import customer_sampling_hash
from lapsewatch.models.classifiers import MODEL_KINDS, fit_dataset, fit_model
from lapsewatch.models.dataset import Dataset
from lapsewatch.operators.classification import (
    CONFUSION_CELLS,
    confusion_counts,
    with_metrics,
)
from lapsewatch.operators.ranking import ranking_quality
from lapsewatch.runtime import run_concurrently, create_literal_df

PENALTIES = (0.01, 0.1, 0.5)

# High enough for the solver to converge, even with weak regularization.
_SEARCH_ITERATIONS = 1_000


def compare_models(dataset: Dataset, kinds: Sequence[str] = MODEL_KINDS) -> DataFrame:
    """Evaluate each kind of model, with and without class balancing, on the same test set."""
    spark = dataset.examples.sparkSession
    counts = Counter(
        {(r.stage, r.label): r.examples for r in dataset.class_counts().collect()}
    )

    def get_stage_counts(stage: str) -> tuple[int, int]:
        return counts[stage, 0] + counts[stage, 1], counts[stage, 1]

    def run_trial(kind: str, balance: bool) -> tuple:
        scored = fit_dataset(kind, dataset, balance).score(dataset.test())
        train_counts = get_stage_counts("balanced" if balance else "train")
        return (
            kind,
            balance,
            *train_counts,
            *get_stage_counts("test"),
            *confusion_counts(scored).first(),
        )

    trials = [
        partial(run_trial, kind, balance) for kind in kinds for balance in (False, True)
    ]
    count_columns = (
        "train_rows",
        "train_positives",
        "test_rows",
        "test_positives",
        *CONFUSION_CELLS,
    )
    schema = "model string, balanced boolean, " + ", ".join(
        f"{name} bigint" for name in count_columns
    )
    return with_metrics(
        create_literal_df(spark, run_concurrently(spark, trials), schema)
    )


def compare_feature_sets(
    dataset: Dataset, feature_sets: Mapping[str, Sequence[str]], kind: str = "logistic"
) -> DataFrame:
    """Fit a model on each named feature subset and return its ranking quality on the test set."""

    def run_trial(name: str, features: Sequence[str]) -> DataFrame:
        trial_dataset = dataset.with_features(features)
        scored = fit_dataset(kind, trial_dataset).score(trial_dataset.test())
        return scored.withColumns(
            {"feature_set": F.lit(name), "features": F.lit(len(features))}
        )

    trials = [
        partial(run_trial, name, features) for name, features in feature_sets.items()
    ]
    scored = run_concurrently(dataset.examples.sparkSession, trials)
    return ranking_quality(
        reduce(DataFrame.unionByName, scored), ["feature_set", "features"]
    )


def search_penalty(
    dataset: Dataset, penalties: Sequence[float] = PENALTIES, num_folds: int = 3
) -> DataFrame:
    """Cross-validate the logistic regularization penalty on the training set using ROC AUC.

    A fold's `auc` is null unless its training and validation splits each contain both classes.
    `is_best` marks the penalty with the highest mean AUC; ties go to the stronger penalty.
    """
    spark = dataset.examples.sparkSession
    train = dataset.train().withColumn(
        "fold", customer_sampling_hash("split", dataset.seed) % num_folds
    )
    counts = train.groupBy("fold", "label").count().collect()
    val_counts = [
        Counter({label: n for f, label, n in counts if f == fold})
        for fold in range(num_folds)
    ]
    train_counts = [
        sum(val_counts, Counter()) - fold_counts for fold_counts in val_counts
    ]

    def score_fold(penalty: float, fold: int) -> DataFrame:
        model = fit_model(
            "logistic",
            train.filter(f"fold != {fold}"),
            dataset.features,
            regParam=penalty,
            maxIter=_SEARCH_ITERATIONS,
        )
        scored = model.score(train.filter(f"fold = {fold}"))
        return scored.select(
            F.lit(penalty).alias("penalty"), "fold", "label", "probability"
        )

    grid = list(product(penalties, range(num_folds)))
    valid_trials = [
        (p, fold)
        for p, fold in grid
        if len(val_counts[fold]) == len(train_counts[fold]) == 2
    ]
    aucs = {}
    if valid_trials:
        scored = run_concurrently(
            spark, [partial(score_fold, *trial) for trial in valid_trials]
        )
        metrics = ranking_quality(
            reduce(DataFrame.unionByName, scored), ["penalty", "fold"]
        )
        aucs = {(row.penalty, row.fold): row.roc_auc for row in metrics.collect()}

    mean_aucs = {
        p: fmean(auc for (penalty, _), auc in aucs.items() if penalty == p)
        for p, _ in aucs
    }
    best_penalty = max(mean_aucs, key=lambda p: (mean_aucs[p], p), default=None)
    return create_literal_df(
        spark,
        (
            (
                p,
                f,
                train_counts[f].total(),
                val_counts[f].total(),
                aucs.get((p, f)),
                mean_aucs.get(p),
                p == best_penalty,
            )
            for p, f in grid
        ),
        "penalty double, fold int, fit_rows bigint, validation_rows bigint, auc double,"
        " mean_auc double, is_best boolean",
    )
