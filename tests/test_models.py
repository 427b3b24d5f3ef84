"""Tests for the models on small and degenerate inputs, and for the modelling jobs."""

import json
from pathlib import Path

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import StringIndexer

from lapsewatch.models import inspection, segments, selection
from lapsewatch.models.classifiers import MODEL_KINDS, ChurnModel, fit_model
from lapsewatch.models.dataset import Dataset
from lapsewatch.operators.classification import classification_metrics
from lapsewatch.operators.examples import (
    balance_classes,
    index_labels,
    with_train_test_split,
)
from lapsewatch.operators.feature_stats import compute_feature_correlations
from lapsewatch.plans.examples import publish_indexed_examples
from lapsewatch.plans.experiments import TrainingConfig, run_experiment
from lapsewatch.plans.features import PURCHASE_TABLE, SESSION_TABLE, FeatureStore
from lapsewatch.plans.reports import REPORT_FILE
from lapsewatch.queries.defaults import SPEC
from lapsewatch.runtime import create_literal_df
from lapsewatch.sources.stored import StoredTable
from tests.support import assert_same_rows, index_by_customer, stopping_before_finish

FEATURES = ["noise", "signal", "constant"]


def make_examples_df(spark, rows):
    rows_with_ids = [
        (i, label, [float(x) for x in values]) for i, (label, values) in enumerate(rows)
    ]
    return create_literal_df(
        spark, rows_with_ids, "customer_id bigint, label int, features array<double>"
    )


@pytest.fixture(scope="module")
def mostly_leavers(spark):
    """70 churned and 30 retained customers, separable by a feature with cardinality below maxBins."""
    rows = [(int(i < 70), [i % 2, i % 10 + 500 * (i < 70), 3]) for i in range(100)]
    return make_examples_df(spark, rows)


@pytest.mark.parametrize("kind", MODEL_KINDS)
def test_positive_class_is_churn_when_churners_are_majority(
    spark, mostly_leavers, tmp_path, kind
):
    model = fit_model(kind, mostly_leavers, FEATURES)
    scored_df = model.score(mostly_leavers)
    assert all(
        row.prediction == row.label == (row.probability > 0.5)
        for row in scored_df.collect()
    )

    model.save(str(tmp_path / "model"))
    loaded_model = ChurnModel.load(str(tmp_path / "model"))
    assert loaded_model.features == FEATURES
    assert_same_rows(loaded_model.score(mostly_leavers), scored_df)

    # Score a row with reordered columns, a null, and a category not seen during training.
    schema = "signal int, customer_id bigint, constant int, noise int"
    new_customer_df = create_literal_df(spark, [(550, 1, None, 7)], schema)
    predictions = index_by_customer(
        loaded_model.score_table(new_customer_df), "missing_features", "prediction"
    )
    assert predictions == {1: (1, 1)}
    pipeline_scored_df = PipelineModel.load(str(tmp_path / "model")).transform(
        new_customer_df.fillna(0)
    )
    assert pipeline_scored_df.first().prediction == 1


@pytest.mark.parametrize("condition", ["label = 1", "false"])
def test_training_without_both_classes_raises(mostly_leavers, condition):
    with pytest.raises(ValueError, match="both classes"):
        fit_model("tree", mostly_leavers.filter(condition), FEATURES)


def test_model_inspection_identifies_predictive_feature(spark, mostly_leavers):
    logistic = fit_model("logistic", mostly_leavers, FEATURES)
    terms = inspection.coefficients(logistic, mostly_leavers).collect()
    weights = {row.term: row.coefficient for row in terms}
    assert weights["signal"] > 0 == weights["constant"]
    boosted = fit_model("boosted", mostly_leavers, FEATURES, maxIter=2)
    assert inspection.feature_importance(spark, boosted).first().feature == "signal"
    curve = inspection.boosting_curve(
        boosted, mostly_leavers, mostly_leavers.limit(0)
    ).collect()
    assert [(row.test_loss, row.is_best) for row in curve] == [(None, False)] * 2


@pytest.mark.parametrize("condition", ["true", "label = 0", "label = 1"])
def test_balancing_does_not_downsample_minority_or_single_class(
    mostly_leavers, condition
):
    train_df = mostly_leavers.filter(condition)
    assert balance_classes(train_df).count() == train_df.count()


def test_split_depends_only_on_customer_id_and_seed(mostly_leavers):
    subsets = index_by_customer(with_train_test_split(mostly_leavers), "subset")
    assert (subsets[1], subsets[2], subsets[3]) == ("test", "train", "train")
    assert (
        index_by_customer(
            with_train_test_split(mostly_leavers.repartition(7)), "subset"
        )
        == subsets
    )
    assert (
        index_by_customer(with_train_test_split(mostly_leavers, seed=1), "subset")
        != subsets
    )


@pytest.mark.parametrize("condition", ["true", "customer_id >= 40"])
def test_label_index_matches_string_indexer(mostly_leavers, condition):
    df = mostly_leavers.filter(condition)
    actual = [
        str(row.label) for row in index_labels(df).orderBy("label_index").collect()
    ]
    assert actual == StringIndexer(inputCol="label", outputCol="index").fit(df).labels


def test_metrics_match_spark_evaluator(spark):
    pairs = [(0, 0)] * 5 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 2
    scored_df = create_literal_df(spark, pairs, "label double, prediction double")
    actual = classification_metrics(scored_df).first()
    assert actual.accuracy == actual.micro_f1 == 0.7
    for label in (0, 1):
        evaluator = MulticlassClassificationEvaluator(metricLabel=label)
        for name in ("precision", "recall"):
            expected = evaluator.setMetricName(f"{name}ByLabel").evaluate(scored_df)
            assert actual[f"{name}_{label}"] == pytest.approx(expected)


def test_indexes_only_binary_or_constant_features_and_preserves_zero(spark, output_dir):
    df = make_examples_df(
        spark, [(0, [-1, 9, 4, 1]), (0, [0, 5, 4, 2]), (1, [0, 5, 4, 3])]
    )
    category_maps = publish_indexed_examples(
        df, ["a", "b", "c", "d"], output_dir
    ).collect()
    assert [row[2:] for row in category_maps] == [
        (True, 0, -1),
        (True, 5, 9),
        (True, 4, None),
        (False, None, None),
    ]
    stored_df = StoredTable(spark, f"{output_dir}/indexed_examples").read()
    assert index_by_customer(stored_df, "features") == {
        0: [1, 1, 0, 1],
        1: [0, 0, 0, 2],
        2: [0, 0, 0, 3],
    }


def test_correlation_handles_tiny_variance_and_is_null_for_constants(spark):
    df = make_examples_df(
        spark, [(i % 2, [i * 1e-12, -i * 1e15, 0.1]) for i in range(7)]
    )
    results = compute_feature_correlations(df, ["tiny", "huge", "constant"]).collect()
    correlations = {(row.name_a, row.name_b): row.correlation for row in results}
    assert correlations["tiny", "huge"] == pytest.approx(-1)
    assert correlations["tiny", "constant"] is correlations["constant", "label"] is None
    single_row_results = compute_feature_correlations(
        df.limit(1), ["tiny", "huge", "constant"]
    ).collect()
    assert [row.correlation for row in single_row_results] == [None] * 6


def test_penalty_search_reports_null_auc_for_single_class_folds(spark, mostly_leavers):
    results_df = selection.search_penalty(
        Dataset.split(mostly_leavers.filter("label = 1"), FEATURES)
    )
    assert [(r.auc, r.mean_auc, r.is_best) for r in results_df.collect()] == [
        (None, None, False)
    ] * 9


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 8])
def test_up_to_k_distinct_points_get_separate_segments(spark, distinct_points):
    values = [n for n in range(distinct_points) for _ in range(200 if n == 0 else 1)]
    df = make_examples_df(spark, [(0, [value, 1, 1, 1, 1, 1]) for value in values])
    assignments = segments.segment_customers(
        df, segments.CLUSTERING_FEATURES, restarts=1
    ).collect()
    assert len(assignments) == len(values)
    assert len({row.segment for row in assignments}) == distinct_points
    assert all(row.distance < 1e-9 for row in assignments)


def test_empty_segment_is_assigned_farthest_point(spark):
    schema = "customer_id int, segment int" + "".join(
        f", {c} double" for c in segments.CLUSTERING_FEATURES
    )
    points = [(i, 0, x, 0, 0, 0, 0, 0) for i, x in enumerate([0.0, 0.1, 0.2, 9.0, 9.0])]
    reassigned_df = segments.fill_empty_segments(
        create_literal_df(spark, points, schema), [1]
    )
    assert index_by_customer(reassigned_df, "segment") == {0: 0, 1: 0, 2: 0, 3: 1, 4: 1}


def test_interrupted_experiment_reuses_only_committed_tables(
    spark, data_dir, output_dir
):
    def run():
        config = TrainingConfig("logistic", balance=True)
        return run_experiment(
            spark, data_dir, output_dir, SPEC, config, from_files=True
        )

    with stopping_before_finish("output/session_features/"):
        run()
    store = FeatureStore(spark, output_dir)
    committed_dir = store.table(PURCHASE_TABLE).latest_folder()
    assert not store.table(SESSION_TABLE).exists()

    experiment = run()
    assert store.table(PURCHASE_TABLE).latest_folder() == committed_dir
    assert len(store.table(SESSION_TABLE).superseded_folders()) == 1

    report = experiment.report
    assert {title: len(rows) for title, rows in report.items()} == {
        "class_counts": 8,
        "model": 70,
        "preview": 5,
        "confusion_matrix": 4,
        "metrics": 1,
    }
    assert (
        sum(cell["n"] for cell in report["confusion_matrix"])
        == experiment.scores.count()
    )
    assert json.loads(next(Path(output_dir).rglob(REPORT_FILE)).read_text()) == report
