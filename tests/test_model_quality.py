"""Compare the modelling queries with exact reference models fitted on examples from DuckDB."""

import hashlib

import numpy as np
import pandas as pd
import pytest

from lapsewatch.models.segments import CLUSTERING_FEATURES
from lapsewatch.queries import (
    examples_sql,
    features_sql,
    ingestion_sql,
    modelling,
    streams,
)
from lapsewatch.queries.defaults import SPEC
from tests.awkward_shop import generate_learnable_tables
from tests.exact_models import (
    ExactLogistic,
    best_kmeans_cost,
    fit_greedy_tree,
    log_loss,
    roc_auc,
    sigmoid,
    squared_distances,
)
from tests.support import run_duckdb_query, write_shop_tables

EXAMPLES_SQL = f"""
SELECT *, customer_id IN (SELECT customer_id FROM ({examples_sql.BALANCE_CLASSES})) AS is_balanced
FROM ({examples_sql.TRAINING_EXAMPLES}) JOIN ({examples_sql.TRAIN_TEST_SPLIT})
USING (customer_id, label)
"""


def to_pandas_by_customer(table) -> pd.DataFrame:
    pdf = table.toPandas() if hasattr(table, "toPandas") else table.to_pandas()
    return pdf.set_index("customer_id").sort_index(kind="stable")


def split_features_and_labels(examples: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return np.stack(examples.features), examples.label.to_numpy()


@pytest.fixture(scope="module", params=["sample", "odd_rows_and_mostly_leavers"])
def shop_dir(request, data_dir, tmp_path_factory):
    if request.param == "sample":
        return data_dir
    return write_shop_tables(
        tmp_path_factory.mktemp("learnable"), files=3, **generate_learnable_tables()
    )


@pytest.fixture(scope="module")
def examples(shop_dir):
    return to_pandas_by_customer(run_duckdb_query(EXAMPLES_SQL, shop_dir))


@pytest.fixture(scope="module")
def train(examples):
    return examples[examples.subset == "train"]


@pytest.fixture(scope="module")
def held_out(examples):
    return examples[examples.subset == "test"]


@pytest.fixture(scope="module")
def exact_tree(train):
    return fit_greedy_tree(*split_features_and_labels(train))


@pytest.fixture(scope="module")
def exact_logistic(train):
    return ExactLogistic(*split_features_and_labels(train))


@pytest.fixture(scope="module")
def boosted_scores(spark, shop_dir, held_out):
    return validate_scores(
        modelling.boosted_trees_experiment(spark, shop_dir), held_out
    )


def validate_scores(scores_df, expected: pd.DataFrame) -> pd.DataFrame:
    scores = to_pandas_by_customer(scores_df)
    assert scores.label.to_dict() == expected.label.to_dict()
    assert len(scores) == len(expected)
    assert (scores.prediction == (scores.probability > 0.5)).all()
    return scores


def assert_probabilities_close(actual, expected: np.ndarray) -> None:
    assert np.abs(actual.probability.to_numpy() - expected).mean() < 0.001


def test_decision_tree_accuracy_is_close_to_reference(
    spark, shop_dir, held_out, exact_tree
):
    scores = validate_scores(
        modelling.decision_tree_experiment(spark, shop_dir), held_out
    )
    x, y = split_features_and_labels(held_out)
    assert scores.probability.nunique() <= 32
    assert (scores.prediction == y).mean() >= ((exact_tree(x) > 0.5) == y).mean() - 0.05


def test_boosted_trees_auc_is_at_least_comparable_to_single_tree(
    boosted_scores, held_out, exact_tree
):
    x, y = split_features_and_labels(held_out)
    assert (
        roc_auc(y, boosted_scores.probability.to_numpy())
        >= roc_auc(y, exact_tree(x)) - 0.03
    )


def test_logistic_regression_converges_to_reference(
    spark, shop_dir, held_out, exact_logistic
):
    scores = validate_scores(modelling.logistic_experiment(spark, shop_dir), held_out)
    assert_probabilities_close(
        scores, exact_logistic.probability(split_features_and_labels(held_out)[0])
    )


def test_experiment_from_files_trains_on_balanced_ingested_examples(spark, shop_dir):
    ingested = to_pandas_by_customer(
        run_duckdb_query(ingestion_sql.with_delivery_tables(EXAMPLES_SQL), shop_dir)
    )
    test_set = ingested[ingested.subset == "test"]
    scores = validate_scores(modelling.experiment_from_files(spark, shop_dir), test_set)
    reference = ExactLogistic(
        *split_features_and_labels(ingested[ingested.is_balanced])
    )
    assert_probabilities_close(
        scores, reference.probability(split_features_and_labels(test_set)[0])
    )


def test_batch_and_streaming_scores_match_for_all_customers(spark, shop_dir, examples):
    customers = run_duckdb_query(features_sql.CUSTOMER_FEATURE_TABLE, shop_dir)
    features = to_pandas_by_customer(customers)[SPEC.features]
    batch_scores = to_pandas_by_customer(modelling.score_all_customers(spark, shop_dir))
    assert (
        batch_scores.missing_features.to_dict() == features.isna().sum(axis=1).to_dict()
    )
    reference = ExactLogistic(
        *split_features_and_labels(examples[examples.is_balanced])
    )
    assert_probabilities_close(
        batch_scores, reference.probability(features.fillna(0).to_numpy())
    )

    stream_scores = to_pandas_by_customer(
        streams.stream_customer_scores(spark, shop_dir)
    )
    assert stream_scores.session_count.to_dict() == features.session_count.to_dict()
    np.testing.assert_allclose(
        stream_scores.probability, batch_scores.probability, atol=1e-9
    )


def test_backtest_trains_on_earlier_cutoff_and_scores_later_cutoff(spark, shop_dir):
    def load_examples_as_of(cutoff: str) -> pd.DataFrame:
        sql = f"""
            SELECT customer_id, [{", ".join(SPEC.features)}] AS features,
                   (NOT EXISTS (FROM receipt_lines WHERE customer_id = f.customer_id
                                AND signal_date >= DATE '{cutoff}'
                                AND signal_date < DATE '{cutoff}' + 90))::INT AS label
            FROM ({features_sql.features_before(cutoff)}) f
            WHERE COLUMNS(* EXCLUDE (churn_label)) IS NOT NULL"""
        return to_pandas_by_customer(run_duckdb_query(sql, shop_dir))

    train_set = load_examples_as_of("2016-07-01")
    test_set = load_examples_as_of("2016-10-01")
    scores = validate_scores(modelling.out_of_time_backtest(spark, shop_dir), test_set)
    assert_probabilities_close(
        scores,
        ExactLogistic(*split_features_and_labels(train_set)).probability(
            split_features_and_labels(test_set)[0]
        ),
    )


def test_coefficients_minimise_regularised_log_loss(
    spark, shop_dir, train, exact_logistic
):
    coefficients = (
        modelling.logistic_coefficients(spark, shop_dir).toPandas().sort_values("slot")
    )
    intercept = coefficients.iloc[0]
    feature_terms = coefficients.iloc[1:]
    x, y = split_features_and_labels(train)
    assert coefficients.term.tolist() == ["intercept", *SPEC.features]
    np.testing.assert_allclose(
        feature_terms.train_stddev, exact_logistic.deviations, rtol=1e-9
    )
    probability = sigmoid(
        intercept.coefficient + x @ feature_terms.coefficient.to_numpy()
    )
    actual_loss = log_loss(y, probability) + (feature_terms.standardized**2).sum() / 4
    min_loss = (
        log_loss(y, exact_logistic.probability(x))
        + (exact_logistic.standardized**2).sum() / 4
    )
    assert actual_loss == pytest.approx(min_loss, rel=1e-4)


def test_risk_reasons_are_top_feature_contributions(
    spark, shop_dir, held_out, exact_logistic
):
    reasons = to_pandas_by_customer(
        modelling.customer_risk_reasons(spark, shop_dir).orderBy("reason_rank")
    )
    x, _ = split_features_and_labels(held_out)
    z_scores = (x - exact_logistic.means) / np.maximum(
        exact_logistic.deviations, 1e-300
    )
    expected = z_scores * exact_logistic.standardized
    feature_indices = reasons.feature.map(SPEC.features.index).to_numpy().reshape(-1, 3)
    contributions = reasons.contribution.to_numpy().reshape(-1, 3)

    assert reasons.reason_rank.tolist() == [1, 2, 3] * len(held_out)
    np.testing.assert_allclose(
        reasons.feature_value, np.take_along_axis(x, feature_indices, 1).ravel()
    )
    error = np.abs(contributions - np.take_along_axis(expected, feature_indices, 1))
    assert (
        error <= 0.001 * np.abs(np.take_along_axis(z_scores, feature_indices, 1))
    ).all()
    np.testing.assert_allclose(
        contributions, -np.sort(-expected)[:, :3], rtol=0.02, atol=0.001
    )


def test_tree_split_rules_reproduce_node_training_counts(
    spark, shop_dir, train, exact_tree
):
    nodes = {
        row.node_id: row
        for row in modelling.decision_tree_nodes(spark, shop_dir).collect()
    }
    x, y = split_features_and_labels(train)
    node_masks = {1: np.ones(len(y), dtype=bool)}
    num_correct = 0

    def weighted_impurity(node) -> float:
        return node.train_positives * (1 - node.train_positives / node.train_rows)

    for node_id, node in sorted(nodes.items()):
        mask = node_masks[node_id]
        assert (node.train_rows, node.train_positives) == (mask.sum(), y[mask].sum())
        assert 2**node.depth <= node_id < 2 ** (node.depth + 1) <= 64
        if node.feature is None:
            num_correct += (y[mask] == node.prediction).sum()
            continue
        left_mask = x[:, SPEC.features.index(node.feature)] <= node.threshold
        node_masks[2 * node_id], node_masks[2 * node_id + 1] = (
            mask & left_mask,
            mask & ~left_mask,
        )
        assert weighted_impurity(nodes[2 * node_id]) + weighted_impurity(
            nodes[2 * node_id + 1]
        ) < weighted_impurity(node)
    assert num_correct / len(y) >= ((exact_tree(x) > 0.5) == y).mean() - 0.03


def test_final_boosting_round_matches_model_loss_and_size(
    spark, shop_dir, boosted_scores
):
    curve = modelling.boosting_round_curve(spark, shop_dir).toPandas()
    summary = (
        modelling.tree_model_summary(spark, shop_dir).toPandas().set_index("model")
    )
    final_loss = log_loss(boosted_scores.label, boosted_scores.probability)
    assert curve.boosting_round.tolist() == list(range(1, 11))
    assert curve.train_loss.is_monotonic_decreasing
    assert curve.test_loss.iloc[-1] == pytest.approx(final_loss, abs=0.005)
    assert curve.test_loss[curve.is_best].tolist() == [curve.test_loss.min()]
    assert summary.trees.to_dict() == {"tree": 1, "boosted": 10}
    assert summary.depth.max() <= 5
    assert summary.nodes["boosted"] == curve.total_nodes.iloc[-1]


def test_feature_importances_sum_to_one_and_rank_descending(spark, shop_dir, train):
    importances = modelling.boosted_feature_importance(spark, shop_dir).toPandas()
    constant_indices = np.flatnonzero(
        np.ptp(split_features_and_labels(train)[0], axis=0) == 0
    )
    assert importances.sort_values("slot").feature.tolist() == SPEC.features
    assert importances.sort_values("importance_rank").importance.is_monotonic_decreasing
    assert importances.importance.sum() == pytest.approx(1)
    assert not importances[importances.slot.isin(constant_indices)].importance.any()


def test_comparison_evaluates_six_models_on_same_test_set(
    spark, shop_dir, examples, train, held_out
):
    results = modelling.model_comparison(spark, shop_dir).collect()
    x, y = split_features_and_labels(held_out)
    assert len({(row.model, row.balanced) for row in results}) == len(results) == 6
    for row in results:
        train_set = examples[examples.is_balanced] if row.balanced else train
        predict_proba = (
            ExactLogistic(*split_features_and_labels(train_set)).probability
            if row.model == "logistic"
            else None
        )
        reference_accuracy = (
            (
                (
                    predict_proba
                    or fit_greedy_tree(*split_features_and_labels(train_set))
                )(x)
                > 0.5
            )
            == y
        ).mean()
        assert (row.train_rows, row.train_positives) == (
            len(train_set),
            train_set.label.sum(),
        )
        assert row.tp + row.fp + row.fn + row.tn == row.test_rows == len(y)
        assert row.tp + row.fn == row.test_positives == y.sum()
        assert row.accuracy == (row.tp + row.tn) / len(y) >= reference_accuracy - 0.05


def test_metrics_and_preview_use_held_out_customers(spark, shop_dir, held_out):
    metrics = modelling.experiment_metrics(spark, shop_dir).first()
    assert metrics.n == len(held_out)
    assert (metrics.recall_0 + metrics.recall_1) / 2 > 0.6
    preview = to_pandas_by_customer(modelling.preview_predictions(spark, shop_dir))
    np.testing.assert_allclose(
        split_features_and_labels(preview)[0],
        split_features_and_labels(held_out.head(5))[0],
    )


def test_auc_of_each_feature_set_matches_reference(spark, shop_dir, train, held_out):
    results = (
        modelling.feature_set_comparison(spark, shop_dir)
        .toPandas()
        .set_index("feature_set")
    )
    returns = to_pandas_by_customer(
        run_duckdb_query(features_sql.RETURN_FEATURES, shop_dir)
    )
    corrected = returns.filter(like="corrected_").dropna()

    def append_corrected_features(
        examples: pd.DataFrame,
    ) -> tuple[np.ndarray, np.ndarray]:
        joined = examples.join(corrected, how="inner")
        x, y = split_features_and_labels(joined)
        return np.column_stack([x, joined[corrected.columns]]), y

    (x_train, y_train), (x_test, y_test) = append_corrected_features(
        train
    ), append_corrected_features(held_out)
    feature_indices = {
        "all": np.r_[0:69],
        "corrected_returns": np.r_[0:28, 30, 32:72],
        "without_profile": np.r_[10:69],
        "without_orders": np.r_[0:10, 27:69],
        "without_returns": np.r_[0:27, 32:69],
        "without_sessions": np.r_[0:32],
    }
    assert results.features.to_dict() == {
        name: len(indices) for name, indices in feature_indices.items()
    }
    for name, indices in feature_indices.items():
        expected = ExactLogistic(x_train[:, indices], y_train).probability(
            x_test[:, indices]
        )
        assert results.roc_auc[name] == pytest.approx(
            roc_auc(y_test, expected), abs=0.001
        )


def test_penalty_search_matches_reference_cross_validation(spark, shop_dir, train):
    digests = (
        hashlib.md5(f"split:42:{customer_id}".encode()).hexdigest()
        for customer_id in train.index
    )
    folds = np.array([int(digest[:8], 16) % 3 for digest in digests])
    results = modelling.logistic_penalty_search(spark, shop_dir).toPandas()
    x, y = split_features_and_labels(train)
    assert len(results) == 9
    for row in results.itertuples():
        val_mask = folds == row.fold
        reference = ExactLogistic(x[~val_mask], y[~val_mask], row.penalty)
        assert (row.fit_rows, row.validation_rows) == (
            (~val_mask).sum(),
            val_mask.sum(),
        )
        assert row.auc == pytest.approx(
            roc_auc(y[val_mask], reference.probability(x[val_mask])), abs=0.002
        )
    np.testing.assert_allclose(
        results.mean_auc, results.groupby("penalty").auc.transform("mean")
    )
    assert (results.is_best == (results.mean_auc == results.mean_auc.max())).all()


def test_segments_have_near_optimal_kmeans_cost(spark, shop_dir, examples):
    segments = to_pandas_by_customer(modelling.customer_segments(spark, shop_dir))
    raw_features = split_features_and_labels(examples)[0][
        :, [SPEC.features.index(name) for name in CLUSTERING_FEATURES]
    ]
    log_features = np.sign(raw_features) * np.log1p(np.abs(raw_features))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(
        axis=0, ddof=1
    )
    assignments = segments.segment.to_numpy()
    sq_distances = squared_distances(
        points, np.array([points[assignments == s].mean(axis=0) for s in range(8)])
    )

    assert segments.label.to_dict() == examples.label.to_dict()
    np.testing.assert_allclose(
        segments.distance**2,
        sq_distances[np.arange(len(assignments)), assignments],
        atol=1e-9,
    )
    assert (sq_distances.argmin(axis=1) == assignments).mean() >= 0.99
    assert (segments.distance**2).sum() <= 1.05 * best_kmeans_cost(points, 8)


def test_segment_profile_totals_match_examples(spark, shop_dir, examples):
    profiles = modelling.segment_profiles(spark, shop_dir).toPandas()
    assert sorted(profiles.segment) == list(range(8))
    assert profiles.customers.sum() == len(examples)
    assert profiles.customers @ profiles.leaver_share == pytest.approx(
        examples.label.sum()
    )
    assert profiles.customers @ profiles.centre_sum_orders == pytest.approx(0, abs=1e-6)
