"""Check that physical query plans scale to large inputs."""

import re

import pytest

from lapsewatch.operators import returns
from lapsewatch.operators.narrowing import build_bloom_filter, build_range_predicate
from lapsewatch.queries import (
    activity,
    evaluation,
    examples,
    feature_groups,
    features,
    insights,
)
from lapsewatch.runtime import materialize, create_literal_df
from tests.support import CLUSTER_LIKE_CONF, settings


@pytest.fixture
def plan_of(spark, awkward_dir, capsys):
    def explain(query) -> str:
        with settings(spark, CLUSTER_LIKE_CONF):
            query(spark, awkward_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        (features.profile_features, 1, 0),
        (features.order_features, 2, 3),
        (features.session_features, 2, 2),
        (examples.training_examples, 6, 7),
    ],
)
def test_feature_queries_have_expected_scan_and_shuffle_counts(
    plan_of, query, scans, shuffles
):
    plan = plan_of(query)
    assert (nodes(plan, "Scan parquet"), nodes(plan, "Exchange")) == (scans, shuffles)
    assert "user_agent" not in plan and "return_reason" not in plan


@pytest.mark.parametrize(
    "query",
    [
        examples.training_examples,
        features.recent_activity_features,
        activity.match_returns,
        activity.unmatched_returns,
        evaluation.run_agreement,
        evaluation.threshold_sweep,
        insights.product_return_rates,
        insights.cohort_retention,
        insights.approx_active_customers,
    ],
)
def test_no_forced_broadcast_cross_join_python_udf_or_single_partition(plan_of, query):
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan_of(query))


def test_feature_group_prunes_unused_columns(plan_of):
    plan = plan_of(feature_groups.total_spend)
    assert "struct<customer_id:bigint,receipt_id:bigint,price:decimal(18,2)>" in plan


def test_shortlist_pushes_down_filter_and_limits_before_shuffle(plan_of):
    plan = plan_of(insights.retention_shortlist)
    assert "EqualTo(run_name,boosted_plain)" in plan
    assert "row_number(), 100, Partial" in plan


@pytest.mark.parametrize(
    "query", [feature_groups.return_source_count, feature_groups.return_total]
)
def test_return_counts_do_not_scan_receipts(plan_of, query):
    plan = plan_of(query)
    assert nodes(plan, "Scan parquet") == 2 and "receipt_id" not in plan


def test_quality_report_does_not_shuffle_free_text_columns(plan_of):
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\n(.*)", plan_of(insights.input_quality_report), re.M
    )
    assert shuffle_inputs and not re.search(
        "user_agent|return_reason", " ".join(shuffle_inputs)
    )


def test_unmatched_returns_scans_receipts_twice(plan_of, monkeypatch):
    def explain_and_materialize(df):
        df.explain("formatted")
        return materialize(df)

    monkeypatch.setattr(returns, "materialize", explain_and_materialize)
    assert (
        len(
            re.findall("Location: .*receipt_lines", plan_of(activity.unmatched_returns))
        )
        == 2
    )


def test_bloom_filter_keeps_all_matching_keys_with_few_false_positives(spark):
    keys_df = spark.range(0, 1_000_000, 50)
    filtered_df = build_bloom_filter(keys_df, 20_000)(
        spark.range(1_000_000).selectExpr("int(id) AS id")
    )
    assert (
        filtered_df.filter("id % 50 = 0").count() == 20_000
        and filtered_df.count() < 30_000
    )


def test_range_predicate_adds_separate_range_for_late_row(spark):
    days_df = create_literal_df(spark, [(3,), (700,), (702,), (None,)], "id long")
    filtered_df = spark.range(1000).filter(
        build_range_predicate(days_df, "id", reach=1)
    )
    assert [row.id for row in filtered_df.collect()] == [2, 3, 4, *range(699, 704)]
