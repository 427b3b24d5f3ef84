"""Tests comparing sketch-based approximate queries with exact results."""

import numpy as np
import pytest

from lapsewatch.operators import traffic
from lapsewatch.operators.feature_stats import compute_feature_quantiles
from lapsewatch.queries import examples, examples_sql, insights
from lapsewatch.queries.defaults import SPEC
from tests.support import run_duckdb_query

EXACT_ACTIVE_CUSTOMERS_SQL = """
WITH visits AS (
    SELECT customer_id, start_time::DATE AS day FROM web_sessions WHERE customer_id IS NOT NULL
)
SELECT d.day, count(*) FILTER (v.day = d.day), count(DISTINCT customer_id) FILTER (v.day = d.day),
       count(DISTINCT customer_id) FILTER (v.day > d.day - 7), count(DISTINCT customer_id)
FROM (SELECT DISTINCT day FROM visits) d JOIN visits v ON v.day BETWEEN d.day - 29 AND d.day
GROUP BY d.day ORDER BY d.day
"""


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def any_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(
    values: np.ndarray, quantile_index: int, quantile_value: float
) -> None:
    ranks = (
        np.flatnonzero(np.isclose(np.sort(values), quantile_value, rtol=1e-9, atol=0))
        + 1
    )
    assert (
        np.abs(ranks - len(values) * quantile_index / 32).min()
        <= 0.002 * len(values) + 1
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, any_dir):
    exact = run_duckdb_query(examples_sql.TRAINING_EXAMPLES, any_dir)
    features = np.array(exact["features"].to_pylist())
    quantiles = examples.approx_feature_quantiles(spark, any_dir).collect()
    assert len(quantiles) == (69 * 31 if len(features) else 0)
    for row in quantiles:
        assert row.examples == len(features)
        assert_near_rank(
            features[:, SPEC.features.index(row.feature)], row.cut, row.cut_value
        )


def test_approx_quantiles_stay_accurate_after_merging_many_sketches(spark):
    df = spark.range(0, 200_000, numPartitions=50).selectExpr(
        "array(pow(id, 3)) AS features"
    )
    for row in compute_feature_quantiles(df, ["cube"]).collect():
        assert_near_rank(np.arange(200_000.0) ** 3, row.cut, row.cut_value)


def test_active_customer_estimates_are_close_to_exact_counts(spark, any_dir):
    exact = (
        run_duckdb_query(EXACT_ACTIVE_CUSTOMERS_SQL, any_dir)
        .to_pandas()
        .values.tolist()
    )
    estimated = sorted(insights.approx_active_customers(spark, any_dir).collect())
    assert [list(row[:2]) for row in estimated] == [row[:2] for row in exact]
    for row, exact_row in zip(estimated, exact):
        assert row[2:] == pytest.approx(exact_row[2:], rel=0.03, abs=1)


def test_active_customer_estimates_stay_accurate_when_cardinality_exceeds_sketch_size(
    spark,
):
    sessions = spark.range(600_000).selectExpr(
        "id AS customer_id",
        "TIMESTAMP_NTZ '2016-01-01' + INTERVAL 5 DAYS * (id % 3) AS start_time",
    )
    last_day = max(traffic.estimate_active_customers(sessions).collect())
    assert last_day[1:] == pytest.approx([200_000, 200_000, 400_000, 600_000], rel=0.03)


def test_finds_heavy_hitters_among_many_infrequent_visitors(spark):
    sessions = spark.range(0, 100_000, numPartitions=20).selectExpr(
        """CASE WHEN id % 500 = 0 THEN -1 WHEN id % 1000 = 1 THEN -2 WHEN id > 70000 THEN -3
                ELSE id END AS customer_id"""
    )
    assert sorted(traffic.find_heavy_visitors(sessions).collect()) == [
        (-3, 29_910, 100_000),
        (-1, 200, 100_000),
    ]
