"""Check that every query with reference SQL matches DuckDB's result on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lapsewatch.queries.catalog import QUERIES
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    run_duckdb_query,
    get_reference_sql,
)

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
# Exclude feature groups: they are only column projections of tables that are already tested.
FULL_TABLE_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if not QUERIES[name].__module__.endswith("feature_groups")
]

CASES = [
    *(("sample", name) for name in QUERIES_WITH_SQL),
    *(("odd_rows_and_hot_keys", name) for name in FULL_TABLE_QUERIES),
    *(("empty", name) for name in FULL_TABLE_QUERIES),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward_dir, empty_dir):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""
    cluster_like_session = spark.newSession()
    for key, value in CLUSTER_LIKE_CONF.items():
        cluster_like_session.conf.set(key, str(value))
    datasets = {
        "sample": (spark, data_dir),
        "odd_rows_and_hot_keys": (cluster_like_session, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def assert_matches_sql(dataset: str, query_name: str) -> None:
        session, input_dir = datasets[dataset]
        assert_same_rows(
            QUERIES[query_name](session, input_dir),
            run_duckdb_query(get_reference_sql(query_name), input_dir),
        )

    tests = [test for test in request.session.items if test.module is request.module]
    selected_cases = [
        (test.callspec.params["shop"], test.callspec.params["name"]) for test in tests
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(assert_matches_sql, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("shop", "name"), CASES)
def test_query_matches_reference_sql(comparisons, shop, name):
    comparisons[shop, name].result()
