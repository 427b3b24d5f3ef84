"""Check that salted joins and running totals match naive results and spread hot keys across tasks."""

from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lapsewatch.operators.running import with_running_totals
from lapsewatch.operators.skew import (
    HOT_ROWS_SETTING,
    hot_keys,
    lookup_join,
    salted_join,
)
from lapsewatch.runtime import create_literal_df
from tests.support import CLUSTER_LIKE_CONF, assert_same_rows, settings

few_examples = hypothesis_settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module", autouse=True)
def as_on_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


def max_partition_share(df) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_ids = df.withColumn("task", F.spark_partition_id()).toPandas().task
    return partition_ids.value_counts(normalize=True).max()


def make_keyed_df(spark, id_col: str, rows_per_key: dict):
    keys = [key for key, count in rows_per_key.items() for _ in range(count)]
    return create_literal_df(spark, enumerate(keys), f"{id_col} int, key bigint")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_with_skew_on_either_or_both_sides(spark, how):
    left_df = make_keyed_df(
        spark, "l", {1: 60, 2: 2, 3: 30, 4: 1, 5: 40, 6: 1, None: 40}
    )
    right_df = make_keyed_df(spark, "r", {1: 2, 2: 60, 3: 30, 4: 1, 7: 40, None: 40})
    skew_kwargs = {
        "hot_left": hot_keys(left_df, ["key"]),
        "hot_right": hot_keys(right_df, ["key"]),
    }
    assert_same_rows(
        salted_join(left_df, right_df, ["key"], how, **skew_kwargs),
        left_df.join(right_df, "key", how),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how):
    df = make_keyed_df(spark, "l", {1: 60, 2: 2, 5: 40, 6: 1, None: 40})
    lookup_df = make_keyed_df(spark, "r", {1: 1, 2: 1, 7: 1, None: 1})
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_salt_count_scales_with_rows_per_key(spark):
    df = make_keyed_df(spark, "l", {1: 9, 2: 10, 3: 45, 4: 900})
    with settings(spark, {HOT_ROWS_SETTING: 10, "spark.sql.shuffle.partitions": 20}):
        skewed_keys = hot_keys(df, ["key"])
    assert dict(df.select("key", skewed_keys.salts).collect()) == {
        1: 1,
        2: 2,
        3: 8,
        4: 20,
    }


def test_salted_joins_spread_duplicate_rows_across_partitions(spark):
    df = spark.range(0, 9000, numPartitions=64).selectExpr(
        "if(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(9000).toDF("key")
    assert max_partition_share(df.join(lookup_df, "key")) > 0.5
    assert max_partition_share(lookup_join(df, lookup_df, ["key"])) < 0.3
    skewed_keys = hot_keys(df, ["key"])
    assert (
        max_partition_share(
            salted_join(lookup_df, df, ["key"], "left", hot_right=skewed_keys)
        )
        < 0.3
    )


def test_running_totals_spread_duplicate_rows_across_partitions(spark):
    df = spark.range(0, 9000, numPartitions=64).selectExpr(
        "0 AS key", "0 AS place", "1 AS one"
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 32}):
        totals_df = with_running_totals(df, ["key"], ["place"], sums=["one"])
        assert max_partition_share(totals_df) < 0.3
        assert sorted(row.one_before for row in totals_df.collect()) == list(
            range(9000)
        )


@few_examples
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "a", "a", "b", None]), st.none() | st.integers(-9, 9)
        ),
        min_size=20,
        max_size=60,
    )
)
def test_running_totals_match_python_reference(spark, pairs):
    rows = [
        (key, position, value, value) for position, (key, value) in enumerate(pairs)
    ]
    expected = {}
    for _, group in groupby(
        sorted(rows, key=lambda r: (str(r[0]), -r[1])), key=lambda r: r[0]
    ):
        group, preceding = list(group), []
        total = sum(value or 0 for _, _, value, _ in group)
        for _, position, value, _ in group:
            expected[position] = (sum(preceding), total, max(preceding, default=None))
            preceding += [] if value is None else [value]

    df = create_literal_df(spark, rows, "key string, place int, x int, y int")
    totals_df = with_running_totals(
        df, ["key"], [F.desc("place")], sums=["x"], maxima=["y"]
    )
    assert {
        r.place: (r.x_before, r.x_total, r.y_before) for r in totals_df.collect()
    } == expected
