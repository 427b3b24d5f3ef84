"""Tests for source mixing with hash-threshold sampling."""

from collections import Counter

import pytest

from lapsewatch.llm import mixing, queries
from lapsewatch.llm.mixing import cyclic_weights, plan_mix
from lapsewatch.runtime import create_literal_df
from tests.llm.brute_force import group_by_key, compute_source_targets, words
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_rows,
    read_table_rows,
)

N_DOCUMENTS = {"hot": 5000, "b": 900, "Z": 700, "é": 12, None: 400}
WEIGHTS = {"Z": 1, "b": 2, "hot": 3, "é": 1, None: 2}
CORPUS = [
    (10_000 * source_index + i, "w " * (1 + i % 7), "en", source)
    for source_index, (source, count) in enumerate(N_DOCUMENTS.items())
    for i in range(count)
]


def assert_near_targets(decisions, rows, weights, budget=1.0) -> None:
    sizes = {
        s: sum(n)
        for s, n in group_by_key([(row[3], len(words(row[1]))) for row in rows]).items()
    }
    targets = compute_source_targets(sizes, weights, budget, 3)
    assert to_multiset((r.doc_id, r.size) for r in decisions) == to_multiset(
        (r[0], len(words(r[1]))) for r in rows
    )
    for source, source_rows in group_by_key(
        [(row.source, row) for row in decisions]
    ).items():
        assert source_rows[0].source_size == sizes[source]
        assert source_rows[0].target == pytest.approx(targets[source])
        assert (
            abs(sum(r.taken for r in source_rows) - targets[source])
            <= max(r.size for r in source_rows) / 2 + 1
        )
        copies = {row.copies for row in source_rows}
        assert max(copies) <= min(3, min(copies) + 1)


def test_mixes_meet_budgets_and_smaller_mix_is_subset_of_larger(spark):
    docs = documents(spark, CORPUS)
    assert dict(cyclic_weights(docs).collect()) == WEIGHTS
    mix = plan_mix(docs, cyclic_weights(docs), budgets=(0.3, 1, 5))
    samples = []
    for budget in mix.budgets:
        decisions = mix.decisions(budget).collect()
        assert_near_targets(decisions, CORPUS, WEIGHTS, budget)
        samples.append(Counter({row.doc_id: row.copies for row in decisions}))
    assert (
        samples[0] < samples[1] < samples[2] == Counter({row[0]: 3 for row in CORPUS})
    )
    assert (
        Counter(row.doc_id for row in mix.apply(docs.repartition(5)).collect())
        == samples[1]
    )
    with pytest.raises(ValueError, match="budgets"):
        mix.decisions(0.7)


def test_mix_is_independent_of_bucket_width(spark, monkeypatch):
    docs = documents(spark, CORPUS[::5])
    baseline = to_multiset(plan_mix(docs, cyclic_weights(docs)).decisions())
    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    assert (
        to_multiset(plan_mix(docs.repartition(2), cyclic_weights(docs)).decisions())
        == baseline
    )


def test_mixes_edge_case_rows_and_preserves_columns(spark):
    docs = documents(spark, make_edge_case_rows())
    mix = plan_mix(docs, cyclic_weights(docs))
    decisions = mix.decisions().collect()
    assert_near_targets(
        decisions, make_edge_case_rows(), {"": 1, "books": 2, "web": 3, None: 1}
    )
    mixed = mix.apply(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(
        row.copies for row in decisions
    )


def test_excludes_source_without_weight(spark):
    docs = documents(spark, [(1, "a b", "en", "kept"), (2, "c d", "en", "unlisted")])
    weights = create_literal_df(
        spark, [("kept", 1.0), ("absent", 5.0)], "source string, weight double"
    )
    copies = plan_mix(docs, weights).decisions().select("doc_id", "copies")
    assert dict(copies.collect()) == {1: 2, 2: 0}


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    mix = plan_mix(docs, cyclic_weights(docs))
    assert mix.decisions().isEmpty() and mix.apply(docs).isEmpty()


def test_source_mix_query_meets_targets_on_full_table(spark, small_data_dir):
    rows = read_table_rows(
        small_data_dir, "documents", "doc_id", "text", "lang", "source"
    )
    weights = {
        source: 1 + n % 3 for n, source in enumerate(sorted({row[3] for row in rows}))
    }
    assert_near_targets(
        queries.source_mix(spark, small_data_dir).collect(), rows, weights
    )
