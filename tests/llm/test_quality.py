"""Tests for quality rule counts, the language model and filtering. Low-quality samples are synthetic."""

import random
from collections import Counter
from functools import reduce
from itertools import pairwise
from operator import or_
from pathlib import Path
from string import ascii_lowercase
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.llm import kneser_ney, ngrams, quality, queries, vocabulary
from lapsewatch.llm.arrays import Words, unpack_binary_array
from lapsewatch.llm.families import with_cluster_weights
from lapsewatch.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    LanguageModel,
    estimate_discounts,
)
from lapsewatch.llm.quality import (
    QualityRules,
    drop_low_quality,
    evaluate_quality,
    train_model,
)
from lapsewatch.llm.scratch import Scratch
from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import settings


def get_word_ids(model: LanguageModel, texts: list[str]) -> list[list[int]]:
    words = Words.split(*unpack_binary_array(pa.array(texts, pa.binary())))
    ids = model.vocabulary.ids(words, words.hashes()).tolist()
    return [ids[start:end] for start, end in pairwise(words.offsets)]


def collect_weights(spark, texts: list[str]) -> list[float]:
    df = documents(spark, enumerate(texts)).selectExpr(
        "doc_id AS key", "binary(text) AS text"
    )
    with Scratch(spark, "weights") as scratch:
        return [
            row.weight
            for row in with_cluster_weights(df, scratch).orderBy("key").collect()
        ]


def generate_sentences(seed: int) -> list[str]:
    """Generate words from a Markov chain over a 300-word vocabulary with three successors per word."""
    rng, word_ids = random.Random(seed), [seed % 300]
    for _ in range(120):
        word_ids.append((7 * word_ids[-1] + rng.choice([1, 38, 125])) % 300)
    return [f"word{word_id}" for word_id in word_ids]


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert estimate_discounts([100, 0, 20, 10]) == FALLBACK_DISCOUNTS


@pytest.mark.parametrize("order", [1, 3, 4])
def test_saved_model_matches_reference_on_seen_and_unseen_text(
    spark, output_dir, order
):
    train_texts = [generate_text(i, 3 * i) for i in range(50)]
    eval_texts = [
        *train_texts[:8],
        generate_text("unseen", 60),
        "NEW 17 shapes, of# words |",
    ]
    rules = QualityRules(order=order, min_word_share=0.002)
    train_model(documents(spark, enumerate(train_texts)), output_dir, rules)
    model = LanguageModel.load(spark, output_dir)
    assert 10 < len(model.vocabulary.word_hashes) <= 500

    weights = collect_weights(spark, train_texts)
    n_symbols = model.vocabulary.n_ids - 1
    reference = brute_force.KneserNey(
        get_word_ids(model, train_texts), weights, order, n_symbols
    )
    with settings(spark, {"spark.sql.shuffle.partitions": order * model.n_shards}):
        actual = evaluate_quality(
            documents(spark, enumerate(eval_texts)), model=model
        ).orderBy("doc_id")
    expected = [reference.perplexity(ids) for ids in get_word_ids(model, eval_texts)]
    assert [row.perplexity for row in actual.collect()] == pytest.approx(
        expected, rel=1e-5
    )

    words = [text.split() for text in train_texts]
    reference = brute_force.KneserNey(
        words, weights, order, len(set().union(*words)) + 2
    )
    expected = [reference.perplexity(text.split()) for text in eval_texts]
    assert [row.word_perplexity for row in actual.collect()] == pytest.approx(
        expected, rel=1e-5
    )


def test_word_perplexity_matches_reference_across_partitions_and_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(ngrams, "NGRAMS_PER_PART", 5_000)
    monkeypatch.setattr(ngrams, "NGRAMS_PER_PASS", 25_000)
    texts = [
        *(generate_text(i, 3 * i) for i in range(50)),
        " ".join(f"w{i}" for i in range(1 << 15)),
    ]
    words = [text.split() for text in texts]
    n_symbols = len(set().union(*words)) + 2
    reference = brute_force.KneserNey(
        words, collect_weights(spark, texts), 3, n_symbols
    )
    actual = (
        evaluate_quality(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    expected = [reference.perplexity(text) for text in words[:12]]
    assert len(actual) == len(texts)
    assert [row.word_perplexity for row in actual[:12]] == pytest.approx(
        expected, rel=1e-5
    )


def test_scratch_tables_never_hold_all_ngrams_at_once(spark, monkeypatch):
    files = []
    disk_usage = []
    original_store = Scratch.store

    def spy_store(scratch, df, name):
        stored = original_store(scratch, df, name)
        files.extend(Path(urlparse(uri).path) for uri in stored.inputFiles())
        disk_usage.append(sum(file.stat().st_size for file in files if file.exists()))
        return stored

    monkeypatch.setattr(Scratch, "store", spy_store)
    monkeypatch.setattr(ngrams, "NGRAMS_PER_PASS", 300_000)
    words = [f"w{i}" for i in range(10_000)]
    texts = [" ".join(random.Random(i).choices(words, k=2000)) for i in range(250)]
    assert evaluate_quality(documents(spark, enumerate(texts))).count() == len(texts)
    assert max(disk_usage) < sum(map(len, texts))


def test_word_counts_are_not_shuffled_as_one_row_per_word(
    spark, output_dir, monkeypatch
):
    outputs = []
    original_map_batches = vocabulary.map_batches

    def spy_map_batches(*args):
        df = original_map_batches(*args)
        outputs.append(df.collect())
        return df

    monkeypatch.setattr(vocabulary, "map_batches", spy_map_batches)
    monkeypatch.setattr(vocabulary, "_TEXT_BYTES_PER_PART", 20_000, raising=False)
    texts = [generate_text(i, 500) for i in range(40)]
    train_model(documents(spark, enumerate(texts)), output_dir)
    expected = Counter(" ".join(texts).split())
    assert len(outputs[0]) < len(expected) / 20
    assert sorted(row.seen for row in outputs[-1]) == sorted(expected.values())


def test_scoring_passes_share_corpus_scans(spark, output_dir, monkeypatch):
    docs = documents(spark, enumerate(generate_text(i, 100) for i in range(60)))
    model = train_model(docs, output_dir)
    single_pass_result = to_multiset(evaluate_quality(docs, model=model))
    scans, original_blocks = [], quality._blocks

    def spy_blocks(texts, vocab):
        scans.append(texts)
        return original_blocks(texts, vocab)

    monkeypatch.setattr(quality, "_blocks", spy_blocks)
    monkeypatch.setattr(quality, "passes_for", lambda *_: 3)
    assert to_multiset(evaluate_quality(docs, model=model)) == single_pass_result
    assert len(scans) == 2


def test_counts_ngrams_for_both_views_in_one_corpus_scan(
    spark, output_dir, monkeypatch
):
    scan_flags = []
    original_map_batches = ngrams.map_batches

    def spy_map_batches(df, *args, **kwargs):
        scan_flags.append("text" in df.columns)
        return original_map_batches(df, *args, **kwargs)

    monkeypatch.setattr(ngrams, "map_batches", spy_map_batches)
    train_model(
        documents(spark, enumerate(generate_text(i, 100) for i in range(20))),
        output_dir,
    )
    assert sum(scan_flags) == 1


def test_word_shape_covers_whole_word_and_ignores_adjacent_words():
    rng, fragments = random.Random(0), [*"aA1.# \né", "a" * 7, "a" * 15, "1" * 40]
    for _ in range(500):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(8))).encode()
            for _ in range(4)
        ]
        word_flags = [
            word.translate(vocabulary._TRAITS)
            for text in texts
            for word in text.split()
        ]
        expected = [
            min(reduce(or_, flags), vocabulary._WITH_SYMBOLS) for flags in word_flags
        ]
        assert (
            vocabulary._compute_word_shapes(
                Words.split(*unpack_binary_array(pa.array(texts)))
            ).tolist()
            == expected
        )


def test_shard_lookup_returns_all_prefix_matches_without_building_index(monkeypatch):
    monkeypatch.setattr(kneser_ney, "HashIndex", None)
    model = LanguageModel("unused", 3, 1, vocabulary.Vocabulary([], []), [1, 1])
    hashes = np.array([3 << 32, 5 << 32, (5 << 32) + 9, 8 << 32, 2**64 - 1], np.uint64)
    statistics = np.arange(15, dtype=np.float32).reshape(3, 5)
    columns = {
        "block": [None, 7],
        "shard": [0, 0],
        "hashes": [hashes.tobytes(), None],
        "statistics": [ngrams.compress_array(statistics), None],
        "wanted": [
            None,
            kneser_ney._delta_encode(np.array([0, 5, 6, 2**32 - 1], np.uint32)),
        ],
    }
    (response,) = model._answer([pa.record_batch(columns)])
    assert response["hashes"] == [kneser_ney._delta_encode(hashes[[1, 2, 4]])]
    assert response["statistics"] == [ngrams.compress_array(statistics[:, [1, 2, 4]])]


def test_sorts_hashes_that_differ_only_in_low_bits():
    hashes = np.array([2**64 - 1, 7, 2**63 + 1, 5, 2**63, 7, 0], np.uint64)
    order, sorted_hashes = ngrams.sort_hashes(hashes)
    assert order.tolist() == [6, 3, 1, 5, 4, 2, 0]
    assert sorted_hashes.tolist() == sorted(hashes.tolist())


def test_gibberish_exceeds_word_perplexity_threshold(spark):
    # Synthetic sample: prose with every other word replaced by random letters.
    rng = random.Random(0)
    gibberish = generate_text("nonsense", 200).split()
    gibberish[::2] = [
        "".join(rng.choices(ascii_lowercase, k=7)) for _ in gibberish[::2]
    ]
    docs = documents(
        spark,
        enumerate([" ".join(gibberish), *(generate_text(i, 200) for i in range(900))]),
    )
    (rejected,) = evaluate_quality(docs).filter("NOT kept").collect()
    assert rejected.doc_id == 0 and rejected.word_perplexity > rejected.word_highest


def test_rule_counts_for_edge_case_rows_and_boundary_values(spark):
    distinct_words = [f"w{i}" for i in range(50)]
    rows = [
        *make_edge_case_rows(),
        (1, "a b\n \n \na b\na b \n<#>\r\n<#>\r\n"),
        (2, " ".join(distinct_words)),
        (3, " ".join(distinct_words[1:])),
        (4, " ".join(distinct_words[:30] + ["x"] * 30)),
        (5, " ".join(distinct_words[:30] + ["x"] * 31)),
        (6, "p q"),
        (7, "r p q r"),
    ]
    actual = evaluate_quality(documents(spark, rows)).collect()
    expected = [(row[0], *brute_force.compute_quality_counts(row[1])) for row in rows]
    assert to_multiset(row[:7] for row in actual) == to_multiset(expected)
    assert all(row.kept is False for row in actual if row.base_failed)
    assert all(row.kept for row in actual if row.doc_id in (904, 905))


def test_rejects_documents_outside_per_language_perplexity_bounds(spark):
    clean_rows = [(i, " ".join(generate_sentences(i)), "strict") for i in range(300)]
    clean_rows += [(1000 + i, generate_text(i, 120), None) for i in range(200)]
    bad_rows = [
        (2000, " ".join(random.Random(0).sample(generate_sentences(0), 100)), "strict"),
        *((2001 + i, "### ".join(generate_sentences(i)), None) for i in range(9)),
        *((3000 + i, "### ".join(generate_sentences(0)), None) for i in range(300)),
        (2010, generate_text("fine, but its band is fixed", 120), "fixed"),
    ]
    docs = documents(spark, [*clean_rows, *bad_rows])
    filtered = drop_low_quality(docs, QualityRules(bands={"fixed": (1.0, 2.0)}))
    assert filtered.columns == docs.columns
    assert to_multiset(filtered.select("doc_id")) == to_multiset(
        row[:1] for row in clean_rows
    )


def test_keeps_prose_when_its_duplicates_dominate_corpus(spark):
    original = generate_text("original", 200)
    other = generate_text("other", 200)
    texts = [
        *(replace_random_words(original, i, i % 4) for i in range(300)),
        *[other] * 256,
    ]
    texts += [generate_text(i, 200) for i in range(200)]
    weights = collect_weights(spark, texts)
    assert sum(weights[:300]) < 3 and 0.5 <= sum(weights[300:556]) <= 1
    assert drop_low_quality(documents(spark, enumerate(texts))).count() == len(texts)


def test_duplicate_pair_splits_unit_weight_in_large_corpus(spark):
    texts = ["a pair of copies"] * 2 + [f"text number {i}" for i in range(41_000)]
    assert collect_weights(spark, texts) == [0.5] * 2 + [1.0] * 41_000


def test_most_word_shuffled_documents_exceed_upper_bounds(spark, data_dir):
    rows = read_table_rows(data_dir, "documents", "doc_id", "text", "lang")
    high_quality_ids = {
        i
        for i, label in read_table_rows(data_dir, "labels", "doc_id", "quality")
        if label
    }
    originals = [
        (text.split(), lang) for i, text, lang in rows if i in high_quality_ids
    ]
    originals = [(words, lang) for words, lang in originals if len(words) >= 50][:40]
    # Synthetic samples: high-quality documents with their words in random order.
    shuffled = [
        (-1 - i, " ".join(random.Random(i).sample(words, len(words))), lang)
        for i, (words, lang) in enumerate(originals)
    ]
    actual = (
        evaluate_quality(documents(spark, [*rows, *shuffled]))
        .filter("NOT base_failed")
        .collect()
    )
    rejected = [row for row in actual if not row.kept]
    above_bounds = [
        r
        for r in rejected
        if r.perplexity > r.highest or r.order_ratio > r.order_highest
    ]
    assert sum(row.doc_id < 0 for row in above_bounds) > 20
    assert not high_quality_ids & {row.doc_id for row in rejected}


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(documents(spark, [])).isEmpty()


def test_quality_verdicts_query_agrees_with_held_out_labels(spark, data_dir):
    results = {
        row.doc_id: row for row in queries.quality_verdicts(spark, data_dir).collect()
    }
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        assert results[doc_id][1:7] == brute_force.compute_quality_counts(text)
    labels = read_table_rows(data_dir, "labels", "quality", "doc_id")
    predictions = [
        (label, results[i].kept) for label, i in labels if not results[i].base_failed
    ]
    kept_by_label = brute_force.group_by_key(predictions)
    assert all(kept_by_label[1]) and sum(kept_by_label[0]) < 0.2 * len(kept_by_label[0])
