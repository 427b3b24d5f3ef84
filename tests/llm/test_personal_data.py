"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from lapsewatch.llm import queries, slots
from lapsewatch.llm.personal_data import find_spans, redact, spans_per_document
from lapsewatch.llm.scratch import Scratch
from lapsewatch.runtime import create_literal_df
from tests.llm.brute_force import find_pii_spans
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

CARD = "4111 1111 1111 1111"
FRAGMENTS = [
    *"a1.@+- ()🙂\n",
    "256",
    "007",
    "10.0.0.1",
    "ann@example.org",
    CARD,
    "+1 (555) 010-0199",
]


def test_validated_spans_match_regex_reference(spark):
    rng = random.Random(0)
    rows = [
        (i, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 14)))) for i in range(800)
    ]
    rows += [
        *make_edge_case_rows(),
        (1000, "a@b.cd_e@f.gh 1.2.3.4.5.6.7.8 300.1.1.1.1 99999999999.1.1.1"),
        (1001, f"{generate_text(0, 100_000)} {CARD}"),
        *[(None, f"🙂 {CARD}")] * 2,
    ]
    actual = spans_per_document(documents(spark, rows)).collect()
    validated = [
        (r.doc_id, *(tuple(s) for s in r.spans if s.kind != "identifier"))
        for r in actual
    ]
    assert to_multiset(validated) == to_multiset(
        (row[0], *find_pii_spans(row[1])) for row in rows
    )


def test_scans_long_runs_and_many_matches_without_truncation(spark):
    texts = ["1" * 300_000, "1 " * 150_000, "a" * 300_000 + "@", "a@b" + ".c" * 150_000]
    texts += ["a." * 150_000 + " 1", "10.0.0.1, " * 20_000]
    actual = (
        spans_per_document(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [len(row.spans) for row in actual] == [0, 0, 0, 1, 0, 20_000]


def test_bootstraps_new_identifiers_and_patterns_from_seeds(spark):
    handles = [f"member-{i}042" for i in range(9)]
    texts = [
        *(f"Please reach me at user{i}@example.org" for i in range(90)),
        *(f"You can reach me at {handle}" for handle in handles),
        *(f"My login is {handle}" for handle in [*handles, "zz9-plural"]),
        *(f"Order number ord-{i}777" for i in range(20)),
        *["Order number shop@example.org"] * 60,
    ]
    spans = find_spans(documents(spark, enumerate(texts))).filter("kind = 'identifier'")
    confidence = dict(spans.select("value", "confidence").collect())
    assert set(confidence) == {*handles, "zz9-plural"}
    assert 0.7 <= confidence["zz9-plural"] < confidence[handles[0]] < 1


def test_high_confidence_patterns_match_any_format_but_skip_common_words(spark):
    expected = {
        "🙂 Reach me at: john.doe.": "🙂 Reach me at: <identifier>.",
        "Ask john.doe": "Ask <identifier>",
        "reach me at 555 123 4567!": "reach me at <identifier>!",
        "So zoë is my name": "So <identifier> is my name",
        "reach me at home": "reach me at home",
        "We stay at home": "We stay at home",
        "Go home": "Go home",
    }
    seeds = [f"Please reach me at user{i}@example.org" for i in range(30)]
    seeds += [f"user{i}@example.org is my address" for i in range(30)]
    redacted = redact(documents(spark, enumerate([*expected, *seeds]))).orderBy(
        "doc_id"
    )
    assert [row.text for row in redacted.take(len(expected))] == list(expected.values())


def test_common_words_around_seeds_do_not_cause_row_explosion(spark, monkeypatch):
    row_counts, original_store = [], Scratch.store

    def spy_store(scratch, df, name):
        stored = original_store(scratch, df, name)
        row_counts.append(stored.count())
        return stored

    monkeypatch.setattr(Scratch, "store", spy_store)
    texts = [
        f"{generate_text(i, 500)} user{i}@example.org {generate_text(-i, 500)}"
        for i in range(1, 601)
    ]
    assert find_spans(documents(spark, enumerate(texts))).count() == len(texts)
    assert max(row_counts) < 20 * len(texts)


def test_word_join_does_not_fan_out_across_patterns(spark, monkeypatch):
    row_counts, original_join = [], DataFrame.join

    def spy_join(left, right, on=None, how=None):
        joined = original_join(left, right, on, how)
        if isinstance(on, str) and on == "word":
            row_counts.append((left.count(), joined.count()))
        return joined

    monkeypatch.setattr(DataFrame, "join", spy_join)
    expected_patterns = ["to _", "to to _", "to _ to", "_ to to"]
    texts = create_literal_df(
        spark, [(1, "to to 42 to to")], "content long, text string"
    )
    patterns = create_literal_df(spark, zip(expected_patterns), "pattern string")
    slot_fills = slots._find_slot_fills(texts, patterns).filter("value = '42'")
    assert to_multiset(slot_fills.select("pattern")) == to_multiset(
        zip(expected_patterns)
    )
    assert row_counts == [(4, 4)]


def test_skips_tokenizing_texts_that_match_only_a_common_pattern_word(
    spark, monkeypatch
):
    text_counts, original_words = [], slots._words

    def spy_words(texts, prefilter):
        words_df = original_words(texts, prefilter)
        text_counts.append(words_df.select("content").distinct().count())
        return words_df

    monkeypatch.setattr(slots, "_words", spy_words)
    texts = [f"Écris to user{i}@example.org" for i in range(30)]
    texts += ["(ÉCRIS TO jane.doe)"]
    texts += [f"Go to {generate_text(i, 8).replace(' ', '')}" for i in range(3000)]
    spans = find_spans(documents(spark, enumerate(texts))).filter("kind = 'identifier'")
    assert to_multiset(spans.select("value")) == {("jane.doe",): 1}
    assert max(text_counts) < len(texts) / 10


def test_joins_common_pattern_words_only_near_rarest_word(spark, monkeypatch):
    row_counts, original_join = [], DataFrame.join

    def spy_join(left, right, on=None, how=None):
        joined = original_join(left, right, on, how)
        if isinstance(on, str) and on == "word":
            row_counts.append(joined.count())
        return joined

    monkeypatch.setattr(DataFrame, "join", spy_join)
    texts = [f"Écris to user{i}@example.org" for i in range(30)]
    texts += [f"Go to room-{i}777" for i in range(30)]
    texts += [f"{'go to bed, ' * 1000}ÉCRIS to jane.doe{', go to bed' * 1000}"]
    spans = find_spans(documents(spark, enumerate(texts))).filter("kind = 'identifier'")
    assert to_multiset(spans.select("value")) == {("jane.doe",): 1}
    assert max(row_counts) < 2 * len(texts)


@pytest.mark.parametrize(("max_listed", "rows_per_text"), [(100, 3), (0, 50)])
def test_full_corpus_scan_does_not_emit_one_row_per_word(
    spark, monkeypatch, max_listed, rows_per_text
):
    row_counts, original_join = [], DataFrame.join

    def spy_join(left, right, on=None, how=None):
        if left.columns in (["content", "written", "clue"], ["content", "value"]):
            row_counts.append(left.count())
        return original_join(left, right, on, how)

    monkeypatch.setattr(DataFrame, "join", spy_join)
    monkeypatch.setattr(slots, "_MAX_LISTED", max_listed, raising=False)
    texts = [f"Écris to user{i}@example.org" for i in range(30)]
    texts += ["ÉCRIS TO jane.doe", "Ask jane.doe or jane.doe", None]
    texts += [f"{generate_text(i, 40)} " * 20 for i in range(100)]
    spans = find_spans(documents(spark, enumerate(texts))).filter("kind = 'identifier'")
    assert to_multiset(spans.select("value")) == {("jane.doe",): 3}
    assert 0 < max(row_counts) < rows_per_text * len(texts)


def test_tokenizes_only_passages_around_anchor_word(spark):
    text = f"{generate_text(1, 10_000)} login jane.doe {generate_text(2, 10_000)}"
    texts = create_literal_df(
        spark, [(1, text, "login")], "content long, text string, telltale string"
    )
    tokens = [token for row in slots._passages(texts).collect() for token in row.pieces]
    assert "jane.doe " in tokens and len(tokens) < 300


def test_finds_slot_fills_regardless_of_passage_boundaries_and_anchor_count(
    spark, monkeypatch
):
    rng = random.Random(0)
    anchors = [f"key{letter}" for letter in "abcdefghijké"]
    fragments = [
        *FRAGMENTS,
        " to ",
        " to ",
        " " * 250,
        "x" * 250,
        "\u0301",
        f" {generate_text(0, 90)} ",
    ]
    rows = [
        (
            i,
            "".join(
                rng.choices(
                    [*fragments, *(f" {x.title()} " for x in anchors[: i % 13])], k=80
                )
            ),
        )
        for i in range(200)
    ]
    templates = [
        "{} _",
        "{} to _",
        "to {} _",
        "to _ {}",
        "{} _ to",
        "_ to {}",
        "_ {} to",
    ]
    pattern_rows = [
        (template.format(anchor), anchor)
        for anchor in anchors
        for template in templates
    ]
    texts = create_literal_df(spark, rows, "content long, text string").repartition(3)
    patterns = create_literal_df(spark, pattern_rows, "pattern string, clue string")
    patterns = patterns.selectExpr("pattern", "xxhash64(clue) AS clue")
    with Scratch(spark, "slots") as scratch:
        actual = to_multiset(
            slots._find_slot_fills_near_anchors(texts, patterns, scratch)
        )
    monkeypatch.setattr(slots, "_PASSAGE", "(?s).+")
    assert len(actual) > 1000 and actual == to_multiset(
        slots._find_slot_fills(texts, patterns)
    )


def test_pattern_score_includes_trusted_values_found_only_in_its_slot(spark):
    texts = [f"login user{i}@example.org" for i in range(3)]
    texts += [
        f"{prefix}user{i}@example.org"
        for i in range(3, 30)
        for prefix in ("", "login-")
    ]
    texts += [
        f"login {name}.doe{'!' * i}" for name in ("jane", "john") for i in range(200)
    ]
    spans = find_spans(documents(spark, enumerate(texts))).filter("kind = 'identifier'")
    assert to_multiset(spans.select("value")) == {
        ("jane.doe",): 200,
        ("john.doe",): 200,
    }


def test_redaction_replaces_overlapping_spans_once_and_preserves_other_text(spark):
    rows = [
        (1, "🙂 ann@example.org, 10.0.0.1!", "🙂 <email>, <ip>!"),
        (1, "bob@10.0.0.1 and +4222222222222", "<email> and <phone>"),
        (None, CARD, "<card>"),
        (None, CARD, "<card>"),
        (2, "nothing here", "nothing here"),
        (3, None, None),
    ]
    docs = documents(spark, [row[:2] for row in rows])
    redacted = redact(docs)
    assert redacted.columns == docs.columns
    assert to_multiset(redacted.select("doc_id", "text")) == to_multiset(
        row[::2] for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert spans_per_document(documents(spark, [])).isEmpty()


def test_personal_data_spans_query_counts_and_hashes_validated_spans(spark, data_dir):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = find_pii_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = map(
            [kind for kind, _, _ in spans].count, ("email", "ip", "card", "phone")
        )
        return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()

    actual = queries.personal_data_spans(spark, data_dir).collect()
    docs = read_table_rows(data_dir, "documents", "doc_id", "text")
    assert to_multiset(row[:6] for row in actual) == to_multiset(
        build_expected_row(*row) for row in docs
    )
