"""Tests for suffix arrays and exact substring deduplication."""

import hashlib
import random
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import queries
from lapsewatch.llm.anchors import Segmenter
from lapsewatch.llm.arrays import unpack_binary_array
from lapsewatch.llm.repeats import remove_repeats
from lapsewatch.llm.suffix_array import permuted_lcp, suffix_array
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.support import (
    to_multiset,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import CLUSTER_LIKE_CONF
from tests.support import settings as spark_settings

REPETITIVE_TEXTS = st.lists(
    st.tuples(
        st.lists(st.sampled_from([0, 1, 2, 255]), max_size=6), st.integers(1, 12)
    ),
    max_size=8,
).map(lambda runs: b"".join(bytes(pattern) * count for pattern, count in runs))


def collect_span_removals(spark, rows, **options):
    with spark_settings(spark, CLUSTER_LIKE_CONF):
        results = remove_repeats(documents(spark, rows), **options).collect()
    return to_multiset(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept))
        for r in results
    )


@settings(deadline=None, database=None, max_examples=200)
@given(REPETITIVE_TEXTS | st.binary(max_size=200))
def test_suffix_array_and_lcp_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in pairwise([len(text), *order])
    ]
    assert permuted_lcp(data, order)[order].tolist() == expected_lcp


@settings(deadline=None, database=None)
@given(st.lists(REPETITIVE_TEXTS, min_size=1, max_size=4), st.integers(1, 12))
def test_each_window_is_in_one_segment_and_equal_windows_share_anchor(
    texts, anchor_bytes
):
    segments = Segmenter(12, anchor_bytes).segments(
        *unpack_binary_array(pa.array(texts))
    )
    positions, anchors = [], {}
    for text_index, anchor, _, start, count, periodic in zip(*segments.values()):
        windows = [
            texts[text_index][offset : offset + 12]
            for offset in range(start, start + count)
        ]
        positions += [(text_index, offset) for offset in range(start, start + count)]
        assert periodic or len(set(windows)) == count
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
    assert positions == [
        (i, offset) for i, text in enumerate(texts) for offset in range(len(text) - 11)
    ]


def test_removed_spans_match_brute_force_including_edge_case_rows(spark):
    letters = "".join(random.Random(0).choices("abcdefgh", k=3000))
    at_threshold = letters[:400]
    below_threshold = letters[400:799]
    intra_doc_repeat = letters[800:1300]
    rows = [
        *make_edge_case_rows(),
        (1, f"<{at_threshold}>{below_threshold}<"),
        (2, f"[{at_threshold}]{below_threshold}["),
        (3, f"{intra_doc_repeat} {generate_text(3, 50)}!{intra_doc_repeat}"),
        (4, "x" * 400),
        (5, "y" * 401),
        (6, "la " * 9000),
        (7, f"é{letters[1400:1900]}é"),
        (8, f"©{letters[1400:1900]}è"),
        (9, letters[2000:2300]),
        (10, letters[2300:2600]),
        (11, letters[2000:2600]),
        (12, make_edge_case_rows()[4][1][-900:-200]),
    ]
    assert collect_span_removals(spark, rows) == to_multiset(
        remove_repeated_spans(rows, 400)
    )


def test_splitting_skewed_anchors_into_single_windows_preserves_results(spark):
    passage = generate_text("passage", 25)
    original = generate_text("original", 60)
    rows = [
        (i, f"{generate_text(i, 12)} {passage} {generate_text(-i, 12)}")
        for i in range(60)
    ]
    rows += [(100 + i, replace_random_words(original, i, 3)) for i in range(40)]
    rows += [(200 + i, "ab" * (20 + i)) for i in range(20)]
    actual = collect_span_removals(spark, rows, min_bytes=60, max_anchor_bytes=300)
    assert actual == to_multiset(remove_repeated_spans(rows, 60))


def test_empty_input_returns_no_rows_and_invalid_min_bytes_raises(spark):
    assert not collect_span_removals(spark, [])
    with pytest.raises(ValueError):
        remove_repeats(documents(spark, []), min_bytes=1)


def test_repeated_strings_query_hashes_remaining_bytes_of_each_document(
    spark, small_data_dir
):
    rows = read_table_rows(small_data_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in remove_repeated_spans(rows, 400)
    ]
    assert to_multiset(queries.repeated_strings(spark, small_data_dir)) == to_multiset(
        expected
    )
