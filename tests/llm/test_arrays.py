"""Tests for the array helpers that Spark tasks use to process batches of text."""

import gc

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm.arrays import (
    HashIndex,
    HashSet,
    Words,
    factorize_hashes,
    pack_binary_array,
    find_sorted_matches,
    unpack_binary_array,
)
from lapsewatch.llm.tasks import groups, map_batches, slice_batches

TEXTS = st.lists(
    st.text("ab \n\x00é", max_size=40).map(str.encode), min_size=1, max_size=6
)
HASHES = st.lists(
    st.integers(0, 9) | st.integers(2**64 - 3, 2**64 - 1) | st.integers(0, 2**64 - 1)
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_words_respect_text_boundaries_and_hash_without_collisions(texts):
    words = Words.split(*unpack_binary_array(pa.array([b"skipped", *texts])[1:]))
    tokens = [
        words.data[start:end].tobytes() for start, end in zip(words.starts, words.ends)
    ]
    assert tokens == [word for text in texts for word in text.split()]
    assert np.diff(words.offsets).tolist() == [len(text.split()) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(tokens)) == len(set(zip(tokens, hashes)))


@pytest.mark.parametrize("kind", [pa.binary(), pa.large_binary()])
def test_sliced_binary_array_round_trips(kind):
    column = pa.array([b"x", b"", b"abc", b"de", b"y"], kind)[1:4]
    assert pack_binary_array(*unpack_binary_array(column)).to_pylist() == [
        b"",
        b"abc",
        b"de",
    ]


def test_slice_batches_does_not_split_rows():
    batch = pa.record_batch({"text": [b"a" * n for n in (3, 3, 20, 0, 1)]})
    slices = [
        part["text"].to_pylist()
        for part in slice_batches(iter([batch[:0], batch]), "text", 5)
    ]
    assert slices == [[b"aaa", b"aaa"], [b"a" * 20], [b"", b"a"]]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(-3, 3)).map(sorted), st.integers(1, 4))
def test_groups_are_merged_across_batches(keys, batch_size):
    batches = pa.table({"key": pa.array(keys, pa.int64())}).to_batches(batch_size)
    actual = [group["key"].to_pylist() for group in groups(iter(batches), "key")]
    assert actual == [[key] * keys.count(key) for key in sorted(set(keys))]


@settings(deadline=None, database=None)
@given(HASHES)
def test_factorize_hashes_preserves_first_seen_order_with_slot_collisions(hashes):
    first_indices, codes = factorize_hashes(np.array(hashes, np.uint64))
    distinct = list(dict.fromkeys(hashes))
    assert first_indices.tolist() == list(map(hashes.index, distinct))
    assert codes.tolist() == list(map(distinct.index, hashes))


def test_factorize_hashes_handles_more_hashes_than_slots():
    rng = np.random.default_rng(0)
    hashes = rng.choice(rng.integers(0, 2**64, 900_000, np.uint64), 1_000_000)
    first_indices, codes = factorize_hashes(hashes)
    assert np.array_equal(
        first_indices, np.sort(np.unique(hashes, return_index=True)[1])
    )
    assert np.array_equal(hashes[first_indices][codes], hashes)


@settings(deadline=None, database=None)
@given(HASHES, HASHES)
def test_hash_index_finds_only_indexed_hashes(hashes, other_hashes):
    indexed = sorted(set(hashes))
    keys = hashes + other_hashes
    positions = HashIndex(np.array(indexed, np.uint64)).find(np.array(keys, np.uint64))
    assert positions.tolist() == [
        indexed.index(key) if key in indexed else -1 for key in keys
    ]


def test_reused_workers_exclude_library_objects_from_gc(spark):
    def report_gc_counts(batches):
        for _ in batches:
            yield {
                "searched": [len(gc.get_objects())],
                "spared": [gc.get_freeze_count()],
            }

    n_tasks = 20 * spark.sparkContext.defaultParallelism
    df = spark.range(n_tasks, numPartitions=n_tasks)
    gc_counts = map_batches(
        df, report_gc_counts, "searched long, spared long"
    ).collect()
    assert any(row.spared > 10 * row.searched for row in gc_counts)


def test_hash_set_membership_with_slot_collisions():
    keys = np.array([0, 1, 2, 2**62, 2**62 + 1, 2**63, 2**64 - 2, 2**64 - 1], np.uint64)
    for member_indices in ([], [0], [0, 2, 3], [1, 5, 6, 7]):
        assert (
            np.flatnonzero(HashSet(keys[member_indices]).has(keys)).tolist()
            == member_indices
        )


def test_find_sorted_matches_returns_all_indices_including_duplicates():
    rng = np.random.default_rng(0)
    for size in range(1, 200):
        sorted_values = np.sort(rng.integers(1, 30, size))
        targets = np.unique(rng.integers(0, 32, size % 25))
        expected = np.flatnonzero(np.isin(sorted_values, targets))
        assert find_sorted_matches(sorted_values, targets).tolist() == expected.tolist()
