"""Tests for circulant MinHash, connected components and near-duplicate clustering."""

import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.llm import queries
from lapsewatch.llm.components import connected_components, spanning_forest_edges
from lapsewatch.llm.minhash import MinHash, intersection_sizes
from lapsewatch.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from lapsewatch.llm.scratch import Scratch
from lapsewatch.runtime import create_literal_df
from tests.llm import brute_force
from tests.llm.support import (
    to_multiset,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)
from tests.support import CLUSTER_LIKE_CONF, settings


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{number}" for number in range(start, end))


def test_signature_values_are_minima_under_circular_shifts_of_second_permutation():
    minhash = MinHash(bands=5, rows_per_band=2, dimension_bits=6, seed=3)
    shingles, offsets = minhash.shingle_sets(pa.array([generate_text(0, 14).encode()]))
    random_state = np.random.RandomState(3)
    first_perm = random_state.permutation(64)
    second_perm = random_state.permutation(64)
    expected = [
        np.roll(second_perm, shift)[first_perm[shingles >> 58]].min()
        for shift in range(1, 11)
    ]
    assert minhash.signatures(shingles, offsets).tolist() == [expected]


def test_signatures_estimate_jaccard_and_pairs_at_threshold_share_band_key():
    minhash = MinHash()
    texts = [
        make_numbered_words(1000 * i, 1000 * i + n).encode()
        for i in range(500)
        for n in (84, 104)
    ]
    signatures = minhash.signatures(*minhash.shingle_sets(pa.array(texts)))
    assert np.mean(signatures[::2] == signatures[1::2]) == pytest.approx(0.8, abs=0.01)
    keys = minhash.band_keys(signatures)
    assert (keys[::2] == keys[1::2]).any(axis=1).all()
    assert len(np.unique(keys[::2])) == keys[::2].size


def test_intersection_sizes_within_tile_are_exact():
    texts = [replace_random_words(generate_text(0, 3000), i, 40 * i) for i in range(5)]
    shingles, offsets = MinHash().shingle_sets(pa.array(texts, pa.binary()))
    left_mask = np.array([True, False, True, False, False])
    shingle_sets = [brute_force.shingles(text, 5) for text in texts]
    expected = [
        [len(shingle_sets[a] & shingle_sets[b]) for b in (1, 3, 4)] for a in (0, 2)
    ]
    assert (
        intersection_sizes(shingles, offsets, left_mask, ~left_mask).tolist()
        == expected
    )


def test_finds_connected_components_of_path_star_and_cycle(spark):
    path = random.Random(0).sample(range(24), 24)
    edges = [
        *pairwise(path),
        *((99, leaf) for leaf in range(50, 60)),
        (31, 32),
        (32, 30),
        (30, 31),
    ]
    edges += [(70, 70), (32, 31)]
    expected = dict.fromkeys(range(1, 24), 0) | dict.fromkeys([*range(51, 60), 99], 50)
    expected |= {31: 30, 32: 30}
    assert dict(zip(*spanning_forest_edges(*np.array(edges).T))) == expected
    with Scratch(spark, "components") as scratch:
        roots = connected_components(
            create_literal_df(spark, edges, "a long, b long"), scratch
        )
        assert to_multiset(roots) == to_multiset(expected.items())


def test_matches_brute_force_with_skewed_buckets_small_tiles_and_edge_case_rows(spark):
    original = generate_text("original", 150)
    passage = generate_text("passage", 80)
    texts = [
        *[original] * 100,
        *(replace_random_words(original, i, 1 + i % 6) for i in range(150)),
        *(
            replace_random_words(replace_random_words(original, "cousin", 5), i, i % 3)
            for i in range(200, 230)
        ),
        *(f"{passage} {generate_text(i, 4 + i % 30)}" for i in range(120)),
        *(make_numbered_words(8 * step, 8 * step + 100) for step in range(10)),
        *(make_numbered_words(5000, 5000 + n) for n in (84, 104)),
        *(make_numbered_words(6000, 6000 + n) for n in (83, 104)),
        *("Just Two", "just\ntwo", "just two more", "Été", "été"),
    ]
    rows = [
        *zip(random.Random(0).sample(range(800), len(texts)), texts),
        *make_edge_case_rows(),
    ]
    rows.append((None, original))
    with settings(spark, CLUSTER_LIKE_CONF):
        actual = find_near_duplicates(documents(spark, rows), block_shingles=10_000)
    assert to_multiset(actual) == to_multiset(brute_force.near_duplicates(rows, 5))


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text = generate_text("text", 200)
    duplicates = [
        (5, text),
        (5, text),
        (5, replace_random_words(text, 0, 1)),
        (9, text),
        (None, text),
    ]
    docs = documents(
        spark,
        [
            *duplicates,
            (7, generate_text("other", 200)),
            (1, None),
            (2, None),
            (None, ""),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id")) == to_multiset(
        [(5,), (7,), (1,), (2,), (None,)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_near_duplicate_groups_query_matches_brute_force(spark, data_dir):
    expected = brute_force.near_duplicates(
        read_table_rows(data_dir, "documents", "doc_id", "text"), 4
    )
    assert to_multiset(queries.near_duplicate_groups(spark, data_dir)) == to_multiset(
        expected
    )
