"""Tests for document sharding via virtual slots."""

import zlib

import numpy as np
import pytest

from lapsewatch.llm import queries
from lapsewatch.llm.sharding import (
    SlotMap,
    assign_shards,
    load_slot_map,
    rebalance,
    shard_documents,
    write_shards,
)
from tests.llm.brute_force import group_by_key
from tests.llm.support import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
)

CORPUS = [(i, generate_text(i, 5 + i % 40)) for i in range(800)]


def assert_contiguous_positions(pairs) -> None:
    for positions in group_by_key(pairs).values():
        assert sorted(positions) == list(range(len(positions)))


def compute_load_imbalance(rows) -> float:
    loads = [
        sum(sizes)
        for sizes in group_by_key([(row.shard, row.size) for row in rows]).values()
    ]
    return (max(loads) - min(loads)) / np.mean(loads)


def test_duplicate_texts_are_colocated_unless_they_overload_a_shard(spark, output_dir):
    rare_text = generate_text("few", 20)
    hot_text = generate_text("many", 30)
    rows = [
        *CORPUS,
        *((1000 + i, rare_text) for i in range(9)),
        *((2000 + i, hot_text) for i in range(400)),
    ]
    sharded = shard_documents(documents(spark, rows), 6, output_dir).collect()
    shards_by_text = group_by_key([(row.text, row.shard) for row in sharded])
    assert len(sharded) == len(rows) and compute_load_imbalance(sharded) <= 0.01
    assert (
        len(set(shards_by_text[rare_text])) == 1
        and len(set(shards_by_text[hot_text])) == 6
    )
    assert_contiguous_positions([(row.shard, row.position) for row in sharded])


def test_adding_a_shard_moves_few_documents_and_keeps_old_slot_maps_usable(
    spark, output_dir
):
    docs = documents(spark, CORPUS)
    initial, rerun, resized = (
        dict(shard_documents(docs, n, output_dir).select("doc_id", "shard").collect())
        for n in (4, 4, 5)
    )
    moved = [doc_id for doc_id in initial if initial[doc_id] != resized[doc_id]]
    assert initial == rerun
    assert {resized[doc_id] for doc_id in moved} == {4} and len(moved) <= len(
        initial
    ) / 5
    first_map = load_slot_map(spark, output_dir, 1)
    latest_map = load_slot_map(spark, output_dir)
    assert latest_map.version == 2 and 0 < len(
        latest_map.moved_slots(first_map)
    ) <= len(moved)
    assert (
        dict(assign_shards(docs, first_map).select("doc_id", "shard").collect())
        == initial
    )


def test_rebalance_moves_slots_off_removed_and_overloaded_shards():
    balanced = SlotMap(1, 4, [slot % 4 for slot in range(400)], [])
    slot_bytes = np.full(400, 10)
    assert rebalance(balanced, slot_bytes, 4) is balanced
    assert rebalance(balanced, slot_bytes, 3).moved_slots(balanced) == list(
        range(3, 400, 4)
    )

    slot_bytes[::4] = 20
    rebalanced = rebalance(balanced, slot_bytes, 4, tolerance=0.02)
    assert np.ptp(np.bincount(rebalanced.shard_of_slot, slot_bytes)) <= 25
    assert all(slot % 4 == 0 for slot in rebalanced.moved_slots(balanced))


def test_edge_case_rows_are_all_written_with_contiguous_positions(spark, tmp_path):
    rows = make_edge_case_rows()
    docs = documents(spark, make_edge_case_rows())
    sharded = shard_documents(docs, 3, str(tmp_path / "maps"))
    assert sorted(sharded.columns) == sorted(
        [*docs.columns, "virtual_slot", "position"]
    )
    write_shards(sharded, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    expected = [(row[0], len((row[1] or "").encode()) + 8, "extra") for row in rows]
    assert to_multiset(written.select("doc_id", "size", "cell")) == to_multiset(
        expected
    )
    assert_contiguous_positions(written.select("shard", "position").collect())


def test_empty_input_produces_valid_slot_map(spark, output_dir):
    assert shard_documents(documents(spark, []), 3, output_dir).isEmpty()
    assert set(load_slot_map(spark, output_dir).shard_of_slot) == {0, 1, 2}
    with pytest.raises(ValueError):
        shard_documents(documents(spark, []), 0, output_dir)


def test_slot_shards_query_assigns_every_document(spark, small_data_dir):
    actual = queries.slot_shards(spark, small_data_dir).collect()
    texts = read_table_rows(small_data_dir, "documents", "doc_id", "text")
    expected = [
        (i, len(text.encode()) + 8, zlib.crc32(text.encode())) for i, text in texts
    ]
    assert to_multiset(row[:3] for row in actual) == to_multiset(expected)
    assert {row.shard for row in actual} == set(range(24))
    assert_contiguous_positions([(row.shard, row.slot) for row in actual])
