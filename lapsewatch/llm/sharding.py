"""Size-balanced sharding with fixed virtual slots and a versioned slot-to-shard map.

A document always hashes to the same one of a few thousand slots. Only the small slot-to-shard map
changes when the corpus grows or shards are added, so rebalancing moves few documents.

Identical texts share a slot, and therefore a shard. The exception is a skewed text whose duplicates
would overflow a shard when the initial map is built: these are salted by id across all slots.

A null or empty text counts as `RECORD_OVERHEAD` bytes, a null id hashes like any other, and each
duplicate row gets its own position. An empty table produces a valid map and no rows. Input columns
with the same names as the added ones are overwritten; all others are preserved.
"""

import heapq
import json
import re
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import lengths_to_offsets
from lapsewatch.llm.columns import unique_column_name, utf8_bytes
from lapsewatch.llm.scratch import Scratch
from lapsewatch.sources.filesystem import FileSystem

RECORD_OVERHEAD = 8
DEFAULT_SLOTS = 4096

# Rows are numbered within cells (sub-buckets of a slot), so no task has to sort a whole large slot.
CELLS_PER_SLOT = 32


@dataclass(frozen=True)
class SlotMap:
    """A slot-to-shard map version. `spread_texts` holds skewed text hashes (fewer than shards)."""

    version: int
    n_shards: int
    shard_of_slot: list[int]
    spread_texts: list[int]

    def moved_slots(self, previous: "SlotMap") -> list[int]:
        """Return the slots whose shard changed between the `previous` version and this one."""
        return np.flatnonzero(
            np.not_equal(self.shard_of_slot, previous.shard_of_slot)
        ).tolist()


def save_slot_map(spark: SparkSession, folder: str, slot_map: SlotMap) -> None:
    """Write a new map version to `folder`. Fails if another job has already written that version."""
    path = f"{folder}/slots-{slot_map.version:06d}.json"
    FileSystem(spark, folder).create(path, json.dumps(asdict(slot_map)))


def load_slot_map(
    spark: SparkSession, folder: str, version: int | None = None
) -> SlotMap | None:
    """Load the given map version (the latest by default), or return None if `folder` has no maps."""
    fs = FileSystem(spark, folder)
    names = [
        name for name in fs.names(folder) if re.fullmatch(r"slots-\d+\.json", name)
    ]
    if not names:
        return None
    name = names[-1] if version is None else f"slots-{version:06d}.json"
    return SlotMap(**json.loads(fs.read(f"{folder}/{name}")))


def rebalance(
    slot_map: SlotMap, slot_bytes: np.ndarray, n_shards: int, tolerance: float = 0.01
) -> SlotMap:
    """Move slots until shard sizes differ by at most `tolerance` of the mean, or no move helps.

    Unassigned slots go to the smallest shard, largest slot first. Slots then move one at a time
    from large shards to the smallest. The version is only incremented if the map changes.
    """
    assignments = np.array(slot_map.shard_of_slot)
    is_assigned = (assignments >= 0) & (assignments < n_shards)
    loads = np.zeros(n_shards, np.int64)
    np.add.at(loads, assignments[is_assigned], slot_bytes[is_assigned])

    load_heap = sorted((int(load), shard) for shard, load in enumerate(loads))
    for slot in sorted(
        np.flatnonzero(~is_assigned), key=lambda slot: -slot_bytes[slot]
    ):
        if slot_bytes[slot]:
            shard = assignments[slot] = load_heap[0][1]
            loads[shard] += slot_bytes[slot]
            heapq.heapreplace(load_heap, (int(loads[shard]), shard))
        else:
            assignments[slot] = slot % n_shards

    while move := _find_best_move(
        assignments, slot_bytes, loads, tolerance * loads.mean()
    ):
        slot, target_shard = move
        loads[assignments[slot]] -= slot_bytes[slot]
        loads[target_shard] += slot_bytes[slot]
        assignments[slot] = target_shard

    updated = replace(slot_map, n_shards=n_shards, shard_of_slot=assignments.tolist())
    return (
        slot_map
        if updated == slot_map
        else replace(updated, version=slot_map.version + 1)
    )


def _find_best_move(
    assignments: np.ndarray,
    slot_bytes: np.ndarray,
    loads: np.ndarray,
    allowed_gap: float,
) -> tuple[int, int] | None:
    """Return the best (slot, target shard) move from the largest eligible shard to the smallest."""
    target_shard = int(loads.argmin())
    for source_shard in np.argsort(-loads, kind="stable"):
        gap = loads[source_shard] - loads[target_shard]
        if gap <= allowed_gap:
            break
        candidates = np.flatnonzero(
            (assignments == source_shard) & (slot_bytes > 0) & (slot_bytes < gap)
        )
        if len(candidates):
            surplus = loads[source_shard] - loads.mean()
            ideal_bytes = min(surplus, gap / 2) if surplus > 0 else gap / 2
            return (
                int(candidates[np.abs(slot_bytes[candidates] - ideal_bytes).argmin()]),
                target_shard,
            )
    return None


def shard_documents(
    docs: DataFrame,
    n_shards: int,
    map_folder: str,
    n_slots: int = DEFAULT_SLOTS,
    tolerance: float = 0.01,
) -> DataFrame:
    """Add `size`, `virtual_slot`, `shard` and `position` (contiguous from 0 within the shard).

    The latest map in `map_folder` is rebalanced for these documents, and saved as a new version if
    it changes. If no map exists, an initial one with `n_slots` slots is created.
    """
    if not 0 < n_shards <= n_slots:
        raise ValueError("n_shards must lie between 1 and n_slots")
    spark = docs.sparkSession
    with Scratch(spark, "sharding") as scratch:
        doc_sizes = docs.select(
            _text_hash().alias("text_hash"),
            _row_hash().alias("row_hash"),
            _record_size().alias("size"),
        )
        doc_sizes = scratch.store(doc_sizes, "sizes")
        previous_map = load_slot_map(spark, map_folder) or SlotMap(
            0, 0, [-1] * n_slots, _find_skewed_text_hashes(doc_sizes, n_shards)
        )
        cell_rows, cell_bytes = _cell_totals(doc_sizes, previous_map)
    slot_map = rebalance(previous_map, cell_bytes.sum(axis=1), n_shards, tolerance)
    if slot_map is not previous_map:
        save_slot_map(spark, map_folder, slot_map)
    return _number_rows(assign_shards(docs, slot_map), slot_map, cell_rows)


def assign_shards(docs: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add `size`, `virtual_slot` and `shard` using `slot_map`. No shuffle, so streaming works too."""
    slot = _slot_id(slot_map, _text_hash(), _row_hash())
    shard_lookup = F.from_json(F.lit(json.dumps(slot_map.shard_of_slot)), "array<int>")
    docs_with_slots = docs.withColumns({"size": _record_size(), "virtual_slot": slot})
    return docs_with_slots.withColumn("shard", F.get(shard_lookup, "virtual_slot"))


def write_shards(sharded_docs: DataFrame, folder: str) -> None:
    """Write one `shard=N` partition per shard, with a contiguous range of positions in each file."""
    partitioned = sharded_docs.repartitionByRange("shard", "position")
    partitioned.sortWithinPartitions("shard", "position").write.partitionBy(
        "shard"
    ).parquet(folder)


def _record_size() -> Column:
    return F.octet_length(utf8_bytes("text")).cast("long") + RECORD_OVERHEAD


def _text_hash() -> Column:
    return F.xxhash64("text")


def _row_hash() -> Column:
    return F.xxhash64(_text_hash(), "doc_id")


def _slot_id(slot_map: SlotMap, text_hash: Column, row_hash: Column) -> Column:
    slot_hash = F.when(text_hash.isin(slot_map.spread_texts), row_hash).otherwise(
        text_hash
    )
    return F.pmod(slot_hash, F.lit(len(slot_map.shard_of_slot))).cast("int")


def _cell_id(slot: Column, row_hash: Column) -> Column:
    return slot * CELLS_PER_SLOT + F.pmod(F.xxhash64(row_hash), F.lit(CELLS_PER_SLOT))


def _find_skewed_text_hashes(doc_sizes: DataFrame, n_shards: int) -> list[int]:
    """Return the text hashes (fewer than `n_shards`) whose total size exceeds the mean shard size."""
    total_bytes = doc_sizes.agg(F.sum("size")).first()[0] or 0
    by_text = doc_sizes.groupBy("text_hash").agg(F.sum("size").alias("size"))
    skewed = by_text.filter(F.col("size") > total_bytes // n_shards)
    return sorted(row.text_hash for row in skewed.collect())


def _cell_totals(doc_sizes: DataFrame, slot_map: SlotMap) -> np.ndarray:
    """Return row counts and byte totals, each as a (slots, cells) matrix."""
    slot = _slot_id(slot_map, F.col("text_hash"), F.col("row_hash"))
    by_cell = doc_sizes.groupBy(_cell_id(slot, F.col("row_hash"))).agg(
        F.count("*"), F.sum("size")
    )
    cells, *aggregates = (column.to_numpy() for column in by_cell.toArrow().columns)
    totals = np.zeros((2, len(slot_map.shard_of_slot) * CELLS_PER_SLOT), np.int64)
    totals[:, cells] = aggregates
    return totals.reshape(2, -1, CELLS_PER_SLOT)


def _number_rows(
    sharded_docs: DataFrame, slot_map: SlotMap, cell_rows: np.ndarray
) -> DataFrame:
    """Add `position`: the cell's row offset within its shard, plus the rank within the cell."""
    counts = cell_rows.ravel()
    shard_of_cell = np.repeat(slot_map.shard_of_slot, CELLS_PER_SLOT)
    cells = np.flatnonzero(counts)
    cells = cells[np.argsort(shard_of_cell[cells], kind="stable")]
    offsets = lengths_to_offsets(counts[cells])[:-1]
    offsets -= offsets[np.searchsorted(shard_of_cell[cells], shard_of_cell[cells])]

    tiebreak_col, cell_col, offset_col = (
        unique_column_name(sharded_docs, name) for name in ("tie", "cell", "first")
    )
    offsets_df = sharded_docs.sparkSession.createDataFrame(
        pa.table({cell_col: cells, offset_col: offsets})
    )
    rank = F.row_number().over(
        Window.partitionBy(cell_col).orderBy("doc_id", tiebreak_col)
    )
    return (
        sharded_docs.withColumn(tiebreak_col, _row_hash())
        .withColumn(cell_col, _cell_id(F.col("virtual_slot"), F.col(tiebreak_col)))
        .join(F.broadcast(offsets_df), cell_col, "left")
        .withColumn("position", F.col(offset_col) + rank - 1)
        .drop(tiebreak_col, cell_col, offset_col)
    )
