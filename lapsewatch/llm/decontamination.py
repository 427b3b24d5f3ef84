"""Detect documents that contain exact or fuzzy matches of evaluation benchmark passages.

Matching ignores case, punctuation and spacing. The benchmark is indexed in blocks of bounded size,
and each block is broadcast and matched against all documents without a shuffle. See `qgrams` for
candidate filtering and alignment.

Null or empty documents are never flagged. Benchmark items that are null, empty or shorter than a
q-gram match nothing. Documents and items are never truncated. Duplicate document rows each get a
result, items that share an id count as one, and null ids are treated as ordinary ids. An empty
benchmark flags no documents; an empty corpus returns no rows. Other columns are left unchanged.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lapsewatch.llm.columns import row_key, unique_column_name, utf8_bytes
from lapsewatch.llm.qgrams import PassageIndex
from lapsewatch.llm.scratch import store
from lapsewatch.llm.tasks import Batches, map_batches, slice_batches
from lapsewatch.runtime import broadcast_if_small

_MATCH_SCHEMA = "key binary, doc_id long, item_id long, passage_chars long, edits long"


@dataclass(frozen=True)
class DecontaminationConfig:
    """Settings for detecting benchmark contamination.

    A document is contaminated if it matches any `passage_chars` characters of an item (about 13
    words by default) within `error_rate`. `block_bytes` limits how much of the benchmark is
    indexed and broadcast at a time.
    """

    q: int = 9
    error_rate: float = 0.08
    passage_chars: int = 80
    block_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not (0 < self.q <= self.passage_chars and 0 <= self.error_rate * self.q < 1):
            raise ValueError(
                "a passage must hold a q-gram, and errors must be rarer than 1 in q"
            )


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return one row per passage match: `key`, `doc_id`, `item_id`, length and edit distance."""
    texts = docs.select(
        row_key().alias("key"),
        F.col("doc_id").cast("long"),
        utf8_bytes("text").alias("text"),
    )
    blocks = _blocks(benchmark, config.block_bytes)
    return reduce(
        DataFrame.unionByName, (_search_block(texts, items, config) for items in blocks)
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return per document: `contaminated`, `n_items` matched, closest item and edit distance."""
    matches_by_item = find_passages(docs, benchmark, config).groupBy("key", "item_id")
    match_stats = (
        matches_by_item.agg(F.min("edits").alias("edits"))
        .groupBy("key")
        .agg(
            F.count("*").alias("n_items"),
            F.min(F.struct("edits", "item_id")).alias("closest"),
        )
    )
    match_stats = broadcast_if_small(store(match_stats, "leaks"))
    return (
        docs.select("doc_id", row_key().alias("key"))
        .join(match_stats, "key", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            F.col("closest.item_id").alias("closest_item"),
            F.col("closest.edits").alias("closest_edits"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the rows of `docs` that contain no benchmark passage."""
    join_key = unique_column_name(docs, "leaked")
    keys = (
        find_passages(docs, benchmark, config)
        .select(F.col("key").alias(join_key))
        .distinct()
    )
    keys = broadcast_if_small(store(keys, "leaks"))
    return docs.join(keys, row_key() == F.col(join_key), "left_anti")


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[Row]]:
    """Yield blocks of at most `block_bytes` plus one item, collecting one partition at a time."""
    items = benchmark.select(
        F.col("item_id").cast("long"), utf8_bytes("text").alias("text")
    )
    block, size = [], 0
    for item in items.toLocalIterator():
        if size >= block_bytes:
            yield block
            block, size = [], 0
        block.append(item)
        size += len(item.text) + 8
    yield block


def _search_block(
    texts: DataFrame, items: list[Row], config: DecontaminationConfig
) -> DataFrame:
    index = PassageIndex(
        [item.text for item in items], config.q, config.error_rate, config.passage_chars
    )
    item_ids = pa.array([item.item_id for item in items], pa.int64()).take(index.items)
    broadcast_index = texts.sparkSession.sparkContext.broadcast((index, item_ids))

    def match_batches(batches: Batches) -> Iterator[dict]:
        passage_index, passage_item_ids = broadcast_index.value
        for batch in slice_batches(batches, "text"):
            row_indices, passage_ids, lengths, edits = passage_index.search(
                batch["text"].to_pylist()
            )
            yield {
                "key": batch["key"].take(row_indices),
                "doc_id": batch["doc_id"].take(row_indices),
                "item_id": passage_item_ids.take(passage_ids),
                "passage_chars": lengths,
                "edits": edits,
            }

    matches = store(map_batches(texts, match_batches, _MATCH_SCHEMA), "passages")
    broadcast_index.destroy()
    return matches
