"""Exact substring deduplication across a corpus, using sharded suffix arrays.

A window of `min_bytes` is a duplicate if the same bytes occur at any other position, in any
document. Every byte covered by a duplicate window is removed, from all of its occurrences.

Windows are sharded by content (see `anchors`), so identical windows share a suffix array. Only
segment digests are shuffled at first. Duplicate segments are sorted once, with their count, and a
segment whose anchor occurs nowhere else is not sorted at all. A hot anchor with too many segments
for one shard, e.g. inside a very common passage, is split using longer anchors, down to single
windows if necessary. Each shard emits its unique windows; all other windows are duplicates.

A null text is treated as empty, and a text shorter than `min_bytes` is unchanged. Texts are never
truncated, and matches never cross document boundaries. Duplicate rows match each other regardless
of their ids, including null ids. An empty table returns no rows. Other columns are ignored.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.anchors import Segmenter
from lapsewatch.llm.arrays import run_start_mask, unpack_binary_array
from lapsewatch.llm.columns import row_key, utf8_bytes
from lapsewatch.llm.scratch import Scratch, store
from lapsewatch.llm.suffix_array import permuted_lcp, suffix_array
from lapsewatch.llm.tasks import Batches, map_batches, slice_batches, rebatch_by_key

SHARD_BYTES = 1 << 21

_SEGMENT_SCHEMA = (
    "anchor long, digest long, copies long, key binary, offset long, start long, n_windows long,"
    " periodic boolean"
)
_WINDOW_RUN_SCHEMA = "key binary, start long, n_windows long"
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, max_anchor_bytes: int = SHARD_BYTES // 8
) -> DataFrame:
    """Return each document's `n_bytes`, removed byte `spans`, and remaining `kept` bytes and `text`.

    In `text`, a partially removed character becomes U+FFFD. `max_anchor_bytes` limits the bytes one
    anchor contributes to a shard; it does not change the result.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    texts = docs.select(
        F.col("doc_id").cast("long"),
        row_key().alias("key"),
        utf8_bytes("text").alias("data"),
    )
    with Scratch(docs.sparkSession, "repeats") as scratch:
        run_dfs = _find_unique_windows(texts, min_bytes, max_anchor_bytes, scratch)
        runs = F.sort_array(F.collect_list(F.struct("start", "n_windows"))).alias(
            "runs"
        )
        unique_runs = store(
            reduce(DataFrame.unionByName, run_dfs).groupBy("key").agg(runs), "unique"
        )

    def remove_duplicate_spans(batches: Batches) -> Iterator[dict]:
        for batch in slice_batches(batches, "data"):
            contents, starts, counts = (
                batch[name].to_pylist() for name in ("data", "start", "count")
            )
            spans = [
                _find_duplicate_spans(
                    len(data), zip(run_starts, run_lengths), min_bytes
                )
                for data, run_starts, run_lengths in zip(contents, starts, counts)
            ]
            yield {
                "doc_id": batch["doc_id"],
                "n_bytes": list(map(len, contents)),
                "spans": spans,
                "kept": list(map(_remove_spans, contents, spans)),
            }

    texts_with_runs = texts.join(unique_runs, "key", "left").select(
        "doc_id",
        "data",
        F.coalesce("runs.start", F.array()).alias("start"),
        F.coalesce("runs.n_windows", F.array()).alias("count"),
    )
    text = F.make_valid_utf8(F.col("kept").cast("string"))
    return map_batches(
        texts_with_runs, remove_duplicate_spans, _RESULT_SCHEMA
    ).withColumn("text", text)


def _find_unique_windows(
    texts: DataFrame, window_size: int, max_anchor_bytes: int, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield DataFrames with the runs of windows that occur only once in the corpus."""
    chunks = texts.select(
        "key", F.lit(0).alias("offset"), F.lit(1).alias("copies"), "data"
    )
    is_singleton = F.col("copies") == 1
    n_bytes = F.col("n_windows") + (window_size - 1)

    for anchor_size in sorted(
        {
            window_size // 4 + 1,
            window_size - window_size // 6,
            window_size - window_size // 50,
            window_size,
        }
    ):
        segments = scratch.store(
            _deduplicate_segments(chunks, window_size, anchor_size), "segments"
        )
        unresolved_anchors = (
            segments.groupBy("anchor")
            .agg(
                (F.sum(n_bytes) > max_anchor_bytes).alias("is_hot"),
                (
                    F.bool_or(is_singleton)
                    & ((F.count("*") > 1) | F.bool_or("periodic"))
                ).alias("open"),
            )
            .filter("open")
        )
        routed = segments.join(
            scratch.store(unresolved_anchors, "anchors"), "anchor", "left"
        )
        routed = scratch.store(routed.drop("digest", "periodic"), "routed")
        yield routed.filter(F.isnull("open") & is_singleton).select(
            "key", "start", "n_windows"
        )

        segment_data = scratch.store(
            _extract_segment_bytes(routed.filter("open"), chunks, window_size), "bytes"
        )
        needs_split = F.col("is_hot") & F.lit(anchor_size < window_size)
        yield _find_unique_windows_by_shard(
            segment_data.filter(~needs_split), window_size
        )
        chunks = segment_data.filter(needs_split).select(
            "key", "offset", "copies", "data"
        )
        if chunks.isEmpty():
            return


def _deduplicate_segments(
    chunks: DataFrame, window_size: int, anchor_size: int
) -> DataFrame:
    """Return one row per distinct segment, with its count (`copies`) and one of its locations."""

    def segment_batches(batches: Batches) -> Iterator[dict]:
        segmenter = Segmenter(window_size, anchor_size)
        for batch in slice_batches(batches, "data"):
            segments = segmenter.segments(*unpack_binary_array(batch["data"]))
            source_rows = batch.drop_columns("data").take(segments.pop("text"))
            segments["start"] += source_rows["offset"].to_numpy()
            yield segments | dict(zip(source_rows.column_names, source_rows.columns))

    location = F.struct("key", "offset", "start", "n_windows", "periodic")
    return (
        map_batches(chunks, segment_batches, _SEGMENT_SCHEMA)
        .groupBy("anchor", "digest")
        .agg(F.sum("copies").alias("copies"), F.min(location).alias("place"))
        .select("anchor", "digest", "copies", "place.*")
    )


def _extract_segment_bytes(
    segments: DataFrame, chunks: DataFrame, window_size: int
) -> DataFrame:
    """Slice each segment's bytes from its source chunk and return them as a new chunk."""
    segment_list = F.collect_list(
        F.struct("anchor", "is_hot", "copies", "start", "n_windows")
    )
    segments_by_chunk = segments.groupBy("key", "offset").agg(
        segment_list.alias("wanted")
    )
    start_pos = (F.col("start") - F.col("offset") + 1).cast("int")
    data = F.substring(
        "data", start_pos, (F.col("n_windows") + (window_size - 1)).cast("int")
    )
    return (
        chunks.drop("copies")
        .distinct()
        .join(segments_by_chunk, ["key", "offset"])
        .select("key", "offset", "data", F.inline("wanted"))
        .withColumns({"data": data, "offset": F.col("start")})
        .select("anchor", "is_hot", "copies", "key", "offset", "data")
    )


def _find_unique_windows_by_shard(segments: DataFrame, window_size: int) -> DataFrame:
    """Pack segments into shards, keeping each anchor together, and find their unique windows."""

    def process_shards(batches: Batches) -> Iterator[dict]:
        for batch in rebatch_by_key(batches, "anchor"):
            starts = np.flatnonzero(run_start_mask(batch["anchor"].to_numpy()))
            starts = starts[
                run_start_mask(
                    unpack_binary_array(batch["data"])[1][starts] // SHARD_BYTES
                )
            ]
            for start, end in pairwise([*starts, len(batch)]):
                yield _find_unique_in_shard(
                    batch.slice(start, end - start), window_size
                )

    sorted_segments = (
        segments.drop("is_hot").repartition("anchor").sortWithinPartitions("anchor")
    )
    return map_batches(sorted_segments, process_shards, _WINDOW_RUN_SCHEMA)


def _find_unique_in_shard(shard: pa.RecordBatch, window_size: int) -> dict:
    data, offsets = unpack_binary_array(shard["data"])
    suffixes = suffix_array(data)
    is_group_start = (permuted_lcp(data, suffixes) < window_size)[suffixes]

    # Weight each suffix by its segment's count, or by zero if its window runs past the segment end.
    copies = np.minimum(shard["copies"].to_numpy(), 2).astype(np.int8)
    weights = np.column_stack([copies, np.zeros_like(copies)])
    lengths = np.column_stack(
        [np.diff(offsets) - window_size + 1, np.full(len(copies), window_size - 1)]
    )
    weights = np.repeat(weights.ravel(), lengths.ravel())[suffixes]

    group_starts = np.flatnonzero(is_group_start)
    occurs_once = np.add.reduceat(weights, group_starts, dtype=np.int32) == 1
    is_unique = np.zeros(len(data), bool)
    is_unique[suffixes] = np.repeat(
        occurs_once, np.diff(group_starts, append=len(suffixes))
    ) & (weights == 1)

    starts, ends = np.flatnonzero(np.diff(is_unique, prepend=False)).reshape(-1, 2).T
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    return {
        "key": shard["key"].take(row_indices),
        "start": shard["offset"].to_numpy()[row_indices]
        + starts
        - offsets[row_indices],
        "n_windows": ends - starts,
    }


def _find_duplicate_spans(
    n_bytes: int, unique_runs: Iterator[tuple[int, int]], window_size: int
) -> list[tuple[int, int]]:
    """Return the merged byte ranges covered by the duplicate windows between `unique_runs`."""
    spans: list[tuple[int, int]] = []
    position = 0
    for run_start, run_length in [*unique_runs, (n_bytes - window_size + 1, 0)]:
        if run_start > position:
            span_start = (
                spans.pop()[0] if spans and spans[-1][1] >= position else position
            )
            spans.append((span_start, run_start - 1 + window_size))
        position = run_start + run_length
    return spans


def _remove_spans(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    padded = [(0, 0), *spans, (len(data), len(data))]
    return b"".join(
        data[prev_span[1] : next_span[0]] for prev_span, next_span in pairwise(padded)
    )
