"""Cluster near-duplicate documents using circulant MinHash, LSH and exact Jaccard similarity.

Documents with identical shingle sets collapse into one node, and nodes are bucketed by band key. A
skewed bucket may contain a third of the corpus, so no step materializes all of a bucket's pairs:

1. Compare each node only with the most central node in its buckets. This resolves most buckets,
   because near-duplicates are similar to their original.
2. In buckets that still span several clusters, prune nodes that share too few shingles with other
   clusters. This resolves buckets whose nodes only have a passage in common.
3. Compare the remaining nodes exactly, in tiles of bounded size that emit only spanning edges.

Any two nodes in a bucket are therefore connected, or proven dissimilar on their full shingle sets.

Text that is null or has no words never matches. Texts are shingled without truncation. Duplicate
rows each produce an output row. A component's id is null only if all of its ids are null. Empty
input returns no rows. Other columns are ignored, but `drop_near_duplicates` preserves them.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lapsewatch.llm.arrays import build_list_array, lengths_to_offsets
from lapsewatch.llm.columns import row_key, unique_column_name, utf8_bytes
from lapsewatch.llm.components import connected_components, spanning_forest_edges
from lapsewatch.llm.minhash import MinHash, intersection_sizes
from lapsewatch.llm.scratch import Scratch, store
from lapsewatch.llm.tasks import Batches, groups, map_batches, map_texts

# Minimum weight of a set when sizing blocks. This also bounds the number of sets per tile.
_MIN_WEIGHT = 256


def find_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    threshold_pct: int = 80,
    block_shingles: int = 1 << 18,
) -> DataFrame:
    """Return each document's `n_shingles`, `component_id` (lowest id in its cluster) and `kept`.

    Two documents match if their Jaccard similarity is at least `threshold_pct` percent.
    `block_shingles` controls the tile size and does not affect the result.
    """
    is_canonical = F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
    return _cluster_documents(docs, minhash, threshold_pct, block_shingles).select(
        "doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    minhash: MinHash = MinHash(),
    threshold_pct: int = 80,
    block_shingles: int = 1 << 18,
) -> DataFrame:
    """Keep exactly one row per cluster, with the lowest id, even if ids or rows are duplicated."""
    key_col = unique_column_name(docs, "key")
    clustered_df = _cluster_documents(docs, minhash, threshold_pct, block_shingles)
    canonical_keys = clustered_df.filter(F.col("key") == F.col("first.key")).select(
        F.col("key").alias(key_col)
    )
    keyed_df = docs.select(row_key().alias(key_col), F.struct("*").alias("row"))
    return (
        keyed_df.dropDuplicates([key_col])
        .join(canonical_keys.distinct(), key_col, "left_semi")
        .select("row.*")
    )


def _cluster_documents(
    docs: DataFrame, minhash: MinHash, threshold_pct: int, block_shingles: int
) -> DataFrame:
    """Return each row's `key`, `doc_id`, `n_shingles` and canonical cluster member (`first`)."""
    if not 0 < threshold_pct <= 100:
        raise ValueError("percent must lie between 1 and 100")
    texts = docs.select(
        row_key().alias("key"),
        F.col("doc_id").cast("long"),
        utf8_bytes("text").alias("text"),
    )
    doc_sort_key = F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", "key")
    with Scratch(docs.sparkSession, "near-duplicates") as scratch:
        signatures = scratch.store(_compute_signatures(texts, minhash), "signatures")
        nodes = (
            signatures.filter(F.col("n_shingles") > 0)
            .groupBy("digest")
            .agg(
                F.min(doc_sort_key).alias("first"), F.first("buckets").alias("buckets")
            )
            .withColumn("node", F.monotonically_increasing_id())
        )
        nodes = scratch.store(nodes, "nodes")
        candidates = _with_shingle_sets(_assign_centres(nodes, scratch), texts, minhash)
        labelled_df = scratch.store(
            _assign_initial_labels(scratch.store(candidates, "sets"), threshold_pct),
            "labelled",
        )
        merge_candidates = _find_merge_candidates(labelled_df, threshold_pct, scratch)
        edges = _find_tile_edges(
            _build_tiles(merge_candidates, block_shingles, scratch), threshold_pct
        )
        roots = connected_components(
            labelled_df.select("node", "label").union(edges), scratch
        )

        node_roots = nodes.join(roots, "node", "left")
        node_roots = node_roots.select(
            "digest", "first", F.nvl("root", "node").alias("root")
        )
        node_roots = scratch.store(node_roots, "rooted")
        canonical_docs = scratch.store(
            node_roots.groupBy("root").agg(F.min("first").alias("first")), "firsts"
        )
        clustered_df = signatures.join(
            node_roots.drop("first").join(canonical_docs, "root"), "digest", "left"
        )
        canonical_doc = F.coalesce("first", doc_sort_key).alias("first")
        return store(
            clustered_df.select("key", "doc_id", "n_shingles", canonical_doc),
            "near-duplicates",
        )


def _compute_signatures(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def hash_batch(batch: pa.Array) -> dict:
        shingles, offsets = minhash.shingle_sets(batch)
        keys = minhash.band_keys(minhash.signatures(shingles, offsets))
        return {
            "n_shingles": np.diff(offsets),
            "digest": [
                xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            "buckets": build_list_array(
                keys.ravel(), np.arange(len(offsets)) * minhash.bands
            ),
        }

    return map_texts(
        texts, "text", hash_batch, "n_shingles long, digest binary, buckets array<long>"
    )


def _explode_buckets(nodes: DataFrame, *columns: str | Column) -> DataFrame:
    return nodes.select(F.explode("buckets").alias("bucket"), *columns)


def _assign_centres(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the `key`, shared `buckets` and `centre` of each node that shares a bucket.

    A node's centre is the most central node in any of those buckets. Centrality is the total size
    of a node's shared buckets, negated so that the minimum `centre` is the most central.
    """
    shared_buckets = (
        _explode_buckets(nodes).groupBy("bucket").count().filter(F.col("count") > 1)
    )
    rank = F.struct((-F.sum("count")).alias("remoteness"), "node").alias("rank")
    candidates = _explode_buckets(nodes, "node").join(
        scratch.store(shared_buckets, "buckets"), "bucket"
    )
    candidates = candidates.groupBy("node").agg(
        F.collect_list("bucket").alias("buckets"), rank
    )
    candidates = scratch.store(candidates, "sharing")
    centres = (
        _explode_buckets(candidates, "rank")
        .groupBy("bucket")
        .agg(F.min("rank").alias("centre"))
    )
    return (
        _explode_buckets(candidates, "node")
        .join(scratch.store(centres, "centres"), "bucket")
        .groupBy("node")
        .agg(F.collect_list("bucket").alias("buckets"), F.min("centre").alias("centre"))
        .join(nodes.select("node", "first.key"), "node")
    )


def _with_shingle_sets(
    candidates: DataFrame, texts: DataFrame, minhash: MinHash
) -> DataFrame:
    def shingle_batch(batch: pa.Array) -> dict:
        shingles, offsets = minhash.shingle_sets(batch)
        return {
            "size": np.diff(offsets),
            "shingles": build_list_array(shingles.view(np.int64), offsets),
        }

    candidate_texts = candidates.join(texts.select("key", "text"), "key").drop("key")
    return map_texts(
        candidate_texts.dropDuplicates(["node"]),
        "text",
        shingle_batch,
        "size long, shingles array<long>",
    )


def _meets_jaccard_threshold(overlap, size, other_size, threshold_pct: int):
    """Check exact Jaccard similarity against the threshold, on Spark columns or NumPy arrays."""
    return 100 * overlap >= threshold_pct * (size + other_size - overlap)


def _assign_initial_labels(nodes: DataFrame, threshold_pct: int) -> DataFrame:
    """Add `label`: the centre's id if the node matches its centre, otherwise the node's own id."""
    centres = nodes.select(
        F.col("node").alias("other"), F.col("shingles").alias("other_shingles")
    )
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("long")
    is_match = _meets_jaccard_threshold(
        overlap, F.col("size"), F.size("other_shingles"), threshold_pct
    )
    label = F.when(is_match, F.col("other")).otherwise(F.col("node")).alias("label")
    return nodes.join(centres, F.col("centre.node") == F.col("other")).select(
        *nodes.columns, label
    )


def _find_merge_candidates(
    labelled_df: DataFrame, threshold_pct: int, scratch: Scratch
) -> DataFrame:
    """Return nodes that could still merge two clusters, once per comparison group (`hub`).

    All candidates in a bucket get the same hub, and buckets of similar documents usually share one.
    """
    is_mixed = (F.min("label") != F.max("label")).alias("is_mixed")
    mixed_buckets = (
        _explode_buckets(labelled_df, "label")
        .groupBy("bucket")
        .agg(is_mixed)
        .filter("is_mixed")
    )
    unresolved_df = _explode_buckets(labelled_df, "node").join(
        scratch.store(mixed_buckets, "mixed"), "bucket"
    )
    unresolved_df = scratch.store(
        labelled_df.join(unresolved_df, "node", "left_semi"), "unsettled"
    )

    node_shingles = unresolved_df.select(
        "node", "label", F.explode("shingles").alias("shingle")
    )
    common_shingles = node_shingles.groupBy("shingle").agg(is_mixed).filter("is_mixed")
    shared_df = node_shingles.join(
        scratch.store(common_shingles, "common"), "shingle", "left_semi"
    )
    shared_df = shared_df.groupBy("node").agg(F.count("*").alias("shared"))
    eligible_df = unresolved_df.drop("shingles").join(shared_df, "node")
    eligible_df = scratch.store(
        eligible_df.filter(100 * F.col("shared") >= threshold_pct * F.col("size")),
        "able",
    )

    # Lower bound on the union: the other node adds at least its own unshared shingles.
    min_unshared = F.min(F.col("size") - F.col("shared")).alias("least_private")
    hubs = (
        _explode_buckets(eligible_df, "label", "centre", "size", "shared")
        .groupBy("bucket")
        .agg(is_mixed, min_unshared, F.min("centre")["node"].alias("hub"))
        .filter("is_mixed")
    )
    candidates = (
        _explode_buckets(eligible_df, "node", "size", "shared")
        .join(scratch.store(hubs, "hubs"), "bucket")
        .filter(
            100 * F.col("shared")
            >= threshold_pct * (F.col("size") + F.col("least_private"))
        )
        .groupBy("node")
        .agg(F.collect_set("hub").alias("hubs"))
        .join(unresolved_df, "node")
    )
    hub = F.explode("hubs").alias("hub")
    return scratch.store(
        candidates.select(hub, "node", "label", "size", "shingles"), "contenders"
    )


def _build_tiles(
    candidates: DataFrame, block_shingles: int, scratch: Scratch
) -> DataFrame:
    """Hash-partition each hub's nodes into blocks and replicate them to one `tile` per block pair.

    Nodes that already have the hub's label go in the last blocks, which need not be compared with
    each other.
    """
    has_hub_label = F.col("label") == F.col("hub")

    def count_blocks(condition: Column) -> Column:
        weight = F.when(condition, F.greatest("size", F.lit(_MIN_WEIGHT))).otherwise(0)
        return F.ceil(F.sum(weight) / block_shingles)

    def hash_to_block(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count_col))

    block_counts = candidates.groupBy("hub").agg(
        count_blocks(~has_hub_label).alias("n_loose"),
        count_blocks(has_hub_label).alias("n_core"),
    )
    block = F.when(has_hub_label, F.col("n_loose") + hash_to_block("n_core")).otherwise(
        hash_to_block("n_loose")
    )
    n_paired_blocks = F.col("n_loose") + F.when(has_hub_label, 0).otherwise(
        F.col("n_core")
    )
    tile = F.xxhash64(
        "hub", F.least("block", "partner"), F.greatest("block", "partner")
    )
    return (
        candidates.join(
            scratch.store(block_counts.filter(F.col("n_loose") > 0), "blocks"), "hub"
        )
        .withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_paired_blocks - 1)))
        .select(
            tile.alias("tile"),
            (F.col("block") <= F.col("partner")).alias("left"),
            (F.col("block") >= F.col("partner")).alias("right"),
            "label",
            "shingles",
        )
    )


def _find_tile_edges(tiles: DataFrame, threshold_pct: int) -> DataFrame:
    """Return label pairs that form a spanning forest of the matches within each tile."""

    def generate_edges(batches: Batches) -> Iterator[dict]:
        for tile in groups(batches, "tile"):
            left, right = (
                tile[side].to_numpy(zero_copy_only=False) for side in ("left", "right")
            )
            labels = tile["label"].to_numpy()
            sizes = tile["shingles"].value_lengths().to_numpy()
            shingles = tile["shingles"].flatten().to_numpy()
            overlaps = intersection_sizes(
                shingles, lengths_to_offsets(sizes), left, right
            )
            rows, columns = _meets_jaccard_threshold(
                overlaps, sizes[left, None], sizes[right], threshold_pct
            ).nonzero()
            if len(rows):
                src, dst = spanning_forest_edges(
                    labels[left][rows], labels[right][columns]
                )
                yield {"one": src, "other": dst}

    return map_batches(
        tiles.repartition("tile").sortWithinPartitions("tile"),
        generate_edges,
        "one long, other long",
    )
