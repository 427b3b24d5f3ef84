"""Weight documents so that each near-duplicate cluster counts as one document.

A language model trained on a thousand duplicates at full weight would memorize their text and then
reject it as too predictable. Each document is fingerprinted with a few MinHash values over its
phrases, and shares at least one with almost all of its duplicates and near-duplicates.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    run_start_mask,
    build_list_array,
    mix64,
    lengths_to_offsets,
    unpack_binary_array,
)
from lapsewatch.llm.scratch import Scratch
from lapsewatch.llm.tasks import map_texts
from lapsewatch.llm.text_rules import extract_phrases
from lapsewatch.runtime import broadcast_if_small

N_FINGERPRINTS = 4


def fingerprint_texts(df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each text's `key`, `n_bytes` and MinHash `fingerprints`, materialized in `scratch`."""

    def fingerprint_batch(batch: pa.Array) -> dict:
        data, offsets = unpack_binary_array(batch)
        words = Words.split(data, offsets)
        text_indices, fingerprints = _compute_fingerprints(words, words.hashes())
        counts = np.bincount(text_indices, minlength=len(batch)) * N_FINGERPRINTS
        return {
            "n_bytes": np.diff(offsets),
            "fingerprints": build_list_array(
                fingerprints.ravel(), lengths_to_offsets(counts)
            ),
        }

    fingerprint_schema = "n_bytes long, fingerprints array<long>"
    return scratch.store(
        map_texts(
            df.select("key", "text"), "text", fingerprint_batch, fingerprint_schema
        ),
        "own",
    )


def with_cluster_weights(
    df: DataFrame, scratch: Scratch, fingerprints_df: DataFrame | None = None
) -> DataFrame:
    """Add a `weight` column to `df`, in which `key` uniquely identifies each binary `text`.

    The weight is the inverse of the text's approximate cluster size, rounded to a power of two so
    that sums are exact. Weights are materialized in `scratch`. Pass the output of
    `fingerprint_texts` as `fingerprints_df` to avoid an extra scan.
    """
    fingerprints_df = (
        fingerprint_texts(df, scratch) if fingerprints_df is None else fingerprints_df
    )
    exploded_df = fingerprints_df.select(
        "key", F.explode("fingerprints").alias("fingerprint")
    )
    duplicate_counts_df = scratch.store(
        exploded_df.groupBy("fingerprint").count().filter(F.col("count") > 1), "shared"
    )
    log2_cluster_size = F.length(F.bin(F.max("count") - 1))
    matches_by_key = exploded_df.join(
        broadcast_if_small(duplicate_counts_df), "fingerprint"
    ).groupBy("key")
    weights_df = scratch.store(
        matches_by_key.agg(F.pow(0.5, log2_cluster_size).alias("weight")), "weights"
    )
    return df.join(broadcast_if_small(weights_df), "key", "left").fillna(1.0, "weight")


def _compute_fingerprints(
    words: Words, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and MinHash signatures of texts long enough to contain a phrase."""
    _, text_indices, phrase_hashes = extract_phrases(hashes, words.offsets)
    text_starts = np.flatnonzero(run_start_mask(text_indices))
    min_hashes = []
    phrase_hashes = mix64(phrase_hashes)
    for _ in range(N_FINGERPRINTS):
        phrase_hashes *= GOLDEN_RATIO_64
        min_hashes.append(
            np.minimum.reduceat(phrase_hashes.view(np.int64), text_starts)
        )
    return text_indices[text_starts], np.column_stack(min_hashes)
