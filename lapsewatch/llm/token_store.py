"""Store token ids in ORC files, sorted by ascending document id.

ORC stores the ids with integer run-length encoding, in stripes that tasks read in parallel. Row
indexes and Bloom filters on `doc_id` let a lookup skip files, stripes and row groups. Token offsets
are relative to each file; a manifest, written last, records each file's offset in the corpus.

A null or empty text is stored as just the end id, texts are never truncated, and invalid UTF-8 is
replaced with U+FFFD. Null ids sort first, rows with the same id are sorted by text bytes, and
duplicate rows are preserved. An empty table produces an empty store. Other columns are ignored.
"""

import os
import zlib
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from lapsewatch.llm.arrays import build_list_array
from lapsewatch.llm.columns import utf8_bytes
from lapsewatch.llm.encoding import encoder_for
from lapsewatch.llm.tasks import Batches, map_batches, slice_batches
from lapsewatch.runtime import broadcast_if_small

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_ENCODED_SCHEMA = "doc_id long, start_in_part long, n_tokens long, ids array<int>"
_ENCODING_SLICE_BYTES = 4 << 20


def write_tokens(
    docs: DataFrame,
    store_dir: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    stripe_bytes: int = 16 << 20,
    index_stride: int = 1000,
) -> None:
    """Tokenize each text, append `end_id`, and write a new token store to `store_dir`.

    `tokenizer_file` is a JSON definition for the `tokenizers` library and defaults to
    `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`. It is read on the driver and broadcast to executors.
    """
    spark = docs.sparkSession
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    tokenizer_broadcast = spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))

    def encode(batches: Batches) -> Iterator[dict]:
        tokens_written = 0
        for batch in slice_batches(batches, "text", _ENCODING_SLICE_BYTES):
            ids, offsets = encoder_for(tokenizer_broadcast.value).encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            yield {
                "doc_id": batch["doc_id"],
                "start_in_part": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": build_list_array(ids, offsets),
            }
            tokens_written += len(ids)

    # Add a text prefix to the range key so that a skewed id, such as null, can span partitions.
    sorted_docs = (
        docs.select(
            F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
        )
        .withColumn("text", utf8_bytes("text"))
        .repartitionByRange("doc_id", F.substring("text", 1, 64))
        .sortWithinPartitions("doc_id", "text")
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.stripe.row.count": 8 * index_stride,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded = map_batches(sorted_docs, encode, _ENCODED_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )
    encoded.write.options(**orc_options).orc(f"{store_dir}/tokens")
    tokenizer_broadcast.destroy()
    _build_manifest(_scan(spark, store_dir)).write.parquet(f"{store_dir}/manifest")


def read_manifest(spark: SparkSession, store_dir: str) -> DataFrame:
    """Return one row per file: its `part` number, id range, counts and offset `part_start`."""
    return spark.read.parquet(f"{store_dir}/manifest")


def read_tokens(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read `doc_id`, `start` (the global token offset), `n_tokens` and `ids` from the store.

    Filters on `doc_id` are pushed down to the ORC indexes.
    """
    part_offsets = broadcast_if_small(
        read_manifest(spark, store_dir).select("part", "part_start")
    )
    start = (F.col("part_start") + F.col("start_in_part")).alias("start")
    return (
        _scan(spark, store_dir)
        .join(part_offsets, "part")
        .select("doc_id", start, "n_tokens", "ids")
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace `ids` with `ids_crc32`, the CRC-32 of the ids as little-endian 32-bit integers."""
    passthrough_cols = tokens.drop("ids").columns

    def compute_checksums(batches: Batches) -> Iterator[dict]:
        for batch in batches:
            ids = batch["ids"].values.to_numpy().astype("<i4", copy=False)
            bounds = pairwise(batch["ids"].offsets.to_pylist())
            crcs = [zlib.crc32(ids[start:end]) for start, end in bounds]
            yield {name: batch[name] for name in passthrough_cols} | {"ids_crc32": crcs}

    return map_batches(
        tokens,
        compute_checksums,
        tokens.drop("ids").schema.add("ids_crc32", LongType()),
    )


def _scan(spark: SparkSession, store_dir: str) -> DataFrame:
    return spark.read.schema(f"{_ENCODED_SCHEMA}, part int").orc(f"{store_dir}/tokens")


def _build_manifest(tokens: DataFrame) -> DataFrame:
    part_stats = tokens.groupBy("part").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    running_total = F.sum("n_tokens").over(Window.orderBy("part"))
    return part_stats.withColumn("part_start", running_total - F.col("n_tokens"))
