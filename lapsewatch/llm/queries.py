"""Queries that run each corpus operator on a full table. Each takes (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm import (
    decontamination,
    line_blocks,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    repeats,
    sharding,
    token_store,
)
from lapsewatch.llm.columns import utf8_bytes
from lapsewatch.llm.minhash import MinHash
from lapsewatch.runtime import new_temp_path

N_SHARDS = 24


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def slot_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 size-balanced shards and a position (`slot`) within it."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(utf8_bytes("text"))
    )
    return sharding.shard_documents(
        docs, N_SHARDS, new_temp_path(spark, "slot-maps")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking documents whose four-word shingles overlap by 80%."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicates(docs, MinHash(shingle_words=4))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and count the matching benchmark items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.flag_contaminated(docs, benchmark)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics from removing all duplicate substrings of 400+ bytes."""
    return repeats.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return line_blocks.extract_main_text(read_table(spark, data_dir, "pages"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, counts by type, and a digest of the seed-type spans."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*pii_types))

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def count_spans(pii_type: str) -> Column:
        return F.size(filter_spans(pii_type)).cast("long").alias(f"n_{pii_type}")

    return personal_data.spans_per_document(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *map(count_spans, personal_data.SEED_PII_TYPES),
        F.sha2(serialize_spans(filter_spans(*personal_data.SEED_PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
        count_spans("identifier"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document, with cyclic source weights 1, 2, 3 and up to 3 epochs."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs)).decisions()


def orc_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids as ORC; read back each document's start, length and checksum."""
    folder = new_temp_path(spark, "token-store")
    token_store.write_tokens(read_table(spark, data_dir, "documents"), folder)
    return token_store.with_checksums(token_store.read_tokens(spark, folder))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts, perplexity and whether it passes the quality filter."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents"))
