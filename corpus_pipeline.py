"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, data directory) and processes the previous stage's full output. Each
result is checkpointed to shared storage, so losing an executor recomputes at most part of a stage.

The first stage drops null, empty and very short texts. Later stages pass such texts through, and
mixing samples them at their source's rate. Null ids, languages and sources are treated as ordinary
values, and long texts are not truncated. Deduplication also removes exact duplicate rows, while
mixing intentionally upsamples rows. Empty input produces empty output. Extra columns are preserved,
except that the last stage overwrites any with the same names as its output columns.
"""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.llm import decontamination, mixing, near_duplicates, quality, sharding
from lapsewatch.llm.queries import N_SHARDS, read_table
from lapsewatch.llm.scratch import store
from lapsewatch.runtime import new_temp_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or outside their perplexity band."""
    return quality.drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% overlap of five-word shingles)."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the `benchmark` table in `sf_dir`."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, up to three times each, to match cyclic source weights of 1, 2, 3."""
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs)).apply(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each row's `size`, `virtual_slot`, `shard` and `position` in the shard."""
    return sharding.shard_documents(docs, N_SHARDS, new_temp_path(spark, "slot-maps"))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
