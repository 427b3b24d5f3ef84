"""Document quality filtering with heuristic rules and n-gram model perplexity.

Natural prose has mid-range perplexity. Lists, tables and symbol-heavy text score below the typical
perplexity for their language, and shuffled text scores above it. Bounds are fitted per language
from its median and spread, since baseline perplexity differs between languages.

`perplexity` replaces rare words with their word shape, which detects lists but makes gibberish look
predictable. `word_perplexity` uses the actual words, so gibberish raises it. `order_ratio` is
`perplexity` divided by the unigram perplexity of the same words. This cancels out word choice, so
it detects shuffled text even when the words are common. The last two have their own upper bounds.

A null or empty text has no words and fails the rules. Texts are never truncated. A null language
gets bounds like any other, and bounds are inclusive. Every duplicate row is evaluated, regardless
of its id, and shares its training weight with its duplicates. An empty table returns no rows.
Other columns are ignored, or preserved by `drop_low_quality`.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import Words, build_list_array, unpack_binary_array
from lapsewatch.llm.columns import row_key, unique_column_name, utf8_bytes
from lapsewatch.llm.families import fingerprint_texts, with_cluster_weights
from lapsewatch.llm.kneser_ney import (
    BLOCK_COLUMNS,
    LanguageModel,
    train_language_model,
    pack_block,
)
from lapsewatch.llm.ngrams import VIEWS, passes_for
from lapsewatch.llm.scratch import Scratch, store
from lapsewatch.llm.tasks import Batches, map_batches, slice_batches
from lapsewatch.llm.text_rules import RULE_COUNTS, compute_rule_counts
from lapsewatch.llm.vocabulary import Vocabulary
from lapsewatch.runtime import broadcast_if_small, new_temp_path

WORDS_PER_BLOCK = 1 << 20

# Scoring needs more space than the text itself, so a large corpus is scored in multiple passes.
_MAX_PASSES = 10
# Blocks are comparatively small, so one scan of the corpus builds the blocks for several passes.
_PASSES_PER_READING = 2
_BLOCKS_PER_TASK = 3
_BYTES_PER_WORD = 6
# Per-document overhead, in words, so that the block size also limits the number of documents.
_DOCUMENT_WEIGHT = 32
# Converts a median absolute deviation (MAD) to the standard deviation of a normal distribution.
_DEVIATIONS_PER_SPREAD = 1.4826
_COUNTS = ", ".join(f"{name}: long" for name in RULE_COUNTS)
_DOCUMENT = f"key: binary, doc_id: long, lang: string, weight: double, unordered: double, {_COUNTS}"
_SYMBOLS = ", ".join(f"{name} binary" for name in BLOCK_COLUMNS)
_BLOCKS = f"{_SYMBOLS}, documents array<struct<{_DOCUMENT}>>"


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds, and the training settings used when no model is provided.

    A language's lower bound is its median perplexity divided by `below`. The upper bound of both
    perplexities is `spreads_above` robust standard deviations above the median in log space, and at
    least `min_above` times the median in case variance is low. The order ratio is limited to
    `order_above` times its median. Per language, `bands` overrides the (lowest, highest)
    perplexity, `word_limits` the highest word perplexity, and `order_limits` the highest order ratio.

    A word is rare if its relative frequency in the corpus is below `min_word_share`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    below: float = 6.0
    spreads_above: float = 3.5
    min_above: float = 2.0
    bands: Mapping[str, tuple[float, float]] = field(default_factory=dict)
    order: int = 3
    min_word_share: float = 1e-4
    word_limits: Mapping[str, float] = field(default_factory=dict)
    order_above: float = 1.7
    order_limits: Mapping[str, float] = field(default_factory=dict)


def train_model(
    docs: DataFrame, folder: str, rules: QualityRules = QualityRules()
) -> LanguageModel:
    """Train a model on all `docs` and save it to a new `folder`, for scoring other corpora."""
    with Scratch(docs.sparkSession, "quality") as scratch:
        texts, corpus_size = _weighted_texts(docs, scratch)
        return train_language_model(
            texts, rules.order, rules.min_word_share, folder, corpus_size
        )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: LanguageModel | None = None,
) -> DataFrame:
    """Return each document's rule counts, `base_failed`, `kept`, three scores and their bounds.

    If `model` is not provided, one is trained on all of `docs`.
    """
    return _apply_quality_rules(docs, rules, model).drop("key")


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    model: LanguageModel | None = None,
) -> DataFrame:
    """Return the rows of `docs` that `evaluate_quality` marks as `kept`."""
    key_col = unique_column_name(docs, "key")
    rejected = (
        _apply_quality_rules(docs, rules, model)
        .filter(~F.col("kept"))
        .select(F.col("key").alias(key_col))
    )
    rejected = broadcast_if_small(store(rejected.distinct(), "rejected"))
    return docs.join(rejected, row_key("lang") == F.col(key_col), "left_anti")


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, model: LanguageModel | None
) -> DataFrame:
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    scored = _score_documents(docs, rules, model).withColumn("base_failed", base_failed)
    bounds = broadcast_if_small(
        store(
            _compute_score_bounds(scored.filter(~F.col("base_failed")), rules), "bands"
        )
    )
    in_bounds = F.col("perplexity").between(F.col("lowest"), F.col("highest"))
    in_bounds &= F.col("word_perplexity") <= F.col("word_highest")
    in_bounds &= F.col("order_ratio") <= F.col("order_highest")
    return scored.join(
        bounds, F.col("lang").eqNullSafe(F.col("band_lang")), "left"
    ).select(
        "key",
        "doc_id",
        *RULE_COUNTS,
        "base_failed",
        (~F.col("base_failed") & in_bounds).alias("kept"),
        "perplexity",
        "lowest",
        "highest",
        "word_perplexity",
        "word_highest",
        "order_ratio",
        "order_highest",
    )


def _score_documents(
    docs: DataFrame, rules: QualityRules, model: LanguageModel | None
) -> DataFrame:
    spark = docs.sparkSession
    with Scratch(spark, "quality") as scratch:
        texts, corpus_size = _weighted_texts(docs, scratch)
        folder = new_temp_path(spark, "model")
        _, n_bytes = corpus_size
        model = model or train_language_model(
            texts, rules.order, rules.min_word_share, folder, corpus_size
        )
        chunks = _split_into_chunks(texts, n_bytes // _BYTES_PER_WORD)
        scored = [
            _score_chunk(chunk, n_passes, model, scratch) for chunk, n_passes in chunks
        ]
        return store(reduce(DataFrame.union, scored), "perplexities")


def _split_into_chunks(
    texts: DataFrame, n_words: int
) -> Iterator[tuple[DataFrame, int]]:
    """Yield (chunk, pass count) pairs covering `texts`, coalescing each chunk to fill its blocks."""
    n_passes = passes_for(n_words, _MAX_PASSES)
    pass_id = F.pmod(F.xxhash64("key"), n_passes)
    n_cores = texts.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(
        n_cores, n_words // (n_passes * _BLOCKS_PER_TASK * WORDS_PER_BLOCK)
    )
    for chunk_passes in batched(range(n_passes), _PASSES_PER_READING):
        yield texts.filter(pass_id.isin(*chunk_passes)).coalesce(n_partitions), len(
            chunk_passes
        )


def _score_chunk(
    texts: DataFrame, n_passes: int, model: LanguageModel, scratch: Scratch
) -> DataFrame:
    with Scratch(texts.sparkSession, "blocks") as block_scratch:
        # Block ids are consecutive within a partition, so this assigns them to passes round-robin.
        pass_id = (F.col("block") + F.spark_partition_id()) % n_passes
        blocks = block_scratch.store(
            _blocks(texts, model.vocabulary).withColumn("turn", pass_id), "blocks"
        )
        pass_dfs = (blocks.filter(F.col("turn") == i) for i in range(n_passes))
        return reduce(
            DataFrame.union,
            [scratch.store(_score_blocks(df, model), "scores") for df in pass_dfs],
        )


def _score_blocks(blocks: DataFrame, model: LanguageModel) -> DataFrame:
    shape_ppl, word_ppl = (
        F.exp(-F.col(view) / (F.col("documents.n_words") + 1)) for view in VIEWS
    )
    return (
        blocks.select("block", "documents")
        .join(model.log_probabilities(blocks), "block")
        .select(F.inline(F.arrays_zip("documents", *VIEWS)))
        .select(
            "documents.*",
            shape_ppl.alias("perplexity"),
            word_ppl.alias("word_perplexity"),
        )
        .withColumn("order_ratio", F.col("perplexity") / F.col("unordered"))
    )


def _compute_score_bounds(scored: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute the bounds of each score per language (`band_lang`) from histograms with 1% bins.

    Each duplicate cluster has a total weight of one, so a large cluster cannot skew the bounds.
    """

    def resolve_bound(
        overrides: Mapping[str, float], signal: str, fitted: Column
    ) -> Column:
        override_cases = [
            F.when(F.col("lang") == lang, value) for lang, value in overrides.items()
        ]
        return F.coalesce(
            *override_cases, F.max(F.when(F.col("signal") == signal, fitted))
        )

    min_overrides, max_overrides = (
        {lang: band[i] for lang, band in rules.bands.items()} for i in (0, 1)
    )
    signals = ["perplexity", "word_perplexity", "order_ratio"]
    histogram = (
        scored.unpivot(["lang", "weight"], signals, "signal", "value")
        .groupBy("lang", "signal", F.round(F.log("value"), 2).alias("step"))
        .agg(F.ceil(F.sum("weight")).alias("count"))
    )
    median = F.percentile("step", 0.5, F.col("count")).over(
        Window.partitionBy("lang", "signal")
    )
    mad = F.percentile(F.abs(F.col("step") - F.col("median")), 0.5, F.col("count"))
    stats = (
        histogram.withColumn("median", median)
        .groupBy("lang", "signal", "median")
        .agg((_DEVIATIONS_PER_SPREAD * mad).alias("spread"))
    )
    upper_factor = F.greatest(
        F.exp(rules.spreads_above * F.col("spread")), F.lit(rules.min_above)
    )
    upper = F.exp("median") * upper_factor
    order_upper = F.exp("median") * rules.order_above
    return (
        stats.groupBy("lang")
        .agg(
            resolve_bound(
                min_overrides, "perplexity", F.exp("median") / rules.below
            ).alias("lowest"),
            resolve_bound(max_overrides, "perplexity", upper).alias("highest"),
            resolve_bound(rules.word_limits, "word_perplexity", upper).alias(
                "word_highest"
            ),
            resolve_bound(rules.order_limits, "order_ratio", order_upper).alias(
                "order_highest"
            ),
        )
        .withColumnRenamed("lang", "band_lang")
    )


def _weighted_texts(
    docs: DataFrame, scratch: Scratch
) -> tuple[DataFrame, tuple[int, int]]:
    """Return the texts with their cluster weights, and the corpus size as (texts, bytes)."""
    texts = docs.select(
        row_key("lang").alias("key"),
        F.col("doc_id").cast("long"),
        F.col("lang").cast("string"),
        utf8_bytes("text").alias("text"),
    )
    fingerprints = fingerprint_texts(texts, scratch)
    n_texts, n_bytes = fingerprints.agg(F.count("*"), F.sum("n_bytes")).first()
    return with_cluster_weights(texts, scratch, fingerprints), (n_texts, n_bytes or 0)


def _blocks(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode the corpus as token blocks, with each document's key and rule counts in `documents`."""

    def build_block(documents: list[pa.RecordBatch], tokens: list[tuple]) -> dict:
        rows = pa.concat_batches(documents).to_struct_array()
        columns = pack_block(*map(np.concatenate, zip(*tokens)))
        return {name: [columns[name]] for name in columns} | {
            "documents": build_list_array(rows, [0, len(rows)])
        }

    def encode(batches: Batches) -> Iterator[dict]:
        documents, tokens, block_size = [], [], 0
        for batch in slice_batches(batches, "text"):
            words = Words.split(*unpack_binary_array(batch["text"]))
            hashes = words.hashes()
            doc_columns = {
                name: batch[name] for name in ("key", "doc_id", "lang", "weight")
            }
            ids = vocabulary.ids(words, hashes)
            log_probs = vocabulary.unordered_log_probs(ids, words.offsets)
            doc_columns["unordered"] = np.exp(-log_probs / (np.diff(words.offsets) + 1))
            documents.append(
                pa.record_batch(
                    doc_columns | compute_rule_counts(batch["text"], words, hashes)
                )
            )
            tokens.append((ids, hashes))
            block_size += len(hashes) + _DOCUMENT_WEIGHT * len(batch)
            if block_size >= WORDS_PER_BLOCK:
                yield build_block(documents, tokens)
                documents, tokens, block_size = [], [], 0
        if documents:
            yield build_block(documents, tokens)

    return map_batches(texts, encode, _BLOCKS).select(
        "*",
        F.monotonically_increasing_id().alias("block"),
        F.col("documents.n_words").alias("lengths"),
    )
