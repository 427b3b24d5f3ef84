"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), trained on Spark.

Every n-gram in the corpus is counted in both views described in `ngrams`. A multi-word n-gram with
a count of one backs off entirely to the lower orders; otherwise a scrambled document would score
well on n-grams that only it contains.

The model grows with the corpus, so it is never broadcast. It is stored as a table of shards, each a
sorted array of n-gram hashes with their statistics. A block of documents sends each shard one
lookup request for its distinct n-grams, so a frequent n-gram costs no more than a rare one. Most
n-grams have no entry, so requests contain only hash prefixes, and responses contain the full
entries that match those prefixes.

A block is a row with `block` (a unique ID), the columns from `pack_block`, and `lengths` (the word
count of each document).
"""

import json
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, pairwise
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import (
    HashIndex,
    run_start_mask,
    factorize_hashes,
    lengths_to_offsets,
    pack_binary_array,
    take_unchecked,
    find_sorted_matches,
    unpack_binary_array,
)
from lapsewatch.llm.ngrams import (
    EMPTY_KEYS,
    VIEWS,
    WORDS,
    find_frequent_symbols,
    count_ngrams,
    extend_keys,
    compress_array,
    compress_integers,
    pad_documents,
    range_partition_ids,
    iter_rows,
    runs,
    sort_hashes,
    decompress_array,
    decompress_integers,
)
from lapsewatch.llm.scratch import Scratch, write_table
from lapsewatch.llm.tasks import Batches, groups, map_batches
from lapsewatch.llm.vocabulary import END, Vocabulary, build_vocabulary, count_words
from lapsewatch.runtime import shuffle_partitions
from lapsewatch.sources.filesystem import FileSystem

NGRAMS_PER_SHARD = 1 << 20

# Cap the shard count of a small model so that each lookup request is large enough to justify the
# per-row overhead. Shards are replicated to increase parallelism.
_SHARDS_OF_SMALL_MODEL = 256

# Discounts for counts of 1, 2 and 3+, used when the counts of counts are too sparse to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Per n-gram: its discounted count and, as a context, its total successor count and discounted mass.
_STATISTICS = ("own", "total", "freed")

BLOCK_COLUMNS = (*VIEWS, "numbers")
# Process a block in chunks of about this many words so that its arrays fit in the CPU cache.
_WORDS_PER_STRETCH = 1 << 15
_ANSWERS_PER_BATCH = 16
# Special symbols, including padding, are their own indices. A block's words are indexed after them.
_MARKS = np.arange(END + 1, dtype=np.uint64)

_QUESTIONS = "block long, shard int, wanted binary"
_ANSWERS = "block long, shard int, hashes binary, statistics binary"
_SHARDS = "shard int, hashes binary, statistics binary"
_SCORES = ", ".join(["block long", *(f"{view} array<double>" for view in VIEWS)])


@dataclass(frozen=True)
class LanguageModel:
    """A saved model: its settings and the `folder` whose `shards` table holds the arrays.

    `n_symbols` is the number of possible symbols in each view. All out-of-vocabulary words count as
    one symbol.
    """

    folder: str
    order: int
    n_shards: int
    vocabulary: Vocabulary
    n_symbols: list[int]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        settings = json.loads(FileSystem(spark, folder).read(f"{folder}/model.json"))
        if "n_symbols" not in settings:
            raise ValueError(
                f"the model in {folder} has no counts of all words; train it again"
            )
        vocabulary = Vocabulary(settings["word_hashes"], settings["id_counts"])
        return cls(
            folder,
            settings["order"],
            settings["n_shards"],
            vocabulary,
            settings["n_symbols"],
        )

    def log_probabilities(self, blocks_df: DataFrame) -> DataFrame:
        """Return one row per block, with an array of document log probabilities for each view.

        Each log probability covers all of the document's words and its end token.
        """
        texts_df = blocks_df.select("block", *BLOCK_COLUMNS, "lengths")
        shards_df = texts_df.sparkSession.read.schema(_SHARDS).parquet(
            f"{self.folder}/shards"
        )
        n_replicas = ceil(shuffle_partitions(texts_df.sparkSession) / self.n_shards)
        requests_df = map_batches(texts_df, self._ask, _QUESTIONS, keep_memory=True)
        requests_df = requests_df.withColumn(
            "copy", F.pmod(F.xxhash64("block"), F.lit(n_replicas))
        )
        by_shard_df = (
            shards_df.withColumn(
                "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
            )
            .unionByName(requests_df, allowMissingColumns=True)
            .repartition("shard", "copy")
            .sortWithinPartitions("shard", F.isnotnull("block"))
        )
        responses_df = map_batches(
            by_shard_df, self._answer, _ANSWERS, keep_memory=True
        )
        by_block_df = (
            texts_df.unionByName(responses_df, allowMissingColumns=True)
            .repartition("block")
            .sortWithinPartitions("block", "shard")
        )
        return map_batches(by_block_df, self._score, _SCORES, keep_memory=True)

    @property
    def _unasked_bits(self) -> int:
        """Number of low bits dropped from a hash prefix, for a false positive rate of at most 1/32."""
        return min(32, 64 - (32 * self.n_shards * NGRAMS_PER_SHARD).bit_length())

    @property
    def _question_type(self) -> type:
        return np.uint32 if self._unasked_bits == 32 else np.uint64

    def _leading(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> self._unasked_bits).astype(self._question_type)

    def _stretches(self, block: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each chunk's document lengths and its padded indices into the `_unigrams` arrays."""
        symbol_indices = decompress_integers(block["numbers"], np.int32) + len(_MARKS)
        offsets = lengths_to_offsets(np.array(block["lengths"], np.int64))
        for start, end in pairwise(runs(offsets[:-1] // _WORDS_PER_STRETCH)[1]):
            lengths = np.diff(offsets[start : end + 1])
            chunk_indices = symbol_indices[offsets[start] : offsets[end]]
            yield lengths, pad_documents(chunk_indices, lengths, self.order, np.int64)

    def _longer_keys(
        self, symbols: np.ndarray, keys: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield a chunk's n-gram keys for each order from 2 up, given its unigram keys."""
        for n in range(1, self.order):
            keys = extend_keys(keys[:-1], symbols[n:])
            yield keys

    def _ask(self, batches: Batches) -> Iterator[dict]:
        for block in iter_rows(batches):
            prefixes, chunks = [self._leading(EMPTY_KEYS)], list(self._stretches(block))
            for symbols, keys in _unigrams(block):
                prefixes.append(self._leading(keys))
                for _, symbol_indices in chunks:
                    higher_order_keys = self._longer_keys(
                        take_unchecked(symbols, symbol_indices),
                        take_unchecked(keys, symbol_indices),
                    )
                    prefixes.extend(map(self._leading, higher_order_keys))
            prefixes = np.concatenate(prefixes)
            prefixes.sort()
            prefixes = prefixes.compress(run_start_mask(prefixes))
            keys = prefixes.astype(np.uint64) << self._unasked_bits
            shard_ids, offsets = runs(range_partition_ids(keys, self.n_shards))
            yield {
                "block": [block["block"]] * len(shard_ids),
                "shard": shard_ids,
                "wanted": [
                    _delta_encode(prefixes[start:end])
                    for start, end in pairwise(offsets)
                ],
            }

    def _answer(self, batches: Batches) -> Iterator[dict]:
        """Yield the shard entries that match each lookup request.

        Each shard's row must precede its requests. Requests to an empty shard get no response.
        """
        shard_id = None
        for rows in batched(
            (row for batch in batches for row in batch.to_pylist()), _ANSWERS_PER_BATCH
        ):
            responses = defaultdict(list)
            for row in rows:
                if row["block"] is None:
                    shard_id = row["shard"]
                    hashes = np.frombuffer(row["hashes"], np.uint64)
                    statistics = _unpack_statistics(row)
                    shard_prefixes = self._leading(hashes)
                elif row["shard"] == shard_id:
                    requested_prefixes = _delta_decode(
                        row["wanted"], self._question_type
                    )
                    match_indices = find_sorted_matches(
                        shard_prefixes, requested_prefixes
                    )
                    responses["block"].append(row["block"])
                    responses["shard"].append(shard_id)
                    responses["hashes"].append(
                        _delta_encode(take_unchecked(hashes, match_indices))
                    )
                    responses["statistics"].append(
                        compress_array(take_unchecked(statistics, match_indices))
                    )
            if responses:
                yield responses

    def _score(self, batches: Batches) -> Iterator[dict]:
        return (
            self._score_block(*group.to_pylist()) for group in groups(batches, "block")
        )

    def _score_block(self, block: dict, *responses: dict) -> dict:
        hashes = [_delta_decode(row["hashes"], np.uint64) for row in responses]
        index = HashIndex(np.concatenate([np.empty(0, np.uint64), *hashes]))
        unseen_stats = np.zeros((len(_STATISTICS), 1), np.float32)
        discounted_counts, context_totals, backoff_mass = np.hstack(
            [unseen_stats, *map(_unpack_statistics, responses)]
        )
        # A context with no successors backs off entirely to the lower order.
        is_unseen_context = context_totals == 0
        entries = np.column_stack(
            [
                discounted_counts,
                context_totals + is_unseen_context,
                backoff_mass + is_unseen_context,
                is_unseen_context,
            ]
        )

        def lookup_stats(keys: np.ndarray) -> np.ndarray:
            return take_unchecked(entries, index.find(keys) + 1, axis=0)

        scores = defaultdict(list)
        chunks = list(self._stretches(block))
        for view, (symbols, keys) in enumerate(_unigrams(block)):
            unigram_stats = lookup_stats(keys)
            uniform_prob = np.array([1 / self.n_symbols[view]])
            unigram_probs = _interpolate_probabilities(
                unigram_stats, lookup_stats(EMPTY_KEYS[[view]]), uniform_prob
            )
            for lengths, symbol_indices in chunks:
                probs = take_unchecked(unigram_probs, symbol_indices)
                ngram_stats = take_unchecked(unigram_stats, symbol_indices, axis=0)
                chunk_symbols = take_unchecked(symbols, symbol_indices)
                ngram_keys = take_unchecked(keys, symbol_indices)
                for n in range(1, self.order):
                    context_stats = ngram_stats[:-1]
                    active_indices = slice(None)
                    if view == WORDS and n == self.order - 1:
                        # Most word contexts are unseen. No highest-order n-gram extends them.
                        active_indices = np.flatnonzero(context_stats[:, -1] == 0)
                        context_stats = take_unchecked(
                            context_stats, active_indices, axis=0
                        )
                    ngram_keys = extend_keys(
                        ngram_keys[:-1][active_indices],
                        chunk_symbols[n:][active_indices],
                    )
                    ngram_stats = lookup_stats(ngram_keys)
                    probs[n:][active_indices] = _interpolate_probabilities(
                        ngram_stats, context_stats, probs[n:][active_indices]
                    )
                # Leading padding has probability 1, so it does not affect a document's score.
                document_starts = lengths_to_offsets(lengths + self.order)[:-1]
                probs[document_starts[:, None] + np.arange(self.order - 1)] = 1
                scores[VIEWS[view]].append(
                    np.add.reduceat(np.log(probs), document_starts)
                )
        return {"block": [block["block"]]} | {
            view_name: [np.concatenate(scores[view_name])] for view_name in VIEWS
        }


def _interpolate_probabilities(
    ngrams: np.ndarray, contexts: np.ndarray, lower_order_probs: np.ndarray
) -> np.ndarray:
    """Compute n-gram probabilities from rows of `_STATISTICS` and the lower-order probabilities."""
    return (ngrams[:, 0] + contexts[:, 2] * lower_order_probs) / contexts[:, 1]


def _unigrams(block: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each view's symbols and unigram keys: `_MARKS` first, then the block's distinct words."""
    symbols_by_view = [
        decompress_array(block["shapes"], np.uint16),
        np.frombuffer(block["words"], np.uint64),
    ]
    for empty_key, view_symbols in zip(EMPTY_KEYS, symbols_by_view):
        symbols = np.append(_MARKS, view_symbols)
        yield symbols, extend_keys(empty_key, symbols)


def pack_block(ids: np.ndarray, hashes: np.ndarray) -> dict[str, bytes]:
    """Dictionary-encode a block as its distinct words in both views and an index for each word."""
    first_indices, word_indices = factorize_hashes(hashes)
    return {
        "shapes": compress_array(ids.take(first_indices)),
        "words": hashes.take(first_indices).tobytes(),
        "numbers": compress_integers(word_indices.astype(np.int32)),
    }


def train_language_model(
    texts_df: DataFrame,
    order: int,
    min_word_share: float,
    folder: str,
    size: tuple[int, int],
) -> LanguageModel:
    """Train a model on the binary `text` column, weighted by `weight`, and save it to a new `folder`.

    `size` is the number of texts and their total size in bytes.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = texts_df.sparkSession
    n_texts, n_bytes = size
    with Scratch(spark, "language-model") as scratch:
        with Scratch(spark, "vocabulary") as vocabulary_scratch:
            word_counts_df = vocabulary_scratch.store(
                count_words(texts_df, n_bytes), "words"
            )
            vocabulary = build_vocabulary(word_counts_df, min_word_share)
            n_words = word_counts_df.agg(F.sum("seen")).first()[0] or 0
            frequent_symbols = find_frequent_symbols(word_counts_df, vocabulary)
        counts_df = count_ngrams(
            texts_df, n_words + n_texts, frequent_symbols, vocabulary, order, scratch
        )
        grouped_counts = counts_df.select("view", "n", F.posexplode("tally")).groupBy(
            "view", "n", "pos"
        )
        counts_of_counts = defaultdict(lambda: [0] * 5)
        for view, n, bucket, n_ngrams in grouped_counts.sum("col").collect():
            counts_of_counts[view, n][bucket] = n_ngrams
        discounts = {
            view_and_order: estimate_discounts(histogram[:4])
            for view_and_order, histogram in counts_of_counts.items()
        }
        min_shards = min(shuffle_partitions(spark), _SHARDS_OF_SMALL_MODEL)
        # One entry per unigram. A longer n-gram with a count of 2+ adds two: itself and its context.
        n_entries = sum(
            sum(histogram) if n == 1 else 2 * sum(histogram[1:])
            for (_, n), histogram in counts_of_counts.items()
        )
        n_shards = max(min_shards, ceil(n_entries / NGRAMS_PER_SHARD))
        write_table(
            _build_model_shards(counts_df, discounts, n_shards), f"{folder}/shards"
        )
    n_symbols = [
        vocabulary.n_ids - 1,
        sum(counts_of_counts[VIEWS.index("words"), 1]) + 1,
    ]
    settings = {
        "order": order,
        "n_shards": n_shards,
        "word_hashes": vocabulary.word_hashes,
        "id_counts": vocabulary.counts,
        "n_symbols": n_symbols,
    }
    FileSystem(spark, folder).create(f"{folder}/model.json", json.dumps(settings))
    return LanguageModel(folder, order, n_shards, vocabulary, n_symbols)


def estimate_discounts(counts_of_counts: list[int]) -> tuple[float, ...]:
    """Estimate the three discounts from the number of n-grams with counts of 1, 2, 3 and 4."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = tuple(
        k - (k + 1) * ratio * counts_of_counts[k] / counts_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _build_model_shards(counts: DataFrame, discounts: dict, n_shards: int) -> DataFrame:
    def apply_discounts(batches: Batches) -> Iterator[dict]:
        for row in iter_rows(batches):
            singleton_discount, *other_discounts = discounts[row["view"], row["n"]]
            discount_by_count = np.array(
                [singleton_discount if row["n"] == 1 else 1.0, *other_discounts]
            )
            keys = np.frombuffer(row["keys"], np.uint64)
            ngram_counts = decompress_array(row["counts"], np.int64)
            successor_counts = decompress_array(row["followers"], np.float64).reshape(
                4, -1
            )
            statistics = np.zeros((len(_STATISTICS), len(keys)))
            statistics[0, : len(ngram_counts)] = (
                ngram_counts - discount_by_count[np.minimum(ngram_counts, 3) - 1]
            )
            statistics[1, len(ngram_counts) :] = successor_counts[0]
            statistics[2, len(ngram_counts) :] = (
                discount_by_count[:, None] * successor_counts[1:]
            ).sum(0)
            sort_indices, keys = sort_hashes(keys)
            shard_ids, offsets = runs(range_partition_ids(keys, n_shards))
            yield {
                "shard": shard_ids,
                "hashes": pack_binary_array(keys, offsets),
                "statistics": [
                    compress_array(statistics[:, sort_indices[start:end]])
                    for start, end in pairwise(offsets)
                ],
            }

    def merge_shard_entries(batches: Batches) -> Iterator[dict]:
        for shard in groups(batches, "shard"):
            hashes, inverse_indices = np.unique(
                unpack_binary_array(shard["hashes"], np.uint64)[0], return_inverse=True
            )
            partial_stats = np.hstack(
                [_unpack_statistics(row, np.float64) for row in shard.to_pylist()]
            )
            merged_stats = [
                np.bincount(inverse_indices, values) for values in partial_stats
            ]
            yield {
                "shard": shard["shard"][:1],
                "hashes": [hashes.tobytes()],
                "statistics": [compress_array(np.array(merged_stats, np.float32))],
            }

    entries_df = map_batches(counts, apply_discounts, _SHARDS).repartition("shard")
    return map_batches(
        entries_df.sortWithinPartitions("shard"), merge_shard_entries, _SHARDS
    )


def _delta_encode(sorted_values: np.ndarray) -> bytes:
    deltas = np.ediff1d(sorted_values, to_begin=sorted_values[:1])
    return compress_integers(deltas, are_hashes=deltas.dtype == np.uint64)


def _delta_decode(data: bytes, dtype: type) -> np.ndarray:
    return np.cumsum(decompress_integers(data, dtype), dtype=dtype)


def _unpack_statistics(row: dict, dtype: type = np.float32) -> np.ndarray:
    return decompress_array(row["statistics"], dtype).reshape(len(_STATISTICS), -1)
