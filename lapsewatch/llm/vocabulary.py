"""Vocabulary for the language model's coarse representation of text.

Frequent words get their own id, and all others map to a word shape. This exposes runs of numbers,
capitals or symbols even when the individual words vary. The model's other representation keeps
every word distinct and needs no vocabulary.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import (
    HashIndex,
    Words,
    run_start_mask,
    factorize_hashes,
    lengths_to_offsets,
    offsets_to_row_indices,
    pack_binary_array,
    take_unchecked,
    concat_ranges,
    unpack_binary_array,
)
from lapsewatch.llm.tasks import (
    Batches,
    concat_in_chunks,
    groups,
    map_batches,
    slice_batches,
)

_LOWER = 1
_UPPER = 2
_DIGIT = 4
_PUNCTUATION = 8
_SYMBOL = 16

# Ids 1 to 15 are the shapes without symbols. Word ids start at `_FIRST_WORD`.
_ONLY_SYMBOLS, _WITH_SYMBOLS, START, END, _FIRST_WORD = range(16, 21)

_WORD_COUNTS = "word long, shape int, n double, seen long"
_WORDS_PER_SUM = 1 << 21
_TEXT_BYTES_PER_PART = 1 << 23
# For the shuffle, the partial counts of many words are packed into one row, one array per column.
_CELL_TYPES = {"word": np.uint64, "shape": np.uint8, "n": np.float64, "seen": np.uint32}
_CELLS = ", ".join(["part int", *(f"{name} binary" for name in _CELL_TYPES)])


def _classify_byte(byte: int) -> int:
    char = bytes([byte])
    if byte > 0x7F or char.islower():
        return _LOWER
    if char.isalnum():
        return _UPPER if char.isupper() else _DIGIT
    if char.isspace():
        return 0
    return _PUNCTUATION if char in b".,;:!?'\"()-" else _SYMBOL


_TRAITS = bytes(map(_classify_byte, range(256)))
_STEPS = (1, 2, 4, 8)
_REACH = sum(_STEPS) + 1


def _compute_word_shapes(words: Words) -> np.ndarray:
    """Compute each word's shape from the bitwise OR of its character class flags.

    Each byte accumulates the flags of `_REACH` bytes of its word, so most words need one lookup.
    """
    flags = np.frombuffer(bytearray(words.data).translate(_TRAITS), np.uint8)
    # Whether the byte one step ahead belongs to the same word.
    same_word = np.append(flags != 0, False)
    same_word[
        take_unchecked(words.starts, words.offsets[words.offsets < len(words.starts)])
    ] = False
    same_word = same_word[1:].view(np.uint8)
    for step in _STEPS:
        flags[:-step] |= flags[step:] * same_word[:-step]
        same_word[:-step] = same_word[:-step] & same_word[step:]
    shapes = take_unchecked(flags, words.starts)
    lengths = words.ends - words.starts
    long_words = np.flatnonzero(lengths > _REACH)
    n_windows = (lengths[long_words] - 1) // _REACH + 1
    window_starts = np.repeat(
        words.starts[long_words], n_windows
    ) + _REACH * concat_ranges(0, n_windows)
    shapes[long_words] = np.bitwise_or.reduceat(
        flags[window_starts], lengths_to_offsets(n_windows)[:-1]
    )
    return np.minimum(shapes, _WITH_SYMBOLS)


@dataclass(frozen=True)
class Vocabulary:
    """Hashes of the frequent words by descending frequency, and occurrence counts indexed by id."""

    word_hashes: list[int]
    counts: list[float]

    @property
    def n_ids(self) -> int:
        """The number of ids, which range from 1 to this value inclusive."""
        return _FIRST_WORD - 1 + len(self.word_hashes)

    @property
    def fixed_ids(self) -> range:
        """The ids reserved for word shapes, `START` and `END`."""
        return range(1, _FIRST_WORD)

    def ids(self, words: Words, hashes: np.ndarray) -> np.ndarray:
        return self.ids_of(hashes, _compute_word_shapes(words))

    def ids_of(self, hashes: np.ndarray, shapes: np.ndarray) -> np.ndarray:
        index, ids = self._known
        word_ids = take_unchecked(ids, index.find(hashes.view(np.uint64)) + 1)
        return np.maximum(word_ids, shapes.astype(np.uint16))

    @cached_property
    def _known(self) -> tuple[HashIndex, np.ndarray]:
        """A hash index of the words, and their ids in index order.

        The ids are prefixed with 0 for out-of-vocabulary words, so any shape id takes precedence.
        """
        hashes = np.array(self.word_hashes, np.int64).view(np.uint64)
        ranks = np.argsort(hashes)
        return HashIndex(hashes[ranks]), np.append(0, _FIRST_WORD + ranks).astype(
            np.uint16
        )

    def unordered_log_probs(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the unigram log probability of each text, with add-one smoothing."""
        counts = np.add(self.counts, 1)
        return np.bincount(
            offsets_to_row_indices(offsets),
            np.log(counts / counts.sum())[ids],
            len(offsets) - 1,
        )


def count_words(texts: DataFrame, n_bytes: int) -> DataFrame:
    """Return each `word` hash with its `shape`, raw count `seen` and weighted count `n`.

    `texts` has a binary `text` column and a `weight` applied to each of its words. `n_bytes` is the
    total text size, which determines the number of partitions used for aggregation.
    """

    def extract_words(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = Words.split(*unpack_binary_array(batch["text"]))
        weights = np.repeat(batch["weight"].to_numpy(), np.diff(words.offsets))
        return words.hashes(), _compute_word_shapes(words), weights

    def compute_partial_counts(batches: Batches) -> Iterator[dict]:
        word_arrays = map(extract_words, slice_batches(batches, "text"))
        for hashes, shapes, weights in concat_in_chunks(word_arrays, _WORDS_PER_SUM):
            first_indices, codes = factorize_hashes(hashes)
            raw_counts = np.bincount(codes).astype(np.uint32)
            columns = (
                hashes[first_indices],
                shapes[first_indices],
                np.bincount(codes, weights),
                raw_counts,
            )
            partition_ids = (columns[0] % n_partitions).astype(
                np.min_scalar_type(n_partitions)
            )
            order = np.argsort(partition_ids, kind="stable")
            starts = np.flatnonzero(run_start_mask(partition_ids[order]))
            packed = [
                pack_binary_array(column[order], np.append(starts, len(order)))
                for column in columns
            ]
            yield {
                "part": partition_ids[order[starts]].astype(np.int32),
                **dict(zip(_CELL_TYPES, packed)),
            }

    def merge_counts(batches: Batches) -> Iterator[dict]:
        for batch in groups(batches, "part"):
            hashes, shapes, weighted_counts, raw_counts = (
                unpack_binary_array(batch[name], dtype)[0]
                for name, dtype in _CELL_TYPES.items()
            )
            first_indices, codes = factorize_hashes(hashes)
            yield {
                "word": hashes[first_indices].view(np.int64),
                "shape": shapes[first_indices].astype(np.int32),
                "n": np.bincount(codes, weighted_counts),
                "seen": np.bincount(codes, raw_counts).astype(np.int64),
            }

    n_partitions = n_bytes // _TEXT_BYTES_PER_PART + 1
    partial_counts = map_batches(
        texts.select("text", "weight"), compute_partial_counts, _CELLS
    )
    return map_batches(
        partial_counts.repartition("part").sortWithinPartitions("part"),
        merge_counts,
        _WORD_COUNTS,
    )


def build_vocabulary(counts: DataFrame, min_frequency: float) -> Vocabulary:
    """Build a vocabulary of the symbol-free words with a frequency of at least `min_frequency`.

    Frequency is relative to all symbol-free words, so at most 1 / `min_frequency` words qualify.
    `counts` is the materialized result of `count_words`.
    """
    shape_counts = np.zeros(_FIRST_WORD)
    for shape, n in counts.groupBy("shape").sum("n").collect():
        shape_counts[shape] = n
    min_count = min_frequency * float(shape_counts[:_ONLY_SYMBOLS].sum())
    frequent = counts.filter(
        (F.col("shape") < _ONLY_SYMBOLS) & (F.col("n") >= min_count)
    ).collect()
    frequent.sort(key=lambda row: (-row.n, row.word))
    for row in frequent:
        shape_counts[row.shape] -= row.n
    id_counts = [*shape_counts.tolist(), *(row.n for row in frequent)]
    return Vocabulary([row.word for row in frequent], id_counts)
