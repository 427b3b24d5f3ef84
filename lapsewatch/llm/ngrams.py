"""Count all n-grams in a corpus using partitions of bounded size.

Each text is counted in two views: as `Vocabulary` ids, with rare words replaced by their shapes,
and as the hashes of all its words. An n-gram's key is a 64-bit hash of its view and its symbols.
N-gram arrays hold one n-gram per column. Weighted counts are rounded up.

N-grams take more space than their source text, so a large corpus is shuffled in multiple passes.
Each pass rereads the texts and persists only the statistics that the model needs. The first pass
has the most free space, so it also counts the entire shapes view.
"""

import threading
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise
from math import ceil

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    HashSet,
    Words,
    run_start_mask,
    mix64,
    factorize_hashes,
    lengths_to_offsets,
    take_unchecked,
    unpack_binary_array,
)
from lapsewatch.llm.scratch import Scratch
from lapsewatch.llm.tasks import (
    Batches,
    ArrayBuffer,
    groups,
    map_batches,
    slice_batches,
)
from lapsewatch.llm.vocabulary import END, START, Vocabulary

VIEWS = ("shapes", "words")
SHAPES, WORDS = range(len(VIEWS))
_SYMBOL_TYPES = (np.uint16, np.uint64)
NGRAMS_PER_PART = 1 << 19
NGRAMS_PER_PASS = 1 << 23
_MAX_PASSES = 4
_LOW_HALF = np.uint64((1 << 32) - 1)

# Key of the empty n-gram for each view.
EMPTY_KEYS = mix64(np.arange(1, len(VIEWS) + 1, dtype=np.uint64))

_SUMMARY = "view: int, n: int, tally: array<long>, keys: binary, counts: binary, followers: binary"
# A row is either a cell (a block of n-grams to shuffle to one partition) or a summary of counts.
_ROWS = f"n int, part int, ngrams binary, counts binary, summary struct<{_SUMMARY}>"
_NO_CELL = dict.fromkeys(("n", "part", "ngrams", "counts"), [None])


def count_ngrams(
    texts: DataFrame,
    size: int,
    frequent_symbols: HashSet,
    vocabulary: Vocabulary,
    order: int,
    scratch: Scratch,
) -> DataFrame:
    """Return one summary row per n-gram partition, `view` and length `n`, stored in `scratch`.

    `texts` has a binary `text` column and a `weight` column. `size` is the total number of words
    and end markers, and `frequent_symbols` is the result of `find_frequent_symbols`.

    `tally` holds the number of n-grams with a count of 1, 2, 3, 4 and 5+. `keys` holds the n-gram
    keys for `counts`, followed by the context keys for `followers`. For each context, `followers`
    holds the total count of its successors and how many of them have a count of 1, 2 and 3+. A
    context's statistics can be split across several partitions.

    Singleton n-grams with n > 1 contribute only to their context's statistics. A context followed
    only by singletons needs no entry, since it backs off with all its weight like an unseen one.
    """
    texts = texts.select("text", "weight")
    n_passes = passes_for(size, _MAX_PASSES)
    n_parts = [
        ceil(size / view_passes / NGRAMS_PER_PART) or 1 for view_passes in (1, n_passes)
    ]
    counter = _NgramCounter(order, n_parts, vocabulary, frequent_symbols)

    def count_order(rows: DataFrame, n: int) -> DataFrame:
        cells = (
            rows.filter(F.col("n") == n)
            .select("part", "ngrams", "counts")
            .repartition("part")
        )
        sorted_cells = cells.sortWithinPartitions("part")
        return map_batches(
            sorted_cells, partial(counter.add, n), _ROWS, keep_memory=True
        )

    def run_pass(pass_id: int) -> DataFrame:
        """Return one pass's summaries, plus frequent-unigram cells to aggregate across passes."""
        with Scratch(texts.sparkSession, "ngrams") as pass_scratch:
            emit_ngrams = partial(counter.deal, pass_id, n_passes)
            cells = map_batches(texts, emit_ngrams, _ROWS, keep_memory=True)
            rows, results = count_order(cells, order), []
            for n in range(order - 1, 1, -1):
                higher_order = pass_scratch.store(rows, "counts")
                results.append(
                    higher_order.filter(F.isnotnull("summary") | (F.col("n") == 1))
                )
                rows = count_order(higher_order, n)
            return scratch.store(reduce(DataFrame.union, results, rows), "summaries")

    rows = reduce(DataFrame.union, map(run_pass, range(n_passes)))
    if order > 1:
        rows = rows.union(scratch.store(count_order(rows, 1), "unigrams"))
    return rows.filter(F.isnotnull("summary")).select("summary.*")


def passes_for(size: int, max_passes: int) -> int:
    """Return the number of passes needed to process `size` words, capped at `max_passes`."""
    return min(ceil(size / NGRAMS_PER_PASS) or 1, max_passes)


@dataclass(frozen=True)
class _NgramCounter:
    """Counts n-grams partitioned by their pivot, the last symbol of their context.

    An n-gram's lower-order suffixes share its pivot, so they are counted without another shuffle.
    A frequent (`common`) pivot could skew a partition, so its n-grams are partitioned by their full
    context. If every context symbol is frequent, they are spread over all `n_parts` of their view.
    """

    order: int
    n_parts: list[int]
    vocabulary: Vocabulary
    common: HashSet

    def deal(self, pass_id: int, n_passes: int, batches: Batches) -> Iterator[dict]:
        """Yield cells of the highest-order n-grams whose pivots are assigned to this pass."""
        buffers = {
            view: ArrayBuffer() for view in ((WORDS,) if pass_id else (SHAPES, WORDS))
        }
        for batch in slice_batches(batches, "text"):
            words = Words.split(*unpack_binary_array(batch["text"]))
            hashes = words.hashes()
            lengths = np.diff(words.offsets)
            weights = np.repeat(batch["weight"].to_numpy(), lengths + self.order)
            for view, buffer in buffers.items():
                symbols = (
                    hashes if view == WORDS else self.vocabulary.ids(words, hashes)
                )
                symbols = pad_documents(
                    symbols, lengths, self.order, _SYMBOL_TYPES[view]
                )
                in_pass = symbols[self.order - 1 :] != START
                if view == WORDS:
                    pivots = symbols[max(self.order - 2, 0) :][: len(in_pass)]
                    in_pass &= range_partition_ids(pivots, n_passes) == pass_id
                starts = np.flatnonzero(in_pass)
                ngrams = np.stack(
                    [take_unchecked(symbols[n:], starts) for n in range(self.order)]
                )
                if (
                    buffer.add(ngrams, take_unchecked(weights, starts))
                    >= NGRAMS_PER_PART
                ):
                    yield self._cells(*buffer.joined(), view)
        yield from (
            self._cells(*buf.joined(), view)
            for view, buf in buffers.items()
            if buf.size
        )

    def add(self, n: int, batches: Batches) -> Iterator[dict]:
        """Yield each partition's summaries, and cells of lower-order n-grams to reshuffle."""
        for cells in groups(batches, "part"):
            rows = cells.to_pylist()
            view = rows[0]["part"] % len(VIEWS)
            chunks = [
                decompress_array(row["ngrams"], _SYMBOL_TYPES[view]).reshape(n, -1)
                for row in rows
            ]
            ngrams = np.hstack(chunks, dtype=np.uint64)
            counts = np.concatenate(
                [decompress_array(row["counts"], np.float64) for row in rows]
            )
            ngrams, counts = _aggregate_counts(ngrams, counts)
            yield from self._finished(ngrams, np.ceil(counts).astype(np.int64), view)

    def _finished(
        self, ngrams: np.ndarray, counts: np.ndarray, view: int
    ) -> Iterator[dict]:
        """Yield the summary of fully counted n-grams, then the rows for their lower orders.

        Lower orders use continuation counts: the number of distinct symbols preceding an n-gram.
        """
        n = len(ngrams)
        yield _NO_CELL | {"summary": [self._summary(ngrams, counts, view)]}
        if n == 1:
            return
        needs_shuffle = self._is_common(ngrams[max(n - 2, 1)]) | (self.order == 2)
        if needs_shuffle.any():
            yield self._cells(ngrams[1:].compress(needs_shuffle, axis=1), None, view)
        if n > 2 and not needs_shuffle.all():
            local_ngrams = ngrams.compress(~needs_shuffle, axis=1)
            yield from self._finished(*_aggregate_counts(local_ngrams[1:], None), view)
            if n == self.order:
                # All of a pivot's predecessors are in this partition, giving its unigram count.
                bigrams, _ = _aggregate_counts(local_ngrams[-3:-1], None)
                yield from self._finished(*_aggregate_counts(bigrams[1:], None), view)

    def _summary(self, ngrams: np.ndarray, counts: np.ndarray, view: int) -> dict:
        n = len(ngrams)
        keep_mask = (counts > 1) | (n == 1)
        first_indices, context_ids = factorize_hashes(_ngram_digests(ngrams[:-1]))
        context_mask = np.zeros(len(first_indices), bool)
        context_mask[context_ids.compress(keep_mask | self._is_spread(ngrams))] = True
        indices = np.flatnonzero(take_unchecked(context_mask, context_ids))
        context_ids, next_counts = take_unchecked(
            np.cumsum(context_mask) - 1, take_unchecked(context_ids, indices)
        ), take_unchecked(counts, indices)
        summands = (next_counts, next_counts == 1, next_counts == 2, next_counts > 2)
        ngram_keys = _ngram_keys(ngrams.compress(keep_mask, axis=1), view)
        context_keys = _ngram_keys(
            ngrams[:-1].take(first_indices.compress(context_mask), axis=1), view
        )
        return {
            "view": view,
            "n": n,
            "tally": np.bincount(np.minimum(counts, 5), minlength=6)[1:],
            "keys": np.append(ngram_keys, context_keys).tobytes(),
            "counts": compress_array(counts[keep_mask]),
            "followers": compress_array(
                np.array([np.bincount(context_ids, x) for x in summands], np.float64)
            ),
        }

    def _cells(self, ngrams: np.ndarray, counts: np.ndarray | None, view: int) -> dict:
        ngrams, counts = _aggregate_counts(ngrams, counts)
        # Only the high 32 bits determine the partition, so pack the indices into the low 32 bits.
        shuffle_keys = self._routes(ngrams.astype(np.uint64, copy=False)) & ~_LOW_HALF
        shuffle_keys |= np.arange(len(shuffle_keys), dtype=np.uint64)
        shuffle_keys.sort()
        sort_order = (shuffle_keys & _LOW_HALF).view(np.int64)
        ngrams = take_unchecked(
            ngrams.astype(_SYMBOL_TYPES[view], copy=False), sort_order
        )
        counts = take_unchecked(counts, sort_order).astype(np.float64, copy=False)
        partition_ids, offsets = runs(
            range_partition_ids(shuffle_keys, self.n_parts[view])
        )
        return {
            "n": [len(ngrams)] * len(partition_ids),
            "part": partition_ids * len(VIEWS) + view,
            "ngrams": [
                compress_array(ngrams[:, a:b], view == WORDS)
                for a, b in pairwise(offsets)
            ],
            "counts": [compress_array(counts[a:b]) for a, b in pairwise(offsets)],
            "summary": [None] * len(partition_ids),
        }

    def _routes(self, ngrams: np.ndarray) -> np.ndarray:
        if len(ngrams) == 1:
            return mix64(ngrams[0])
        shuffle_keys = ngrams[-2].copy()
        skewed = np.flatnonzero(self._is_common(ngrams[-2]))
        ngrams = take_unchecked(ngrams, skewed)
        shuffle_keys[skewed] = _ngram_digests(ngrams[:-1]) + ngrams[
            -1
        ] * self._is_spread(ngrams)
        return mix64(shuffle_keys)

    def _is_spread(self, ngrams: np.ndarray) -> np.ndarray:
        all_frequent = np.ones(ngrams.shape[1], bool)
        for symbols in ngrams[:-1]:
            all_frequent &= self._is_common(symbols)
        return all_frequent

    def _is_common(self, symbols: np.ndarray) -> np.ndarray:
        return self.common.has(symbols * GOLDEN_RATIO_64)


def find_frequent_symbols(words: DataFrame, vocabulary: Vocabulary) -> HashSet:
    """Return digests of symbols in either view that may fill at least a quarter of a partition."""
    rows = (
        words.filter(4 * F.col("seen") >= NGRAMS_PER_PART)
        .select("word", "shape")
        .collect()
    )
    hashes, shapes = np.array(rows, np.int64).reshape(-1, 2).T.copy()
    symbols = np.concatenate(
        [hashes, vocabulary.ids_of(hashes, shapes), vocabulary.fixed_ids]
    )
    return HashSet(np.unique(symbols.view(np.uint64) * GOLDEN_RATIO_64))


def _ngram_keys(ngrams: np.ndarray, view: int) -> np.ndarray:
    keys = np.full(ngrams.shape[1], EMPTY_KEYS[view])
    for symbols in ngrams:
        keys = extend_keys(keys, symbols)
    return keys


def _ngram_digests(ngrams: np.ndarray) -> np.ndarray:
    """Compute 64-bit hashes, cheaper than keys, that distinguish n-grams of one view and length."""
    digests = np.zeros(ngrams.shape[1], np.uint64)
    for symbols in ngrams:
        digests += symbols
        digests *= GOLDEN_RATIO_64
    return digests


def _aggregate_counts(
    ngrams: np.ndarray, counts: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    """Return the distinct n-grams and their summed counts. Each count defaults to 1."""
    first_indices, group_ids = factorize_hashes(_ngram_digests(ngrams))
    return take_unchecked(ngrams, first_indices), np.bincount(group_ids, counts)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort `hashes`, and the sorted hashes.

    Sorting values is much faster than `argsort`, so the indices are packed into the low bits. Only
    hashes that tie on all remaining bits can end up out of order; a stable `argsort` fixes those.
    """
    mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~mask | np.arange(len(hashes), dtype=np.uint64)) & mask
    ).view(np.int64)
    hashes = hashes.take(order)
    if (hashes[1:] >= hashes[:-1]).all():
        return order, hashes
    tiebreak_order = np.argsort(hashes, kind="stable")
    return order.take(tiebreak_order), hashes.take(tiebreak_order)


def extend_keys(keys: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the keys of the n-grams formed by appending one symbol to each."""
    return mix64(keys + symbols)


def range_partition_ids(keys: np.ndarray, n_ranges: int) -> np.ndarray:
    """Assign each key to one of `n_ranges` equal-width ranges by its high 32 bits."""
    scaled = keys >> 32
    scaled *= n_ranges
    scaled >>= 32
    return scaled.astype(np.int32)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode `values`, returning each run's value and the run boundary offsets."""
    starts = np.flatnonzero(run_start_mask(values))
    return values[starts], np.append(starts, len(values))


def pad_documents(
    symbols: np.ndarray, lengths: np.ndarray, order: int, dtype: type
) -> np.ndarray:
    """Pad each document with `order` - 1 leading `START` symbols and one trailing `END`."""
    offsets = lengths_to_offsets(lengths + order)
    padded = np.full(offsets[-1], START, dtype)
    is_word = np.ones(offsets[-1], bool)
    is_word[offsets[:-1, None] + np.arange(-1, order - 1)] = False
    padded[is_word] = symbols.astype(dtype, copy=False)
    padded[offsets[1:] - 1] = END
    return padded


def iter_rows(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


class _Codec(threading.local):
    """Thread-local zstd contexts, reused as setup costs more than compressing a small array."""

    def __init__(self) -> None:
        self.compress = zstandard.ZstdCompressor(level=1).compress
        self.compress_lightly = zstandard.ZstdCompressor(level=-7).compress
        self.decompress = zstandard.ZstdDecompressor().decompress


_CODEC = _Codec()


def compress_array(values: np.ndarray, are_hashes: bool = False) -> bytes:
    """Compress an array with zstd.

    Hashes compress only where they repeat, so the fastest level works just as well for them.
    """
    return (_CODEC.compress_lightly if are_hashes else _CODEC.compress)(
        values.tobytes()
    )


def decompress_array(data: bytes, dtype: type) -> np.ndarray:
    return np.frombuffer(_CODEC.decompress(data), dtype)


def compress_integers(numbers: np.ndarray, are_hashes: bool = False) -> bytes:
    """Compress integers as byte planes, low bytes first, which suits mostly small values."""
    planes = numbers.view(np.uint8).reshape(-1, numbers.itemsize).T
    return compress_array(np.ascontiguousarray(planes), are_hashes)


def decompress_integers(data: bytes, dtype: type) -> np.ndarray:
    planes = decompress_array(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1)
    return np.column_stack(tuple(planes)).ravel().view(dtype)
