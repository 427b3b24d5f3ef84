"""Shingle sets, circulant MinHash signatures (Li and Li, 2022) and exact intersection sizes."""

from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from lapsewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    run_start_mask,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    unpack_binary_array,
)

_ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_SHINGLES_PER_CHUNK = 1024
_COLUMNS_PER_CHUNK = 2048


@dataclass(frozen=True)
class MinHash:
    """Converts texts to shingle sets, MinHash signatures and LSH band keys.

    With the default bands, the false negative rate at similarity 0.8 is below one in ten million.
    """

    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 4
    dimension_bits: int = 22
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes and the per-text offsets.

        ASCII letters are lowercased. If a text has too few words, they form one padded shingle.
        """
        data, text_offsets = unpack_binary_array(texts)
        words = Words.split(_ASCII_LOWER.take(data), text_offsets)
        n_words = np.diff(words.offsets)
        padding = np.where(n_words > 0, np.maximum(self.shingle_words - n_words, 0), 0)
        word_hashes = np.insert(
            words.hashes(), np.repeat(words.offsets[1:], padding), 0
        )

        rolling_hashes = np.zeros(
            max(len(word_hashes) - self.shingle_words + 1, 0), np.uint64
        )
        for shift in range(self.shingle_words):
            rolling_hashes = (
                rolling_hashes * GOLDEN_RATIO_64
                + word_hashes[shift : shift + len(rolling_hashes)]
            )
        counts = np.maximum(n_words + padding - self.shingle_words + 1, 0)
        shingles = mix64(
            rolling_hashes[
                concat_ranges(lengths_to_offsets(n_words + padding)[:-1], counts)
            ]
        )

        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_run_start = run_start_mask(shingles)
        is_run_start[offsets[:-1][counts > 0]] = True
        return shingles[is_run_start], lengths_to_offsets(is_run_start)[offsets]

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one signature per set. Entry k is `min(second[first[x] - k - 1])` for x in it."""
        n_hashes = self.bands * self.rows_per_band
        permutation, windows = _permutations(self.dimension_bits, n_hashes, self.seed)
        indices = permutation[shingles >> (64 - self.dimension_bits)]
        signatures = np.full((len(offsets) - 1, n_hashes), len(permutation), np.uint32)
        for signature, (start, end) in zip(signatures, pairwise(offsets.tolist())):
            for chunk_start in range(start, end, _SHINGLES_PER_CHUNK):
                chunk_min = windows[
                    indices[chunk_start : min(chunk_start + _SHINGLES_PER_CHUNK, end)]
                ].min(axis=0)
                np.minimum(signature, chunk_min, out=signature)
        return signatures[:, ::-1]

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return one 64-bit key per set and band, salted by band to avoid cross-band collisions."""
        banded = signatures.reshape(len(signatures), self.bands, self.rows_per_band)
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for row in range(self.rows_per_band):
            keys = mix64(keys * GOLDEN_RATIO_64 + banded[:, :, row])
        return keys.view(np.int64)


@lru_cache(maxsize=1)
def _permutations(bits: int, shifts: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first permutation and the circular window preceding each index of the second."""
    rng = np.random.RandomState(seed)
    first, second = (
        rng.permutation(np.arange(1 << bits, dtype=np.uint32)) for _ in range(2)
    )
    return first, sliding_window_view(
        np.concatenate([second[-shifts:], second]), shifts
    )


def intersection_sizes(
    shingles: np.ndarray,
    offsets: np.ndarray,
    left_mask: np.ndarray,
    right_mask: np.ndarray,
) -> np.ndarray:
    """Return a matrix of exact intersection sizes between the `left_mask` and `right_mask` sets.

    Entries that compare a set with itself are not meaningful.
    """
    order = np.argsort(shingles)
    set_ids = offsets_to_row_indices(offsets)[order]
    is_run_start = run_start_mask(shingles[order])
    run_starts = np.flatnonzero(is_run_start)
    set_counts = np.diff(run_starts, append=len(order))
    in_left, in_right = (
        np.logical_or.reduceat(mask[set_ids], run_starts)
        for mask in (left_mask, right_mask)
    )
    is_shared = np.repeat((set_counts > 1) & in_left & in_right, set_counts)
    set_ids, columns = set_ids[is_shared], np.cumsum(is_run_start[is_shared]) - 1

    overlaps = np.zeros((left_mask.sum(), right_mask.sum()))
    chunk_starts = np.flatnonzero(run_start_mask(columns // _COLUMNS_PER_CHUNK))
    for start, end in pairwise([*chunk_starts, len(columns)]):
        membership = np.zeros(
            (len(left_mask), columns[end - 1] - columns[start] + 1), np.float32
        )
        membership[set_ids[start:end], columns[start:end] - columns[start]] = 1
        overlaps += membership[left_mask] @ membership[right_mask].T
    return overlaps.astype(np.int64)
