"""Approximate search for many passages at once, using a q-gram filter and banded alignment.

If a passage of m characters occurs with at most k edits, at least m + 1 - q * (k + 1) of its
q-grams are preserved, and they lie on at most k + 1 adjacent diagonals (text position minus passage
position). Shared q-grams are therefore counted in bands of 2 * (k + 1) diagonals that overlap by
half. Only bands that reach this threshold are aligned, and no match within the edit budget is
missed.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import pairwise

import numpy as np
import regex

from lapsewatch.llm.arrays import (
    run_start_mask,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

_SPACE, _END_OF_TEXT = ord(" "), 0
_HASH_BASE = 0x9E3779B1
_HITS_PER_STEP = 1 << 20
_BANDS_PER_STEP = 4096


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table mapping word code points to lowercase and all others to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    all_chars = (
        np.arange(len(table), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for match in regex.finditer(r"[\p{L}\p{M}\p{N}]+", all_chars):
        table[match.start() : match.end()] = np.arange(match.start(), match.end())
    for upper_char in regex.findall(r"[\p{Lu}\p{Lt}]", all_chars):
        table[ord(upper_char)] = ord(upper_char.lower()[0])
    return table


def normalise(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts and collapse the separators between words to a single space.

    Return the concatenated code points, with each text terminated by 0, and the text offsets.
    """
    decoded = [text.decode(errors="replace") + " " for text in texts]
    chars = _build_case_fold_table().take(
        np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4")
    )
    chars[lengths_to_offsets([len(text) for text in decoded])[1:] - 1] = _END_OF_TEXT
    keep_mask = chars != _SPACE
    keep_mask[1:] |= chars[:-1] > _SPACE
    chars = chars[keep_mask]
    return chars, np.append(0, np.flatnonzero(chars == _END_OF_TEXT) + 1)


def _hash_qgrams(chars: np.ndarray, q: int) -> np.ndarray:
    """Compute a 32-bit hash of every q-gram in `chars`."""
    count = max(len(chars) - q + 1, 0)
    hashes = np.zeros(count, np.uint32)
    for shift in range(q):
        hashes += chars[shift : shift + count]
        hashes *= np.uint32(_HASH_BASE)
    return hashes


class PassageIndex:
    """An inverted index from q-gram hashes to the passages of the given items.

    Each item is split into equal passages of at least `passage_chars` characters, with additional
    passages overlapping the boundaries; a shorter item is a single passage. If a whole item matches
    within the error rate, so does one of its passages. A passage's edit budget is proportional to
    its length, capped so that at least one q-gram is preserved. Items shorter than q are skipped.

    A quote may not start at a passage boundary, so each passage also covers every window of
    `passage_chars` that starts before the next passage. The filter counts q-grams over the full
    extent of these windows, and they are aligned wherever the passage itself does not match.
    """

    def __init__(
        self, items: Sequence[bytes], q: int, error_rate: float, passage_chars: int
    ):
        self.q = q
        self._error_rate = error_rate
        self._window = passage_chars
        self.chars, offsets = normalise(items)
        item_lengths = np.diff(offsets) - 1
        item_lengths -= (item_lengths > 0) & (self.chars[offsets[1:] - 2] == _SPACE)
        n_strides = 2 * np.maximum(item_lengths // passage_chars, 1)
        n_passages = np.where(item_lengths >= q, n_strides - 1, 0)

        self.items = offsets_to_row_indices(lengths_to_offsets(n_passages))
        stride_ids = concat_ranges(0, n_passages)
        item_ends = item_lengths[self.items]
        rel_starts = stride_ids * item_ends // n_strides[self.items]
        self.starts = offsets[self.items] + rel_starts
        self.lengths = (stride_ids + 2) * item_ends // n_strides[
            self.items
        ] - rel_starts
        self.budgets = self._budget(self.lengths)
        is_last = stride_ids == n_passages[self.items] - 1
        next_starts = np.where(is_last, item_ends, np.roll(rel_starts, -1))
        self.n_windows = (
            np.minimum(next_starts, item_ends - passage_chars + 1) - rel_starts
        ).clip(0)
        min_lengths = self.lengths.clip(max=passage_chars)
        self._needed = np.minimum(
            self._surviving(self.lengths), self._surviving(min_lengths)
        )

        self._extents = np.maximum(self.lengths, self.n_windows - 1 + min_lengths)
        n_qgrams = self._extents - q + 1
        hashes = _hash_qgrams(self.chars, q)[concat_ranges(self.starts, n_qgrams)]
        order = np.argsort(hashes, kind="stable")
        self._hashes = hashes[order]
        self._passages = offsets_to_row_indices(lengths_to_offsets(n_qgrams))[
            order
        ].astype(np.int32)
        self._places = concat_ranges(0, n_qgrams)[order].astype(np.int32)
        bits = min(len(hashes).bit_length() + 4, 23)
        self._shift = 32 - bits
        bucket_sizes = np.bincount(self._hashes >> self._shift, minlength=1 << bits)
        self._slots = lengths_to_offsets(bucket_sizes).astype(np.int32)
        self._occupied = bucket_sizes > 0

    def search(self, texts: Sequence[bytes]) -> tuple[np.ndarray, ...]:
        """Return the text index, passage index, length and minimum edit distance of each match.

        Length and distance refer to the full passage if it matches, otherwise to its best window.
        """
        chars, offsets = normalise(texts)
        matches = [np.empty((4, 0), np.int64)]
        for passage_ids, diagonals, positions in self._promising_bands(chars):
            rows = np.searchsorted(offsets, positions, "right") - 1
            bands = np.unique(np.stack([rows, passage_ids, diagonals]), axis=1)
            for start in range(0, bands.shape[1], _BANDS_PER_STEP):
                matches += self._verify(
                    chars, offsets, bands[:, start : start + _BANDS_PER_STEP]
                )
        text, passage, negated_length, edits = np.unique(
            np.concatenate(matches, axis=1), axis=1
        )
        is_best = run_start_mask(text) | run_start_mask(passage)
        return text[is_best], passage[is_best], -negated_length[is_best], edits[is_best]

    def _budget(self, lengths: np.ndarray) -> np.ndarray:
        allowed_edits = np.floor(lengths * self._error_rate + 1e-9).astype(np.int64)
        return np.minimum(allowed_edits, lengths // self.q - 1)

    def _surviving(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams preserved by any match within the edit budget."""
        return lengths + 1 - self.q * (self._budget(lengths) + 1)

    def _promising_bands(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield (passage, band's first diagonal, position) for hits in bands passing the filter."""
        hashes = _hash_qgrams(chars, self.q)
        positions = np.flatnonzero(self._occupied.take(hashes >> self._shift))
        hashes = hashes[positions]
        buckets = (hashes >> self._shift).astype(np.int64)
        bucket_starts = self._slots[buckets]
        counts = self._slots[buckets + 1] - bucket_starts

        # Count hits in batches of bounded size. Each batch overlaps the previous one by the longest
        # possible match, so all the hits of a match appear together in at least one batch.
        overlap = int((self._extents + self.budgets).max(initial=0))
        batch_starts = np.flatnonzero(
            run_start_mask(lengths_to_offsets(counts)[:-1] // _HITS_PER_STEP)
        )
        for start, end in pairwise([*batch_starts, len(positions)]):
            batch = slice(np.searchsorted(positions, positions[start] - overlap), end)
            entries = concat_ranges(bucket_starts[batch], counts[batch])
            hits = np.flatnonzero(
                self._hashes[entries] == np.repeat(hashes[batch], counts[batch])
            )
            yield self._count_bands(
                entries[hits], np.repeat(positions[batch], counts[batch])[hits]
            )

    def _count_bands(
        self, entries: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        passage_ids = self._passages[entries].astype(np.int64)
        widths = self.budgets[passage_ids] + 1
        bins = (positions - self._places[entries]) // widths
        keys = (passage_ids << 33) + (1 << 32) + bins

        # A band is two adjacent diagonal bins. If its first bin is empty, the next band covers it.
        unique_keys, bin_counts = np.unique(keys, return_counts=True)
        band_counts = bin_counts.copy()
        band_counts[:-1] += np.where(np.diff(unique_keys) == 1, bin_counts[1:], 0)
        bands = unique_keys[band_counts >= self._needed[unique_keys >> 33]]

        candidates = np.flatnonzero(np.isin(passage_ids, bands >> 33, kind="table"))
        first_bin_hits, second_bin_hits = (
            candidates[np.isin(keys[candidates] - offset, bands)] for offset in (0, 1)
        )
        hits = np.concatenate([first_bin_hits, second_bin_hits])
        first_bins = np.concatenate([bins[first_bin_hits], bins[second_bin_hits] - 1])
        return passage_ids[hits], first_bins * widths[hits], positions[hits]

    def _verify(
        self, chars: np.ndarray, offsets: np.ndarray, bands: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Verify candidate (text, passage, diagonal) bands by alignment.

        Yield the text index, passage index, negated length and edit distance of each match.
        """

        def align(
            bands: np.ndarray, shifts: np.ndarray, lengths: np.ndarray
        ) -> np.ndarray:
            segments = np.vstack([bands, shifts, lengths])
            edits = np.zeros_like(lengths)
            for start in range(0, len(edits), _BANDS_PER_STEP):
                batch = slice(start, start + _BANDS_PER_STEP)
                edits[batch] = self._align(chars, offsets, segments[:, batch])
            return edits

        lengths = self.lengths[bands[1]]
        edits = align(bands, np.zeros_like(lengths), lengths)
        is_full_match = edits <= self.budgets[bands[1]]
        yield np.vstack([bands[:2], -lengths, edits])[:, is_full_match]

        # A window can match only if the substring shared by its group does, so check that first.
        bands = bands[:, ~is_full_match]
        shifts, counts = np.zeros_like(bands[1]), self.n_windows[bands[1]]
        for group_size in (self._window // 5 + 1, 1):
            n_groups = -(-counts // group_size)
            group_offsets = group_size * concat_ranges(0, n_groups)
            bands, shifts = (
                bands.repeat(n_groups, axis=1),
                shifts.repeat(n_groups) + group_offsets,
            )
            counts = np.minimum(counts.repeat(n_groups) - group_offsets, group_size)
            edits = align(bands, shifts + counts - 1, self._window - counts + 1)
            in_budget = edits <= self._budget(np.int64(self._window))
            bands, shifts, counts, edits = (
                bands[:, in_budget],
                shifts[in_budget],
                counts[in_budget],
                edits[in_budget],
            )
        yield np.vstack([bands[:2], np.full_like(edits, -self._window), edits])

    def _align(
        self, chars: np.ndarray, offsets: np.ndarray, segments: np.ndarray
    ) -> np.ndarray:
        """Compute each item segment's minimum edit distance to any text substring near its band.

        A segment is a band plus a shift from the passage start and a length. The computation is
        vectorised across segments, one character per step. Bands are widened on both sides by the
        passage's edit budget, since edits before the first hit or after the last can fall outside.
        """
        text_ids, passage_ids, diagonals, shifts, lengths = segments
        starts = self.starts[passage_ids] + shifts
        budgets = self.budgets[passage_ids]
        band_offsets = np.arange(4 * budgets.max() + 2, dtype=np.int32)[:, None]
        positions = (diagonals + shifts - budgets) + np.arange(
            lengths.max() + len(band_offsets)
        )[:, None]
        in_bounds = (positions >= offsets[text_ids]) & (
            positions < offsets[text_ids + 1]
        )
        text = np.where(in_bounds, chars.take(positions, mode="clip"), _END_OF_TEXT)

        edits = np.zeros((len(band_offsets), len(starts)), np.int32)
        min_edits = np.zeros(len(starts), np.int64)
        for row in range(lengths.max()):
            expected_chars = self.chars.take(starts + row, mode="clip")
            next_edits = edits + (text[row : row + len(band_offsets)] != expected_chars)
            np.minimum(next_edits[:-1], edits[1:] + 1, out=next_edits[:-1])
            edits = np.minimum.accumulate(next_edits - band_offsets) + band_offsets
            done = lengths == row + 1
            min_edits[done] = edits[:, done].min(axis=0)
        return min_edits
