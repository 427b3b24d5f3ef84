"""Ragged NumPy arrays: variable-length texts or lists stored as a flat array plus offsets."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_MIN_INDEX_BITS = 14
# Sized so that the hash table (2**bits slots) and the per-chunk arrays fit in the CPU cache.
_CACHED_BITS = 19
_CHUNK_SIZE = 1 << 15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values >> 30
    mixed ^= values
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def take_unchecked(
    values: np.ndarray, indices: np.ndarray, axis: int = -1
) -> np.ndarray:
    """Return `values` at `indices`, which must be valid. Faster than a bounds-checked `take`."""
    return values.take(indices, axis, mode="wrap")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def first_occurrence_indices(hashes: np.ndarray) -> np.ndarray:
    """For each unsigned 64-bit hash, return the index of its first occurrence.

    Hashes are bucketed by their high bits. Collisions are resolved by rehashing recursively.
    """
    n = len(hashes)
    bits = max(min(n.bit_length() + 1, _CACHED_BITS), n.bit_length() - 1)
    table = np.empty(1 << bits, np.uint32)
    chunks = list(pairwise([*range(0, n, _CHUNK_SIZE), n]))
    for start, end in reversed(chunks):
        slots = (hashes[start:end] >> 64 - bits).view(np.int64)
        table[slots[::-1]] = np.arange(start, end, dtype=np.uint32)[::-1]
    indices = np.empty(n, np.int64)
    is_collision = np.empty(n, bool)
    for start, end in chunks:
        indices[start:end] = take_unchecked(
            table, (hashes[start:end] >> 64 - bits).view(np.int64)
        )
        is_collision[start:end] = (
            take_unchecked(hashes, indices[start:end]) != hashes[start:end]
        )
    collisions = np.flatnonzero(is_collision)
    if len(collisions):
        indices[collisions] = take_unchecked(
            collisions,
            first_occurrence_indices(mix64(take_unchecked(hashes, collisions))),
        )
    return indices


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct hash and a dense integer code for each input hash."""
    indices = first_occurrence_indices(hashes)
    codes = np.arange(len(hashes))
    unique_indices = np.flatnonzero(indices == codes)
    codes[unique_indices] = np.arange(len(unique_indices))
    return unique_indices, take_unchecked(codes, indices)


class HashIndex:
    """Index over sorted, distinct hashes. A key's high bits select where linear probing starts."""

    def __init__(self, hashes: np.ndarray) -> None:
        bits = max(len(hashes).bit_length() + 1, _MIN_INDEX_BITS)
        self._shift = 64 - bits
        slots = (hashes >> self._shift).view(np.int64)
        slot_starts = np.flatnonzero(run_start_mask(slots))
        self._starts = np.full(1 << bits, len(hashes), np.int32)
        self._starts[slots.take(slot_starts)] = slot_starts
        self._hashes = np.append(hashes, ~np.uint64(0))

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the index of each key, or -1 if it is not found."""
        indices = take_unchecked(
            self._starts, (keys >> self._shift).view(np.int64)
        ).astype(np.int64)
        candidates = take_unchecked(self._hashes, indices)
        pending = np.flatnonzero(candidates < keys)
        while len(pending):
            indices[pending] = next_indices = take_unchecked(indices, pending) + 1
            candidates[pending] = next_hashes = take_unchecked(
                self._hashes, next_indices
            )
            pending = pending.compress(next_hashes < take_unchecked(keys, pending))
        indices += 1
        indices *= (candidates == keys) & (indices < len(self._hashes))
        indices -= 1
        return indices


class HashSet:
    """Vectorized membership test for a small set of hashes, sized to keep collisions rare."""

    def __init__(self, hashes: np.ndarray) -> None:
        bits = max(len(hashes).bit_length() + 3, _MIN_INDEX_BITS)
        self._shift = 64 - bits
        slots = (hashes >> self._shift).view(np.int64)
        # Each empty slot holds a sentinel that maps to a different slot, so no lookup can match it.
        self._holders = ~(np.arange(1 << bits, dtype=np.uint64) << self._shift)
        self._holders[slots] = hashes
        self._is_shared = np.bincount(slots, minlength=1 << bits) > 1
        self._others = HashIndex(np.unique(hashes[self._is_shared[slots]]))

    def has(self, keys: np.ndarray) -> np.ndarray:
        slots = (keys >> self._shift).view(np.int64)
        found = take_unchecked(self._holders, slots) == keys
        collisions = np.flatnonzero(take_unchecked(self._is_shared, slots))
        found[collisions] = self._others.find(keys[collisions]) >= 0
        return found


def find_sorted_matches(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return all indices where `sorted_values` matches one of the sorted, distinct `targets`."""
    starts = np.searchsorted(sorted_values, targets)
    starts = starts.compress(sorted_values.take(starts, mode="clip") == targets)
    matched = sorted_values.take(starts)
    duplicated = np.flatnonzero(sorted_values.take(starts + 1, mode="clip") == matched)
    dup_starts = starts[duplicated] + 1
    n_dups = np.searchsorted(sorted_values, matched[duplicated], "right") - dup_starts
    return np.insert(
        starts, np.repeat(duplicated + 1, n_dups), concat_ranges(dup_starts, n_dups)
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of consecutive equal values."""
    changed = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=changed[1:])
    return changed


def unpack_binary_array(
    column: pa.Array, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values (zero-copy) and offsets of an Arrow binary array without nulls."""
    offset_dtype = np.int64 if pa.types.is_large_binary(column.type) else np.int32
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(
        offset_buffer, offset_dtype, column.offset + len(column) + 1
    )[column.offset :]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]).astype(np.int64) // values.itemsize


def pack_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat `values` and row `offsets`."""
    offset_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offset_buffer, data]
    )


def build_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat `values` and row `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a zero-padded, little-endian uint64 at every byte offset, including the end offset."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes (0x09 to 0x0D and 0x20)."""
    return (data == 0x20) | (data - np.uint8(0x09) < 5)


@dataclass(frozen=True)
class Words:
    """Whitespace-tokenized texts: each word's byte range in `data` and each text's word offset."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, data: np.ndarray, text_offsets: np.ndarray) -> "Words":
        in_word = np.concatenate([[False], ~is_space(data), [False]])
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all its bytes."""
        blocks = sliding_uint64(self.data)
        lengths = self.ends - self.starts

        def hash_blocks(
            word_indices: np.ndarray, byte_offsets: np.ndarray
        ) -> np.ndarray:
            masks = _LOW_BYTE_MASKS.take(
                take_unchecked(lengths, word_indices) - byte_offsets, mode="clip"
            )
            block_hashes = mix64(
                blocks[take_unchecked(self.starts, word_indices) + byte_offsets] & masks
            )
            return mix64(block_hashes + byte_offsets.view(np.uint64) * GOLDEN_RATIO_64)

        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))
        over_8_bytes = np.flatnonzero(lengths > 8)
        hashes[over_8_bytes] += hash_blocks(over_8_bytes, np.array([8]))
        over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
        if len(over_16_bytes):
            n_tail_blocks = (lengths[over_16_bytes] - 9) // 8
            tail_hashes = hash_blocks(
                np.repeat(over_16_bytes, n_tail_blocks),
                8 * concat_ranges(2, n_tail_blocks),
            )
            hashes[over_16_bytes] += np.add.reduceat(
                tail_hashes, lengths_to_offsets(n_tail_blocks)[:-1]
            )
        hashes += lengths.view(np.uint64) * GOLDEN_RATIO_64
        return mix64(hashes)
