"""Suffix array (SA-IS; Nong, Zhang and Chan, 2009) and longest common prefix (LCP) construction."""

import numpy as np

from lapsewatch.llm.arrays import sliding_uint64, lengths_to_offsets, concat_ranges

_LOOK_AHEAD_BUCKETS = 2048


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of the byte array `data`, in sorted order."""
    if not len(data):
        return np.empty(0, np.int64)
    symbols = np.zeros(len(data) + 1, np.int16)
    symbols[:-1] = data.astype(np.int16) + 1
    return _sort_suffixes(symbols)[1:]


def permuted_lcp(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its sorted predecessor, indexed by text position.

    Most values are reducible: one less than the value to their left. Only irreducible values need
    a comparison, done eight bytes at a time (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    n = len(data)
    previous = np.full(n, n)
    previous[order[1:]] = order[:-1]
    is_reducible = np.zeros(n, bool)
    is_reducible[1:] = (np.diff(previous) == 1) & (
        data[:-1] == data.take(previous[:-1], mode="clip")
    )

    starts = np.flatnonzero(~is_reducible)
    prev_starts = previous[starts]
    max_lcp = n - np.maximum(starts, prev_starts)
    lcp = np.zeros(len(starts), np.int64)
    windows = sliding_uint64(data)
    active = np.arange(len(starts))
    while len(active):
        diff_bits = (
            windows[starts[active] + lcp[active]]
            ^ windows[prev_starts[active] + lcp[active]]
        )
        lcp[active] += np.bitwise_count(~diff_bits & (diff_bits - 1)) // 8
        active = active[(diff_bits == 0) & (lcp[active] < max_lcp[active])]

    ends = np.zeros(n, np.int64)
    ends[starts] = starts + np.minimum(lcp, max_lcp)
    return np.maximum.accumulate(ends) - np.arange(n)


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of two or more symbols that end in a unique 0 sentinel."""
    sorter = _InducedSorter(symbols)
    lms_positions = sorter.leftmost_smaller
    lms_index = np.full(len(symbols), -1, np.int32)
    lms_index[lms_positions] = np.arange(len(lms_positions))

    lms_order = lms_index[
        sorter.induce(lms_positions[np.argsort(symbols[lms_positions], kind="stable")])
    ]
    lms_order = lms_order[lms_order >= 0]
    ranks = _rank_lms_substrings(symbols, lms_positions, lms_order)
    all_distinct = ranks.max() == len(ranks) - 1
    return sorter.induce(
        lms_positions[lms_order if all_distinct else _sort_suffixes(ranks)]
    )


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Rank the leftmost S-type (LMS) substrings, giving equal substrings the same rank."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order] + 1
    is_new = np.append(False, lengths[1:] != lengths[:-1])
    if len(tied := np.flatnonzero(~is_new)[1:]):
        positions = concat_ranges(starts[tied], lengths[tied])
        prev_positions = positions + np.repeat(
            starts[tied - 1] - starts[tied], lengths[tied]
        )
        differs = symbols[positions] != symbols[prev_positions]
        is_new[tied] = np.logical_or.reduceat(
            differs, lengths_to_offsets(lengths[tied])[:-1]
        )
    sorted_ranks = np.cumsum(is_new)
    ranks = np.empty(
        len(order), np.int16 if sorted_ranks[-1] < np.iinfo(np.int16).max else np.int32
    )
    ranks[order] = sorted_ranks
    return ranks


class _InducedSorter:
    """Classifies suffixes as L-type or S-type and orders them by induced sorting.

    An L-type suffix is larger than the suffix to its right, and an S-type suffix is smaller.
    Suffixes with the same first symbol form a bucket, with the L-type suffixes first.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._symbols = symbols
        left, right = symbols[:-1], symbols[1:]
        run_ends = np.flatnonzero(left != right)
        run_lengths = np.diff(run_ends, prepend=-1)
        is_s_type = np.repeat(left[run_ends] < right[run_ends], run_lengths)
        self.leftmost_smaller = (
            np.flatnonzero(~is_s_type & np.append(is_s_type[1:], True)) + 1
        )

        self._repeats_before = np.zeros(len(symbols), np.int32)
        self._repeats_before[run_ends] = run_lengths - 1
        sizes = np.bincount(symbols)
        self._bounds = lengths_to_offsets(sizes)
        self._n_smaller = np.bincount(left[is_s_type], minlength=len(sizes))
        self._n_larger = sizes - self._n_smaller
        self._n_larger[0] = 0

        # Per scan direction, the bucket into which each suffix induces its left neighbour, or -1.
        self._forward_target = np.insert(np.where(left > right, left, -1), 0, -1)
        self._backward_target = np.insert(
            np.where(left < right, len(sizes) - 1 - left, -1), 0, -1
        )

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the given order of the LMS suffixes."""
        order = np.zeros(len(self._symbols), np.int64)
        lms_counts = np.bincount(
            self._symbols[sorted_lms], minlength=len(self._n_larger)
        )
        order[concat_ranges(self._bounds[1:] - lms_counts, lms_counts)] = sorted_lms
        self._scan(order, self._bounds, self._n_larger, self._forward_target)
        reversed_bounds = len(order) - self._bounds[::-1]
        self._scan(
            order[::-1], reversed_bounds, self._n_smaller[::-1], self._backward_target
        )
        return order

    def _scan(
        self,
        order: np.ndarray,
        bounds: np.ndarray,
        fill_counts: np.ndarray,
        target_buckets: np.ndarray,
    ) -> None:
        """Fill the first `fill_counts` slots of each bucket in a single scan of `order`.

        Each step processes all buckets up to the next incomplete one. Entries in such a block are
        independent of each other, so the step is vectorized and each slot is read once.
        """
        heads = bounds[:-1].copy()
        fill_ends = heads + fill_counts
        bucket = 0
        while bucket < len(heads):
            if heads[bucket] < fill_ends[bucket]:
                run_ends = order[bounds[bucket] : heads[bucket]]
                order[heads[bucket] : fill_ends[bucket]] = self._rest_of_runs(run_ends)
                heads[bucket] = fill_ends[bucket]
            lookahead = slice(bucket, bucket + _LOOK_AHEAD_BUCKETS)
            is_incomplete = heads[lookahead] < fill_ends[lookahead]
            stop = bucket + (int(is_incomplete.argmax()) or len(is_incomplete))

            block = order[bounds[bucket] : bounds[stop]]
            targets = target_buckets[block]
            sources = (targets >= 0).nonzero()[0]
            sources = sources[targets[sources].argsort(kind="stable")]
            targets = targets[sources].astype(np.int64)
            slots = (
                heads[targets] + np.arange(len(targets)) - targets.searchsorted(targets)
            )
            order[slots] = block[sources] - 1
            np.add.at(heads, targets, 1)
            bucket = stop

    def _rest_of_runs(self, run_ends: np.ndarray) -> np.ndarray:
        """Return the suffixes that runs of a repeated symbol induce into their own bucket.

        They are ordered by distance from the end of their run.
        """
        run_ends = run_ends[self._repeats_before[run_ends] > 0]
        repeats = self._repeats_before[run_ends]
        steps = concat_ranges(1, repeats)
        return (np.repeat(run_ends, repeats) - steps)[steps.argsort(kind="stable")]
