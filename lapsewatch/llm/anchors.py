"""Minimizer-based text segmentation: identical byte windows always get the same anchor.

A window's anchor is the minimum hash of its fixed-length substrings, so it depends only on the
window's content. Adjacent windows usually share an anchor and are grouped into one segment.
"""

import numpy as np
from xxhash import xxh3_64_intdigest

from lapsewatch.llm.arrays import GOLDEN_RATIO_64, run_start_mask

MAX_WINDOWS_PER_SEGMENT = 4096

_WINDOWS_PER_CHUNK = 1 << 15


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class Segmenter:
    def __init__(self, window_bytes: int, anchor_bytes: int) -> None:
        self._window = window_bytes
        self._anchor = anchor_bytes
        self._up = _powers(int(GOLDEN_RATIO_64), _WINDOWS_PER_CHUNK + window_bytes + 1)[
            1:
        ]
        self._down = _powers(
            pow(int(GOLDEN_RATIO_64), -1, 1 << 64), _WINDOWS_PER_CHUNK + window_bytes
        )

    def segments(self, data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
        """Return columns with one entry per segment. Each text window is in exactly one segment.

        `periodic` is false only if the segment has no duplicate windows.
        """
        anchors = self._anchors(data)
        window_ends = np.maximum(offsets[1:] - self._window + 1, offsets[:-1])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(anchors)] = run_start_mask(anchors)
        is_boundary[offsets] = is_boundary[window_ends] = True
        boundaries = np.flatnonzero(is_boundary)
        if len(
            long_runs := np.flatnonzero(np.diff(boundaries) > MAX_WINDOWS_PER_SEGMENT)
        ):
            for run in long_runs:
                is_boundary[
                    boundaries[run] : boundaries[run + 1] : MAX_WINDOWS_PER_SEGMENT
                ] = True
            boundaries = np.flatnonzero(is_boundary)
        text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
        valid = boundaries[:-1] < window_ends[text_indices]
        text_indices = text_indices[valid]
        first_pos = boundaries[:-1][valid]
        last_pos = boundaries[1:][valid] - 1

        # A segment's windows all overlap in one substring, which repeats if two windows are equal.
        raw, width = data.tobytes(), self._window
        spans = list(zip(first_pos.tolist(), last_pos.tolist()))
        digests = [xxh3_64_intdigest(raw[a : b + width]) for a, b in spans]
        periodic = [
            raw.find(raw[b : a + width], b + 1, b + width) >= 0 for a, b in spans
        ]
        return {
            "text": text_indices,
            "anchor": anchors[first_pos].view(np.int64),
            "digest": np.array(digests, np.uint64).view(np.int64),
            "start": first_pos - offsets[text_indices],
            "n_windows": last_pos - first_pos + 1,
            "periodic": np.array(periodic, bool),
        }

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Compute the anchor of every full sliding window in `data`."""
        anchors = np.empty(max(len(data) - self._window + 1, 0), np.uint64)
        hashes_per_window = self._window - self._anchor + 1
        for start in range(0, len(anchors), _WINDOWS_PER_CHUNK):
            chunk = data[start : start + _WINDOWS_PER_CHUNK + self._window - 1]
            prefix_sums = np.zeros(len(chunk) + 1, np.uint64)
            np.cumsum(chunk * self._up[: len(chunk)], out=prefix_sums[1:])
            min_hashes = prefix_sums[self._anchor :] - prefix_sums[: -self._anchor]
            min_hashes *= self._down[: len(min_hashes)]
            covered = 1
            while covered < hashes_per_window:
                step = min(covered, hashes_per_window - covered)
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                covered += step
            anchors[start : start + _WINDOWS_PER_CHUNK] = min_hashes
        return anchors
