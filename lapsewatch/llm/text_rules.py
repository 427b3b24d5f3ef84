"""Heuristic text quality signals: counts of symbols, duplicate lines and repeated phrases."""

import numpy as np
import pyarrow as pa

from lapsewatch.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    first_occurrence_indices,
    is_space,
    offsets_to_row_indices,
)

RULE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
PHRASE_WORDS = 3


def compute_rule_counts(
    texts: pa.Array, words: Words, hashes: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the `RULE_COUNTS` for a binary text column, given its words and their hashes."""
    raw_texts = texts.to_pylist()
    text_offsets = np.cumsum([0, *map(len, raw_texts)])
    is_space_or_continuation = is_space(words.data) | (words.data & 0xC0 == 0x80)
    skipped_bytes = np.searchsorted(
        np.flatnonzero(is_space_or_continuation), text_offsets
    )
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": np.diff(text_offsets - skipped_bytes),
        "n_symbols": np.array(
            [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts]
        ),
        "n_dup_lines": np.array([_count_duplicate_lines(text) for text in raw_texts]),
        "n_repeat_words": _count_repeated_words(hashes, words.offsets),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def extract_phrases(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the first word index, text index and hash of each phrase contained in one text."""
    text_indices = offsets_to_row_indices(offsets)
    end_text_indices = text_indices[PHRASE_WORDS - 1 :]
    starts = np.flatnonzero(text_indices[: len(end_text_indices)] == end_text_indices)
    phrase_hashes = hashes[: len(end_text_indices)].copy()
    for shift in range(1, PHRASE_WORDS):
        phrase_hashes *= GOLDEN_RATIO_64
        phrase_hashes += hashes[shift : shift + len(phrase_hashes)]
    return starts, text_indices.take(starts), phrase_hashes.take(starts)


def _count_repeated_words(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the words in each text that belong to a phrase repeated within that text."""
    starts, text_indices, phrase_hashes = extract_phrases(hashes, offsets)
    first_indices = first_occurrence_indices(
        phrase_hashes + text_indices.view(np.uint64) * GOLDEN_RATIO_64
    )
    duplicate_indices = np.flatnonzero(first_indices != np.arange(len(first_indices)))
    repeated_starts = starts[
        np.append(first_indices[duplicate_indices], duplicate_indices)
    ]
    covered = np.zeros(offsets[-1], bool)
    covered[repeated_starts[:, None] + np.arange(PHRASE_WORDS)] = True
    return np.diff(np.searchsorted(np.flatnonzero(covered), offsets))
