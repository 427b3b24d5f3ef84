"""Batch tokenization that encodes each distinct word only once."""

import re
from collections.abc import Iterable
from functools import lru_cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from lapsewatch.llm.arrays import (
    is_space,
    lengths_to_offsets,
    pack_binary_array,
    unpack_binary_array,
)

MAX_CACHED_PIECES = 1_000_000
_MAX_CACHED_PIECE_BYTES = 32
_PIECES_PER_CALL = 256

# Bytes that can end a whitespace character in UTF-8.
_MAY_END_SPACE = np.zeros(256, bool)
_MAY_END_SPACE[
    [
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ]
] = True


class Encoder:
    """Caching encoder whose token IDs match `Tokenizer.encode(text, add_special_tokens=False)`.

    With a byte-level tokenizer, a token never spans a word and the whitespace after it. Texts are
    split at those boundaries and the token IDs of each piece are cached. Other tokenizers fall back
    to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_pieces = _splits_after_words(self._tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode a binary column of valid UTF-8 into flattened token IDs and per-text offsets."""
        if not self._by_pieces:
            return self._ask(texts.to_pylist())

        data, text_offsets = unpack_binary_array(texts)
        space_indices = np.flatnonzero(is_space(data))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_indices[~_MAY_END_SPACE[data[space_indices - 1]]]] = True
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        pieces = pack_binary_array(data, boundaries).dictionary_encode()
        encoded_pieces = pa.array(self._look_up(pieces.dictionary), pa.large_binary())
        token_ids, piece_offsets = unpack_binary_array(
            encoded_pieces.take(pieces.indices), np.int32
        )
        return token_ids, piece_offsets[np.searchsorted(boundaries, text_offsets)]

    def _look_up(self, distinct_pieces: pa.Array) -> np.ndarray:
        """Return each piece's token IDs as bytes, tokenizing any cache misses."""
        pieces = distinct_pieces.to_numpy(zero_copy_only=False)
        encoded_pieces = np.fromiter(map(self._known.get, pieces), object, len(pieces))
        is_cache_miss = np.equal(encoded_pieces, None)
        data, offsets = unpack_binary_array(distinct_pieces)
        lengths = np.diff(offsets)
        can_concat = (
            is_space(data[offsets[:-1]]) & ~_MAY_END_SPACE[data[offsets[1:] - 1]]
        )

        # Interior pieces are much faster to encode when concatenated, and can be split afterwards:
        # each token has a known byte length, which is used to recover the piece boundaries.
        interior_indices = np.flatnonzero(is_cache_miss & can_concat)
        edge_indices = np.flatnonzero(is_cache_miss & ~can_concat)
        token_ids, _ = self._ask(
            map(b"".join, batched(pieces[interior_indices], _PIECES_PER_CALL))
        )
        piece_offsets = lengths_to_offsets(self._token_bytes[token_ids]).searchsorted(
            lengths_to_offsets(lengths[interior_indices])
        )
        encoded_pieces[interior_indices] = pack_binary_array(
            token_ids, piece_offsets
        ).to_numpy(zero_copy_only=False)
        encoded_pieces[edge_indices] = pack_binary_array(
            *self._ask(pieces[edge_indices])
        ).to_numpy(zero_copy_only=False)

        if len(self._known) < MAX_CACHED_PIECES:
            should_cache = is_cache_miss & (lengths <= _MAX_CACHED_PIECE_BYTES)
            self._known.update(zip(pieces[should_cache], encoded_pieces[should_cache]))
        return encoded_pieces

    def _ask(self, texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        token_ids = [
            np.array(encode([text.decode()])[0].ids, np.int32) for text in texts
        ]
        lengths = np.fromiter(map(len, token_ids), np.int64)
        return np.concatenate([np.empty(0, np.int32), *token_ids]), lengths_to_offsets(
            lengths
        )


def _splits_after_words(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and not getattr(tokenizer.model, "dropout", None)
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
        and all(re.fullmatch("[!-~]+", token.content) for token in added_tokens)
        and not any(token.lstrip or token.rstrip for token in added_tokens)
    )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return one encoder per worker process, so its cache is reused across tasks."""
    return Encoder(definition)
