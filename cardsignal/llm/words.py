"""Tokenize batches of texts into dictionary-encoded words."""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from cardsignal.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    splitmix64,
    concat_ranges,
)

SPACE = ord(" ")


def _build_translation_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps each separator to a space."""
    table = bytearray(bytes(range(256)).lower())
    for separator in separators:
        table[separator] = SPACE
    return bytes(table)


WHITESPACE_TRANSLATION = _build_translation_table(b" \t\n\v\f\r")
PUNCTUATION_TRANSLATION = _build_translation_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


class TokenizedTexts(NamedTuple):
    """The tokens of a batch of texts, stored in flat arrays."""

    codes: np.ndarray  # vocabulary index of each token
    vocabulary: pa.Array
    bounds: np.ndarray  # token offsets delimiting each text
    starts: np.ndarray  # byte offset of each token in the concatenated texts


def tokenize(
    texts: pa.Array, translation: bytes, signs_apart: bool = False
) -> TokenizedTexts:
    """Tokenize ``texts`` using ``WHITESPACE_TRANSLATION`` or ``PUNCTUATION_TRANSLATION``.

    Both tables lowercase A-Z. With ``signs_apart``, each run of ASCII punctuation within a word
    becomes a separate token.
    """
    data, text_bounds = to_byte_buffer(texts)
    translated = np.frombuffer(data.tobytes().translate(translation) + b" ", np.uint8)
    in_token = translated != SPACE
    is_start = in_token & ~np.roll(in_token, 1)
    if signs_apart:
        is_punct = (
            np.frombuffer(
                translated.tobytes().translate(PUNCTUATION_TRANSLATION), np.uint8
            )
            == SPACE
        )
        is_start |= in_token & (is_punct != np.roll(is_punct, 1))
    is_start[text_bounds] = in_token[text_bounds]
    starts = np.flatnonzero(is_start)
    token_bytes = translated[in_token]
    tokens = to_binary_array(
        token_bytes, np.append(np.flatnonzero(is_start[in_token]), len(token_bytes))
    )
    encoded = tokens.dictionary_encode()
    bounds = np.searchsorted(starts, text_bounds)
    return TokenizedTexts(
        encoded.indices.to_numpy(), encoded.dictionary, bounds, starts
    )


def fingerprints(vocabulary: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    words = vocabulary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def chain_hashes(prefix_hashes: np.ndarray, token_hashes: np.ndarray) -> np.ndarray:
    """Combine each prefix hash with the next token's hash to hash the extended sequence."""
    hashes = prefix_hashes >> np.uint64(29)
    hashes ^= prefix_hashes
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes += token_hashes
    return hashes


def hash_shingles(
    token_hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``width``-token shingle and the number of shingles per text.

    A non-empty text with fewer than ``width`` tokens produces a single shingle.
    """
    sizes = np.diff(bounds)
    # Zero-pad after each text so that a short text still fills a whole shingle.
    offsets = bounds[:-1] + width * np.arange(len(sizes))
    padded = np.zeros(len(token_hashes) + width * (len(sizes) + 1), np.uint64)
    padded[concat_ranges(offsets, sizes)] = token_hashes
    hashes = np.zeros(len(padded) - width, np.uint64)
    for step in range(width):
        hashes = chain_hashes(hashes, padded[step : step + len(hashes)])
    counts = np.maximum(sizes - width + 1, np.minimum(sizes, 1))
    return splitmix64(hashes[concat_ranges(offsets, counts)]), counts
