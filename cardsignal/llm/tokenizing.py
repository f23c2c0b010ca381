"""Tokenize text with a ``tokenizers`` file, caching words so cost scales with distinct words."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cardsignal.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    to_byte_buffer,
    concat_ranges,
)

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
REMEMBERED_BYTES = 48 << 20
CHUNKS_PER_CALL = 256

# Chunking is disabled for any tokenizer that encodes this text differently when it is chunked.
PROBE_TEXT = "It's one, of the  two.\nA.B.,c d \n\n e... 12.5,x ?!\nÉté ß\n'll -\n\tz, 'd . the end.\n"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}")
    return os.path.join(folder, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer file so that executors do not need a local copy."""
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def get_encoder(shared: Broadcast) -> "Encoder":
    """Return the encoder for a broadcast tokenizer, cached per process and reused across tasks."""
    cache = shared.value
    if "encoder" not in cache:
        cache["encoder"] = Encoder(cache["definition"])
    return cache["encoder"]


class Encoder:
    """Caching encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``.

    Texts are split into chunks at boundaries that no token spans. Only cache misses are sent to the
    tokenizer; ids for the other chunks come from a size-bounded cache.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._chunks = pa.array([], pa.binary())
        self._ids = np.zeros(0, "<u4")
        self._bounds = np.zeros(1, np.int64)
        self.cuts_texts = self._survives_cutting()

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids of ``texts``, each ending in ``end_id``, and their bounds."""
        data, text_bounds = to_byte_buffer(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self.cuts_texts
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_bounds] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        dict_array = to_binary_array(data, chunk_bounds).dictionary_encode()
        slots = self._remember(dict_array.dictionary)
        codes = dict_array.indices.to_numpy()
        sizes = (self._bounds[slots + 1] - self._bounds[slots])[codes]
        ids = self._ids[concat_ranges(self._bounds[slots][codes], sizes)]
        bounds = sizes_to_bounds(sizes)[np.searchsorted(chunk_bounds, text_bounds)]
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _remember(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache slot of each distinct chunk, tokenizing and caching any misses."""
        if self._chunks.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent chunks tend to be seen early.
            n_kept = len(self._chunks) // 2
            self._chunks, self._bounds = (
                self._chunks[:n_kept],
                self._bounds[: n_kept + 1],
            )
            self._ids = self._ids[: self._bounds[-1]]
        match_indices = pc.index_in(self._chunks, chunks).fill_null(-1).to_numpy()
        slots = np.full(len(chunks), -1)
        slots[match_indices[match_indices >= 0]] = np.flatnonzero(match_indices >= 0)
        misses = chunks.filter(slots < 0)
        slots[slots < 0] = len(self._chunks) + np.arange(len(misses))
        ids, sizes = self._tokenize(misses)
        self._chunks = pa.concat_arrays([self._chunks, misses])
        self._bounds = np.concatenate(
            [self._bounds[:-1], len(self._ids) + sizes_to_bounds(sizes)]
        )
        self._ids = np.concatenate([self._ids, np.array(ids, "<u4")])
        return slots

    def _tokenize(self, chunks: pa.Array) -> tuple[list[int], list[int]]:
        """Tokenize chunks independently; return the concatenated ids and per-chunk token counts."""
        texts = [
            chunk.decode(errors="replace")
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        ids, sizes = [], []
        for start in range(0, len(texts), CHUNKS_PER_CALL):
            batch = texts[start : start + CHUNKS_PER_CALL]
            encoded = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            sizes += np.bincount(
                np.array(encoded.word_ids, int), minlength=len(batch)
            ).tolist()
        return ids, sizes

    def _survives_cutting(self) -> bool:
        def split_chunks(text: str) -> pa.Array:
            data = np.frombuffer(text.encode(), np.uint8)
            return to_binary_array(data, np.flatnonzero(_find_word_boundaries(data)))

        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        if any(
            token.rstrip or len(split_chunks(f"a{token.content}")) > 1
            for token in added_tokens
        ):
            return False
        expected = self.tokenizer.encode(PROBE_TEXT, add_special_tokens=False)
        return self._tokenize(split_chunks(PROBE_TEXT))[0] == expected.ids


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where UTF-8 text can be split, including both ends.

    Splits are allowed between a visible character and a space or newline, and between an ASCII
    letter and a full stop or comma. All characters from U+00C0 to U+07FF count as visible.
    """
    before, after = data[:-1], data[1:]
    is_visible = (before > 0x20) & (before < 0x7F)
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_letter = ((before | 0x20) >= ord("a")) & ((before | 0x20) <= ord("z"))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible & ((after == ord(" ")) | (after == ord("\n")))
    is_boundary[1:-1] |= is_letter & ((after == ord(".")) | (after == ord(",")))
    return is_boundary
