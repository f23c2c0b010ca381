"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

A target n-gram model is trained on the in-domain documents and a background model on the whole
corpus. They share the same vocabulary, order and smoothing, and background counts are scaled to
the size of the target. Neither model is pruned, collected or broadcast; each block of the corpus
looks up only the counts of its own n-grams.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cardsignal.llm.arrays import (
    KeyGrouping,
    splitmix64,
    bounds_to_segment_ids,
    rebatch_by_bytes,
)
from cardsignal.llm.blocks import (
    BLOCK_SCHEMA,
    KeyTotals,
    Block,
    KeyedValues,
    serialize_block,
    map_with_global_totals,
    store_blocks,
)
from cardsignal.llm.corpus import select_texts
from cardsignal.llm.intermediates import IntermediateStore
from cardsignal.llm.words import (
    WHITESPACE_TRANSLATION,
    chain_hashes,
    fingerprints,
    tokenize,
)
from cardsignal.operators.lookup import Lookup

# Broadcast up to this many target ids to avoid shuffling the texts.
MAX_BROADCAST_TARGETS = 1_000_000

# These cannot collide with real words, since the tokenizer splits words at punctuation.
SPECIAL_TOKENS = (b"<unknown>", b"<begin>", b"<end>")
UNKNOWN, BEGIN, END = range(len(SPECIAL_TOKENS))

SCORE_SCHEMA = (
    "doc_id bigint, in_target boolean, n_tokens bigint, n_unknown bigint, "
    "target_bits double, background_bits double, score double"
)


class _CorpusTotals(NamedTuple):
    """Corpus-wide totals that cannot be derived from the counts of a single n-gram."""

    target_tokens: float
    corpus_tokens: float
    target_unknown: float
    corpus_unknown: float
    known_words: float


def cross_entropy_difference(
    docs: DataFrame,
    target_ids: DataFrame,
    order: int = 3,
    min_count: int = 2,
    smoothing: float = 100.0,
) -> DataFrame:
    """Score each document's similarity to the documents whose ``doc_id`` is in ``target_ids``.

    Returns ``doc_id``, ``in_target``, ``n_tokens`` (words plus an end token), ``n_unknown``, the
    mean ``target_bits`` and ``background_bits`` per token, and ``score``, the mean difference of
    the two losses. Lower scores indicate greater similarity to the target.

    Tokenization lowercases A-Z and treats each run of punctuation as a word. The vocabulary holds
    words that occur at least ``min_count`` times in the target; all others map to the unknown
    token. Unigrams use add-one smoothing, and each higher order is interpolated with the one below
    using ``smoothing`` pseudo-counts. Scoring is leave-one-out: a document's own n-grams are
    subtracted from both models, so target membership gives it no advantage.

    A null or empty text is scored on its end token. Every row is counted and scored, including
    duplicates. Rows with a null id are dropped, other columns are ignored, and empty input gives
    empty output. Null and duplicate target ids are ignored. With an empty target, all scores are 0.
    """
    if order < 1 or smoothing <= 0:
        raise ValueError("order and smoothing must be positive")
    target_flags = target_ids.select("doc_id", lit(True).alias("in_target")).distinct()
    flagged = Lookup.of(target_flags, MAX_BROADCAST_TARGETS).attach_to(
        select_texts(docs, "binary"), ["doc_id"]
    )
    texts = flagged.fillna({"in_target": False})
    schema_with_totals = ", ".join(
        [BLOCK_SCHEMA, *(f"{name} double" for name in _CorpusTotals._fields)]
    )
    reducers = [np.add, np.add]
    with IntermediateStore() as store:
        with IntermediateStore() as temp_store:
            raw_blocks = store_blocks(
                temp_store, texts.mapInArrow(_tokenize_batches, BLOCK_SCHEMA)
            )
            replace_rare = partial(_replace_rare_words, min_count=min_count)
            recoded = map_with_global_totals(
                temp_store,
                raw_blocks,
                [_count_words],
                reducers,
                replace_rare,
                schema_with_totals,
            )
            blocks = store_blocks(store, recoded)
        totals_row = blocks.agg(*map(F.sum, _CorpusTotals._fields)).first()
        corpus_totals = _CorpusTotals(*(round(total or 0) for total in totals_row))
        ngram_counters = [
            partial(_count_ngrams, length=length) for length in range(2, order + 1)
        ]
        score_block = partial(_scores, sizes=corpus_totals, smoothing=smoothing)
        scored = map_with_global_totals(
            store, blocks, ngram_counters, reducers, score_block, SCORE_SCHEMA, passes=2
        )
        return store.result(scored)


def _tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_bytes(batches):
        words = tokenize(batch["text"], WHITESPACE_TRANSLATION, signs_apart=True)
        boundary_positions = np.c_[words.bounds[:-1], words.bounds[1:]].ravel()
        block = {
            "doc_id": batch["doc_id"].to_numpy(),
            "in_target": batch["in_target"].to_numpy(zero_copy_only=False),
            "words": fingerprints(
                pa.concat_arrays([pa.array(SPECIAL_TOKENS), words.vocabulary])
            ),
            "codes": np.insert(
                words.codes + len(SPECIAL_TOKENS),
                boundary_positions,
                [BEGIN, END] * batch.num_rows,
            ),
            "bounds": words.bounds + 2 * np.arange(len(words.bounds)),
        }
        yield serialize_block(block, len(block["words"]))


def _target_token_mask(block: Block) -> np.ndarray:
    return np.repeat(block["in_target"], np.diff(block["bounds"]))


def _count_words(block: Block) -> KeyedValues:
    """Count each word's occurrences in the block's target documents and in all its documents."""
    code_arrays = (block["codes"][_target_token_mask(block)], block["codes"])
    return KeyedValues(
        block["words"],
        [np.bincount(codes, minlength=len(block["words"])) for codes in code_arrays],
    )


def _replace_rare_words(
    block: Block, key_totals: Iterator[KeyTotals], min_count: int
) -> pa.RecordBatch:
    """Map rare words to ``UNKNOWN``; attach global word counts and the block's partial totals."""
    local_counts, global_counts = next(key_totals)
    is_word = np.arange(len(block["words"])) >= len(SPECIAL_TOKENS)
    in_vocab = ~is_word | (global_counts[0] >= min_count)
    codes = np.where(in_vocab, np.cumsum(in_vocab) - 1, UNKNOWN).astype(np.int32)[
        block["codes"]
    ]
    n_tokens = [counts.sum() - counts[BEGIN] for counts in local_counts.values]
    n_unknown = [counts[~in_vocab].sum() for counts in local_counts.values]
    # Weight each word by this block's share of its occurrences, so it sums to 1 across all blocks.
    known_words = (
        local_counts.values[1][in_vocab & is_word]
        / global_counts[1][in_vocab & is_word]
    ).sum()
    partial_totals = _CorpusTotals(*map(float, (*n_tokens, *n_unknown, known_words)))
    updates = {
        "words": block["words"][in_vocab],
        "counts": np.array(global_counts)[:, in_vocab],
        "codes": codes,
    }
    return serialize_block(block | updates, len(codes), **partial_totals._asdict())


def _count_ngrams(block: Block, length: int) -> KeyedValues:
    """Emit a count for the n-gram ending at each token, left-padding documents with ``BEGIN``."""
    tokens = block["words"][block["codes"]]
    keys, doc_starts = tokens, block["bounds"][:-1]
    for _ in range(length - 1):
        history = np.roll(keys, 1)
        history[doc_starts] = keys[doc_starts]
        keys = chain_hashes(history, tokens)
    return KeyedValues(keys, [_target_token_mask(block), np.ones(len(keys), np.int8)])


def _scores(
    block: Block,
    key_totals: Iterator[KeyTotals],
    sizes: _CorpusTotals,
    smoothing: float,
) -> pa.RecordBatch:
    """Score a block. Arrays have one row for the target model and one for the background model."""
    doc_starts = block["bounds"][:-1]
    n_tokens = np.diff(block["bounds"]) - 1
    doc_idx = bounds_to_segment_ids(block["bounds"])
    in_model = np.array([_target_token_mask(block), np.ones(len(doc_idx), bool)])
    scale = np.array([[1.0], [sizes.target_tokens / sizes.corpus_tokens]])
    word_counts = block["counts"].copy()
    word_counts[:, UNKNOWN] = sizes.target_unknown, sizes.corpus_unknown
    unigrams = block["words"][block["codes"]], word_counts[:, block["codes"]]
    salts = splitmix64(np.arange(len(doc_starts), dtype=np.uint64))[doc_idx]

    vocab_size = sizes.known_words + len((UNKNOWN, END))
    probs, prior_weight = 1 / vocab_size, vocab_size
    total_tokens = np.array([[sizes.target_tokens], [sizes.corpus_tokens]])
    history_counts = (total_tokens - in_model * n_tokens[doc_idx]) * scale
    for keys, totals in chain(
        [unigrams], ((ngrams.keys, totals) for ngrams, totals in key_totals)
    ):
        doc_ngrams = KeyGrouping(keys + salts)
        counts = (totals - in_model * doc_ngrams.spread(doc_ngrams.sizes)) * scale
        probs = (counts + prior_weight * probs) / (history_counts + prior_weight)
        history_counts = np.roll(counts, 1, axis=1)
        prior_weight = smoothing
    losses = -np.log2(probs)
    losses[:, doc_starts] = 0

    target_bits, background_bits = (
        np.add.reduceat(losses, doc_starts, axis=1) / n_tokens
    )
    return pa.record_batch(
        {
            "doc_id": block["doc_id"],
            "in_target": block["in_target"],
            "n_tokens": n_tokens,
            "n_unknown": np.add.reduceat(
                block["codes"] == UNKNOWN, doc_starts, dtype=np.int64
            ),
            "target_bits": target_bits,
            "background_bits": background_bits,
            "score": np.add.reduceat(losses[0] - losses[1], doc_starts) / n_tokens,
        }
    )
