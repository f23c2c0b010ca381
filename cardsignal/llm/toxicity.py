"""Toxicity scoring based on fuzzy lexicon matches, weighted by their surrounding context."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

from cardsignal.llm.arrays import to_byte_buffer, segment_ids_at, rebatch_by_bytes
from cardsignal.llm.corpus import drop_null_ids
from cardsignal.llm.lexicon import NO_MATCH, Trie, lexicon_edit_distances
from cardsignal.llm.words import PUNCTUATION_TRANSLATION, TokenizedTexts, tokenize

# Common English insults that seed the lexicon before it is trained on labels.
SEED_TOXIC_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dickhead",
    "dumbass",
    "idiot",
    "imbecile",
    "jackass",
    "loser",
    "moron",
    "scumbag",
    "shithead",
    "stupid",
)
# Harmless English words at edit distance 1 from a seed term.
SEED_HARMLESS_TERMS = (
    "batch",
    "birch",
    "boron",
    "botch",
    "bustard",
    "butch",
    "closer",
    "cretan",
    "ditch",
    "hitch",
    "idiom",
    "itch",
    "laser",
    "loner",
    "looser",
    "lose",
    "loses",
    "lover",
    "lower",
    "maroon",
    "mormon",
    "morn",
    "pitch",
    "poser",
    "witch",
)
# Cue words that indicate reported speech or direct address to the reader.
REPORTED_SPEECH_WORDS = (
    "called",
    "calling",
    "insult",
    "phrase",
    "quote",
    "quoted",
    "reported",
    "said",
    "says",
    "shouted",
    "slur",
    "term",
    "word",
    "wrote",
    "nannte",
    "sagte",
    "traité",
    "dijo",
    "llamó",
)
SECOND_PERSON_WORDS = (
    "you",
    "your",
    "yourself",
    "bist",
    "dich",
    "toi",
    "vous",
    "tú",
    "usted",
)

# Number of tokens on each side of a match to search for cue words and quotation marks.
CUE_WINDOW = 5
QUOTE_WINDOW = 30

# Multipliers on a match's base weight of 1, applied per edit and per context signal.
PER_EDIT = 0.6
QUOTED = 0.2
REPORTED = 0.5
ADDRESSED = 1.5


@dataclass(frozen=True)
class ToxicityModel:
    """A toxic lexicon, an allowlist of fuzzy-match false positives, and the scoring weights.

    The weights are the intercept and the coefficients for total abuse and abuse density.
    """

    terms: tuple[str, ...] = SEED_TOXIC_TERMS
    harmless: tuple[str, ...] = SEED_HARMLESS_TERMS
    weights: tuple[float, ...] = (-3.0, 3.0, 1.5)


class TermMatches(NamedTuple):
    """Lexicon matches in a batch of texts, with one array element per occurrence."""

    text: np.ndarray
    spelling: pa.Array
    edits: np.ndarray
    weight: np.ndarray


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that ``text`` is toxic, based only on the full, untruncated text.

    Null and empty texts get the same score as any text with no matches. As a column expression, it
    preserves duplicate rows, reads no other columns, and adds no rows to an empty DataFrame.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = [
            extract_features(batch, model) for batch in split_into_batches(texts)
        ]
        logits = np.concatenate(
            [np.zeros(0), *(matrix @ model.weights for matrix in features)]
        )
        return pa.array(logistic(logits))

    return score(sanitize_text(text))


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows of ``docs`` that score strictly below ``threshold``, unchanged.

    Rows, including duplicates, are scored independently without a shuffle. Rows with a null id are
    dropped, other columns pass through regardless of name, and empty input gives empty output.
    """
    return drop_null_ids(docs).filter(toxicity_score(col("text"), model) < threshold)


def sanitize_text(text: Column) -> Column:
    """Coerce ``text`` to valid UTF-8, replacing nulls with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def split_into_batches(texts: pa.Array) -> Iterator[pa.Array]:
    """Split ``texts`` into batches of bounded byte size."""
    return (
        batch["text"]
        for batch in rebatch_by_bytes(pa.table({"text": texts}).to_batches())
    )


def logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def normalize_and_tokenize(texts: pa.Array) -> tuple[pa.Array, TokenizedTexts]:
    """Lowercase and normalize quotes and Unicode punctuation; return the texts and their tokens."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), "[“”„«»]", '"')
    normalized = pc.replace_substring_regex(
        normalized, r"[\x{80}-\x{BF}\x{2000}-\x{206F}]", " "
    )
    tokens = tokenize(normalized, PUNCTUATION_TRANSLATION)
    return normalized, tokens._replace(vocabulary=tokens.vocabulary.cast(pa.string()))


def extract_features(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Return one row per text: a constant 1, log1p(total abuse) and log1p(abuse per 100 tokens)."""
    normalized, tokens = normalize_and_tokenize(texts)
    matches = find_term_matches(normalized, tokens, model)
    # Dampen repeats of one word (e.g. a duplicated line): they are weaker evidence than distinct words.
    spelling_ids = matches.spelling.dictionary_encode().indices.to_numpy()
    pair_keys, pair_ids = np.unique(
        matches.text << 32 | spelling_ids, return_inverse=True
    )
    spelling_scores = np.bincount(pair_ids, matches.weight) / np.sqrt(
        np.bincount(pair_ids)
    )
    abuse = np.bincount(pair_keys >> 32, spelling_scores, len(texts))
    # Smooth the denominator so that very short texts do not get an extreme density.
    density = 100 * abuse / (np.diff(tokens.bounds) + 20)
    return np.c_[np.ones(len(texts)), np.log1p(abuse), np.log1p(density)]


def find_term_matches(
    normalized: pa.Array, tokens: TokenizedTexts, model: ToxicityModel
) -> TermMatches:
    """Find lexicon matches in ``normalize_and_tokenize`` output, weighted by edits and context."""
    edits = lexicon_edit_distances(tokens.vocabulary, Trie.of(model.terms))
    edits[(edits > 0) & _vocabulary_mask(tokens, model.harmless)] = NO_MATCH
    positions = np.flatnonzero((edits != NO_MATCH)[tokens.codes])
    codes = tokens.codes[positions]
    weights = PER_EDIT ** edits[codes] * _context_weights(normalized, tokens, positions)
    return TermMatches(
        segment_ids_at(tokens.bounds, positions),
        tokens.vocabulary.take(codes),
        edits[codes],
        weights,
    )


def _vocabulary_mask(tokens: TokenizedTexts, words: tuple[str, ...]) -> np.ndarray:
    return pc.is_in(tokens.vocabulary, pa.array(words, pa.string())).to_numpy(
        zero_copy_only=False
    )


def _context_weights(
    normalized: pa.Array, tokens: TokenizedTexts, positions: np.ndarray
) -> np.ndarray:
    """Weight the tokens at ``positions`` for quoting, reported speech and direct address.

    Context windows never cross a line boundary.
    """
    data, text_bounds = to_byte_buffer(normalized)
    line_bounds = np.union1d(text_bounds, np.flatnonzero(data == ord("\n")) + 1)
    line_ids = segment_ids_at(line_bounds, tokens.starts[positions])
    line_start = line_bounds[line_ids]
    line_end = line_bounds[line_ids + 1]
    first_token, stop_token = np.searchsorted(tokens.starts, [line_start, line_end])

    def window_bounds(before: int, after: int) -> np.ndarray:
        return np.clip(
            [positions - before, positions + after + 1], first_token, stop_token
        )

    def contains_cue(cues: tuple[str, ...], bounds: np.ndarray) -> np.ndarray:
        start, stop = np.searchsorted(
            np.flatnonzero(_vocabulary_mask(tokens, cues)[tokens.codes]), bounds
        )
        return start < stop

    # A token is quoted if it follows an odd number of quotes on its line and the quote closes nearby.
    quote_offsets = np.flatnonzero(data == ord('"'))
    quotes_before = np.searchsorted(quote_offsets, tokens.starts[positions])
    token_after_quote = np.r_[
        -np.inf, np.searchsorted(tokens.starts, quote_offsets), np.inf
    ]
    is_quoted = (quotes_before - np.searchsorted(quote_offsets, line_start)) % 2 == 1
    is_quoted &= quotes_before < np.searchsorted(quote_offsets, line_end)
    max_quote_distance = np.maximum(
        positions - token_after_quote[quotes_before],
        token_after_quote[quotes_before + 1] - positions,
    )
    is_quoted &= max_quote_distance <= QUOTE_WINDOW
    is_quoted |= data[line_start] == ord(">")

    is_reported = contains_cue(REPORTED_SPEECH_WORDS, window_bounds(CUE_WINDOW, 0))
    is_addressed = (
        contains_cue(SECOND_PERSON_WORDS, window_bounds(CUE_WINDOW, CUE_WINDOW))
        & ~is_quoted
    )
    return QUOTED**is_quoted * REPORTED**is_reported * ADDRESSED**is_addressed
