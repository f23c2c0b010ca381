"""Distinguish random tokens from source code identifiers using built-in Spark functions.

Short identifiers often pass every randomness test, so passing does not show that a token is a key.
This module tests the opposite null hypothesis: that the token is an identifier.
"""

import math
from string import ascii_lowercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    least,
    length,
    lit,
    log2,
    lower,
    map_from_arrays,
    split,
    transform,
    when,
)

from cardsignal.functions.literals import array_literal_sql
from cardsignal.llm.randomness import (
    ENCODINGS,
    SYMBOL_CLASSES,
    apply_benjamini_hochberg,
    sum_adjacent_pairs,
)

# English letter frequencies for a to z, per thousand.
LETTER_FREQUENCIES = (
    82,
    15,
    28,
    43,
    127,
    22,
    20,
    61,
    70,
    2,
    8,
    40,
    24,
    67,
    75,
    19,
    1,
    60,
    63,
    91,
    28,
    10,
    24,
    2,
    20,
    1,
)

# Transition probabilities between ``SYMBOL_CLASSES`` in an identifier. Rows are the previous class:
# digit, uppercase, lowercase and punctuation. The initial state is punctuation.
CLASS_TRANSITIONS = (
    (0.50, 0.20, 0.12, 0.18),
    (0.03, 0.30, 0.62, 0.05),
    (0.02, 0.11, 0.80, 0.07),
    (0.10, 0.25, 0.60, 0.05),
)


def add_name_p_values(tokens: DataFrame) -> DataFrame:
    """Add ``p_name``, an upper bound on the probability that an identifier looks this random.

    It is the likelihood ratio of ``token`` as an identifier to ``token`` as a uniform draw from its
    ``encoding``, which is a valid p-value by Markov's inequality. Tokens with no lowercase letters
    are lowercased first.
    """
    token = col("token")
    normalized = when(token.rlike("[a-z]"), token).otherwise(lower(token))
    codes = transform(
        split(concat(lit("_"), normalized), ""), lambda char: F.ascii(char)
    )
    symbols = [chr(code) for code in range(128)]
    classes = expr(array_literal_sql(map(_symbol_class_index, symbols), "int"))
    surprisals = [
        [_surprisal_bits(row, symbol) for symbol in symbols]
        for row in CLASS_TRANSITIONS
    ]
    bits = expr(array_literal_sql(surprisals, "array<double>"))
    name_bits = sum_adjacent_pairs(
        codes, lambda prev_code, code: bits[classes[prev_code]][code]
    )
    alphabet_sizes = map_from_arrays(
        lit(list(ENCODINGS)), lit(list(map(len, ENCODINGS.values())))
    )
    key_bits = length(token) * log2(alphabet_sizes[col("encoding")])
    return tokens.withColumn(
        "p_name", F.pow(2.0, least(key_bits - name_bits, lit(0.0)))
    )


def drop_names(tokens: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Keep the tokens whose ``p_name`` rejects the hypothesis that they are identifiers.

    The expected fraction of identifiers among the kept tokens is at most ``false_discovery_rate``.
    """
    flagged = apply_benjamini_hochberg(tokens, "p_name", false_discovery_rate)
    return flagged.filter("is_discovery").drop("is_discovery")


def _symbol_class_index(symbol: str) -> int:
    """Return the index of a symbol's class. Non-alphanumeric symbols count as punctuation."""
    matches = (
        index for index, symbols in enumerate(SYMBOL_CLASSES) if symbol in symbols
    )
    return next(matches, len(SYMBOL_CLASSES) - 1)


def _surprisal_bits(transitions: tuple[float, ...], symbol: str) -> float:
    """Return the surprisal of ``symbol`` in an identifier, given the class ``transitions``."""
    emission_prob = 1 / len(SYMBOL_CLASSES[_symbol_class_index(symbol)])
    if symbol.isalpha():
        emission_prob = LETTER_FREQUENCIES[ascii_lowercase.index(symbol.lower())] / sum(
            LETTER_FREQUENCIES
        )
    return -math.log2(transitions[_symbol_class_index(symbol)] * emission_prob)
