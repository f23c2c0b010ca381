"""Distinguish machine-generated random tokens from words, names and paths using Spark built-ins.

The null hypothesis is that a token was drawn uniformly from the alphabet of its encoding. A token
for which the tests do not reject this hypothesis may be a secret key.
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    cbrt,
    coalesce,
    col,
    desc,
    exp,
    expr,
    floor,
    greatest,
    inline,
    instr,
    least,
    lit,
    log2,
    replace,
    signum,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
    zip_with,
)

# Ordered by alphabet size. A token's encoding is the first one that contains all of its symbols.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper-case hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper-case base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}
SYMBOL_CLASSES = (digits, ascii_uppercase, ascii_lowercase, "+/-_")

# Matches plain words and plain numbers, which are not treated as encoded.
UNENCODED_PATTERN = r"^(?:[A-Z]?[a-z+/_-]*|[A-Z+/_-]*|[0-9+/_-]*)$"

P_VALUE_COLUMNS = ("p_symbols", "p_classes", "p_runs", "p_serial")

# P-values are clamped to the floor and rounded up to a log-scale grid with this many steps per
# halving.
STEPS_PER_HALVING = 8
P_VALUE_FLOOR = 2.0**-64


def add_randomness_p_values(tokens: DataFrame) -> DataFrame:
    """Add ``encoding``, the ``P_VALUE_COLUMNS`` and a combined ``p_value`` for each ``token``.

    Rows whose token has no recognized encoding are dropped. Two chi-squared tests check that
    symbols and symbol classes are uniformly used. The runs test counts transitions between the two
    halves of the alphabet, and the serial test measures the correlation of adjacent symbols. The
    tests are not independent, so they are combined with the Bonferroni correction.
    """
    token = col("token")
    alphabet = col("alphabet")
    codes = col("codes")
    encoding_candidates = [
        when(
            translate(token, symbols, "") == "",
            struct(lit(name).alias("encoding"), lit(symbols).alias("alphabet")),
        )
        for name, symbols in ENCODINGS.items()
    ]
    length = F.length(token).cast("double")
    alphabet_size = F.length(alphabet).cast("double")
    encoded_df = (
        tokens.filter(~token.rlike(UNENCODED_PATTERN))
        .select("*", inline(array_compact(array(coalesce(*encoding_candidates)))))
        .withColumn(
            "codes", transform(split(token, ""), lambda s: instr(alphabet, s) - 1)
        )
    )
    p_values_df = encoded_df.withColumns(
        {
            "p_symbols": _symbol_frequency_test(token, alphabet, length, alphabet_size),
            "p_classes": _class_frequency_test(token, alphabet, length, alphabet_size),
            "p_runs": _runs_test(codes, length, alphabet_size),
            "p_serial": _serial_correlation_test(codes, length, alphabet_size),
        }
    )
    combined_p_value = least(lit(1.0), len(P_VALUE_COLUMNS) * least(*P_VALUE_COLUMNS))
    return p_values_df.withColumn("p_value", combined_p_value).drop("alphabet", "codes")


def filter_random_tokens(
    p_values_df: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Drop tokens whose ``p_value`` rejects the null hypothesis of randomness.

    The expected fraction of random tokens among those dropped is at most ``false_discovery_rate``.
    """
    flagged_df = apply_benjamini_hochberg(p_values_df, "p_value", false_discovery_rate)
    return flagged_df.filter("NOT is_discovery").drop("is_discovery")


def apply_benjamini_hochberg(
    p_values_df: DataFrame, p_value_col: str, false_discovery_rate: float
) -> DataFrame:
    """Add ``is_discovery``, true where the Benjamini-Hochberg procedure rejects the null hypothesis.

    The procedure runs separately for each power-of-two bucket of ``token`` length: long tokens are
    rejected easily, and those rejections must not relax the threshold for short ones. Only a
    histogram of ``p_value_col`` is ranked, which avoids sorting the corpus.
    """
    clamped_p_value = greatest(p_value_col, lit(P_VALUE_FLOOR))
    binned_df = p_values_df.withColumns(
        {
            "length_class": floor(log2(F.length("token"))),
            "grade": floor(-STEPS_PER_HALVING * log2(clamped_p_value)),
        }
    )
    length_window = Window.partitionBy("length_class")
    rank_fraction = F.sum("count").over(length_window.orderBy(desc("grade"))) / F.sum(
        "count"
    ).over(length_window)
    thresholds_df = (
        binned_df.groupBy("length_class", "grade")
        .count()
        .withColumn("allowed", false_discovery_rate * rank_fraction)
        .filter(F.pow(2.0, -col("grade") / STEPS_PER_HALVING) <= col("allowed"))
        .groupBy("length_class")
        .agg(F.min("grade").alias("bar"))
    )
    # Safe to broadcast: there is one threshold per power of two, so at most 31 rows.
    joined_df = binned_df.join(broadcast(thresholds_df), "length_class", "left")
    return joined_df.select(
        *p_values_df.columns, expr("coalesce(grade >= bar, false) AS is_discovery")
    )


def _symbol_frequency_test(
    token: Column, alphabet: Column, length: Column, alphabet_size: Column
) -> Column:
    """Return the p-value of Pearson's chi-squared test on individual symbol frequencies.

    Most symbols have an expected count below one, which skews the statistic. It is therefore
    compared with a chi-squared distribution matched to its exact first three moments at this length.
    """
    sum_of_squares = aggregate(
        split(alphabet, ""),
        lit(0.0),
        lambda acc, symbol: acc + F.pow(length - F.length(replace(token, symbol)), 2),
    )
    mean = alphabet_size - 1
    variance = 2 * mean * (1 - 1 / length)
    third_moment = (
        4
        * mean
        * (2 + (alphabet_size - 8) / length - (alphabet_size - 6) / (length * length))
    )
    dof = 8 * F.pow(variance, 3) / F.pow(third_moment, 2)
    z_score = (alphabet_size / length * sum_of_squares - length - mean) / sqrt(variance)
    return _chi_squared_tail(dof + z_score * sqrt(2 * dof), dof)


def _class_frequency_test(
    token: Column, alphabet: Column, length: Column, alphabet_size: Column
) -> Column:
    """Return the p-value of Pearson's test on digit, uppercase, lowercase and punctuation counts."""
    statistic, dof = lit(0.0), lit(-1.0)
    for symbols in SYMBOL_CLASSES:
        expected = (
            length
            * (alphabet_size - F.length(translate(alphabet, symbols, "")))
            / alphabet_size
        )
        observed = length - F.length(translate(token, symbols, ""))
        statistic += coalesce(
            try_divide(F.pow(observed - expected, 2), expected), lit(0.0)
        )
        dof += signum(expected)
    return _chi_squared_tail(statistic, dof)


def _runs_test(codes: Column, length: Column, alphabet_size: Column) -> Column:
    transitions = sum_adjacent_pairs(
        codes,
        lambda a, b: ((2 * a < alphabet_size) != (2 * b < alphabet_size)).cast("int"),
    )
    return 2 * _normal_tail(F.abs(2 * transitions - (length - 1)) / sqrt(length - 1))


def _serial_correlation_test(
    codes: Column, length: Column, alphabet_size: Column
) -> Column:
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    sum_of_products = sum_adjacent_pairs(codes, lambda a, b: (a - mean) * (b - mean))
    return 2 * _normal_tail(F.abs(sum_of_products) / variance / sqrt(length - 1))


def sum_adjacent_pairs(codes: Column, pair_fn) -> Column:
    """Sum ``pair_fn`` over all pairs of adjacent codes."""
    n_pairs = size(codes) - 1
    terms = zip_with(F.slice(codes, 1, n_pairs), F.slice(codes, 2, n_pairs), pair_fn)
    return aggregate(terms, lit(0.0), lambda acc, x: acc + x)


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper tail with the Wilson-Hilferty (1931) cube-root transform."""
    variance = 2 / (9 * dof)
    return _normal_tail((cbrt(statistic / dof) - 1 + variance) / sqrt(variance))


def _normal_tail(z_score: Column) -> Column:
    """Approximate the standard normal upper tail to within 0.3% (Borjesson and Sundberg, 1979)."""

    def upper_tail(z: Column) -> Column:
        density = exp(-z * z / 2) / math.sqrt(2 * math.pi)
        tail_probability = density / (0.661 * F.abs(z) + 0.339 * sqrt(z * z + 5.51))
        return when(z >= 0, tail_probability).otherwise(1 - tail_probability)

    # Bind the z-score to a lambda argument so it is evaluated once, however often it is referenced.
    return transform(array(z_score), upper_tail)[0]
