"""Seeded folds, permutations and samples that are independent of partitioning and row order."""

import math
import random
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    collect_list,
    expr,
    floor,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from cardsignal.functions.literals import array_literal_sql
from cardsignal.operators.ranking import (
    ordered_rank,
    row_at,
    find_rows_at_ranks,
    seeded_hash,
    shuffled_rank,
)

FOLDS = 11
STRATIFIED_FOLDS = 5
FOLD_SEED = 326
PERMUTATION_SEED = 47

# Gradients get 256 buckets per power of two, clamped to cover zero and NaN; hashes get 4,096 total.
_GRADIENT_BUCKET = "floor(256 * log2(least(greatest(abs(gradient), 1e-300D), 1e300D)))"
_DRAW_BUCKET = "shiftright(draw, 52)"


@dataclass(frozen=True)
class GradientRates:
    """Fractions of all rows to keep for their large gradient and to sample from the remainder."""

    top: float = 0.9064148448434349
    other: float = 0.0721768246018207

    def __post_init__(self):
        if self.top < 0 or self.other <= 0 or round(self.top + self.other, 12) > 1:
            raise ValueError("the rates must be positive and add up to at most 1")

    @property
    def other_weight(self) -> float:
        """The weight that scales the sampled rows up to represent all non-top rows."""
        return (1 - self.top) / self.other

    def counts(self, size: int) -> tuple[int, int]:
        """Return the number of non-top rows out of ``size``, and how many of them to sample."""
        return size - math.floor(size * self.top), math.floor(size * self.other)


class GradientSampleSpec(NamedTuple):
    """A sample's row filter (``members``), gradient expression, input row count and seed."""

    members: Column
    gradient: Column
    size: int
    seed: int | str


def assign_folds(
    rows: DataFrame,
    key: str,
    folds: int = FOLDS,
    seed: int = FOLD_SEED,
    stratify_by: str | None = None,
    only_where: str = "true",
) -> DataFrame:
    """Assign a random ``fold`` from 1 to ``folds``; fold sizes differ by at most one row.

    With ``stratify_by``, the size guarantee applies within each stratum. Rows that fail the SQL
    predicate ``only_where`` are excluded from the assignment and get a null fold.
    """
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    if len(rows.filter(only_where).select(key).take(folds)) < folds:
        raise ValueError(f"cannot make {folds} folds from fewer than {folds} rows")
    group_cols = ["_takes_part", stratify_by] if stratify_by else ["_takes_part"]
    ranked = shuffled_rank(
        rows.withColumn("_takes_part", expr(only_where)), key, seed, group_cols
    )
    fold = expr(f"if(_takes_part, int((rank - 1) % {folds} + 1), NULL)")
    return ranked.withColumn("fold", fold).drop("rank", "group_size", "_takes_part")


def is_sampled(key: str, share: float, seed: int | str) -> Column:
    """Return a predicate that samples about ``share`` of the rows by hashing ``key``."""
    return (seeded_hash(key, seed) / 2.0**64 + 0.5) <= share


def permute_column(
    rows: DataFrame, key: str, column: str, seed: int | str = PERMUTATION_SEED
) -> DataFrame:
    """Return ``key``, ``column`` and ``shuffled_<column>``, a random permutation of its values."""
    projected = rows.select(key, column)
    target_rows = shuffled_rank(projected, key, f"{seed}:receive")
    source_rows = shuffled_rank(projected, key, f"{seed}:give")
    permuted = source_rows.select("rank", col(column).alias(f"shuffled_{column}"))
    return target_rows.join(permuted, "rank").drop("rank", "group_size")


def permute_repeatedly(
    rows: DataFrame,
    key: str,
    column: str,
    runs: Sequence[int],
    seed: int = PERMUTATION_SEED,
) -> DataFrame:
    """Return ``key`` and a ``shuffled`` array with one permuted value of ``column`` per run.

    Source and target rows are each ranked randomly once. Each run then maps source to target ranks
    with its own stride and offset, so its permutation does not depend on the other runs requested.
    """
    projected = rows.select(key, column)
    size = max(projected.count(), 1)
    affine_params = []
    for run in runs:
        rng, stride = random.Random(f"{seed}:{run}"), 0
        while math.gcd(stride, size) != 1:
            stride = rng.randrange(min(size, 2**62 // size))
        affine_params.append([stride, rng.randrange(size)])
    permuted = (
        shuffled_rank(projected, key, f"{seed}:give")
        .selectExpr(
            "*",
            f"posexplode({array_literal_sql(affine_params, 'array<bigint>')}) AS (slot, pairing)",
        )
        .groupBy(expr(f"(rank * pairing[0] + pairing[1]) % {size} + 1 AS rank"))
        .agg(sort_array(collect_list(struct("slot", column)))[column].alias("shuffled"))
    )
    return (
        shuffled_rank(projected, key, f"{seed}:receive")
        .join(permuted, "rank")
        .select(key, "shuffled")
    )


def sample_by_gradient(
    rows: DataFrame,
    key: str,
    by: Sequence[str] = (),
    rates: GradientRates = GradientRates(),
    seed: int | str = 0,
) -> DataFrame:
    """Add ``is_top`` and ``weight`` for gradient-based one-side sampling (GOSS; Ke et al., 2017).

    In each group, the rows with the largest absolute ``gradient`` get weight 1. A random sample of
    the others is upweighted to represent all of them, and the remaining rows get weight 0.
    """
    ranked = ordered_rank(rows, [F.abs("gradient").desc(), col(key)], by)
    flagged = ranked.withColumns(
        {
            "is_top": col("rank") <= floor(col("group_size") * rates.top),
            "_draws": floor(col("group_size") * rates.other),
        }
    ).drop("rank", "group_size")
    top_rows = flagged.filter("is_top").withColumn("weight", lit(1.0))
    weight = when(col("rank") <= col("_draws"), rates.other_weight).otherwise(0.0)
    other_rows = shuffled_rank(flagged.filter("NOT is_top"), key, seed, by).withColumn(
        "weight", weight
    )
    return top_rows.unionByName(other_rows.drop("rank", "group_size")).drop("_draws")


def gradient_weight(
    rows: DataFrame, key: str, size: int, rates: GradientRates, seed: int | str
) -> Column:
    """Return the ``sample_by_gradient`` weight as an expression, for one group of ``size`` rows.

    Only the two cutoff rows are looked up, which avoids shuffling wide rows.
    """
    num_other, num_sampled = rates.counts(size)
    if num_other == 0:
        return lit(1.0)
    magnitude = F.abs("gradient")
    key_hash = seeded_hash(key, seed)
    tiebreaker = col(key)
    projected = rows.select("gradient", key_hash.alias("draw"), key)

    gradient_cutoff = row_at(projected, magnitude, tiebreaker.desc(), num_other, size)
    is_top = _exceeds_gradient_cutoff(
        lit(abs(gradient_cutoff.gradient)), lit(gradient_cutoff[key]), key
    )
    if num_sampled == 0:
        return is_top.cast("double")
    if num_sampled >= num_other:
        return when(is_top, 1.0).otherwise(rates.other_weight)

    other_rows = projected.filter(~is_top)
    # Rank from the nearer end, which usually finds the cutoff without a quantile sketch.
    if 2 * num_sampled > num_other:
        sample_cutoff = row_at(
            other_rows,
            bitwise_not(key_hash),
            tiebreaker.desc(),
            num_other - num_sampled + 1,
            num_other,
        )
    else:
        sample_cutoff = row_at(other_rows, key_hash, tiebreaker, num_sampled, num_other)
    in_sample = _is_within_sample_cutoff(sample_cutoff, key, seed)
    return when(is_top, 1.0).when(in_sample, rates.other_weight).otherwise(0.0)


def gradient_weights(
    rows: DataFrame, key: str, specs: Sequence[GradientSampleSpec], rates: GradientRates
) -> list[Column]:
    """Return the ``gradient_weight`` expression for each of ``specs``, using four shared passes."""
    tiebreaker = col(key)
    counts = [rates.counts(spec.size) for spec in specs]
    if len(specs) < 2 or not all(num_other for num_other, _num_sampled in counts):
        return [
            gradient_weight(
                rows.filter(row_filter).withColumn("gradient", gradient),
                key,
                size,
                rates,
                seed,
            )
            for row_filter, gradient, size, seed in specs
        ]
    gradients = array(*(when(spec.members, spec.gradient) for spec in specs))
    exploded = rows.select(key, posexplode(gradients).alias("group", "gradient"))
    exploded = exploded.filter("gradient IS NOT NULL")

    other_counts = {
        group: num_other for group, (num_other, _num_sampled) in enumerate(counts)
    }
    gradient_cutoffs = find_rows_at_ranks(
        exploded,
        F.abs("gradient"),
        expr(_GRADIENT_BUCKET),
        tiebreaker.desc(),
        other_counts,
    )
    thresholds = [lit(abs(gradient_cutoffs[group].gradient)) for group in other_counts]
    cutoff_keys = [lit(gradient_cutoffs[group][key]) for group in other_counts]

    seeds = [lit(str(spec.seed)) for spec in specs]
    threshold, cutoff_key, seed = (
        array(*literals)[col("group")] for literals in (thresholds, cutoff_keys, seeds)
    )
    other_rows = exploded.filter(~_exceeds_gradient_cutoff(threshold, cutoff_key, key))
    other_rows = other_rows.withColumn("draw", seeded_hash(key, seed))
    ranks = {
        group: num_sampled
        for group, (num_other, num_sampled) in enumerate(counts)
        if 0 < num_sampled < num_other
    }
    sample_cutoffs = find_rows_at_ranks(
        other_rows, col("draw"), expr(_DRAW_BUCKET), tiebreaker, ranks
    )

    weights = []
    for group, (_num_other, num_sampled) in enumerate(counts):
        sample_cutoff = sample_cutoffs.get(group)
        top_weight = when(
            _exceeds_gradient_cutoff(thresholds[group], cutoff_keys[group], key), 1.0
        )
        in_sample = (
            _is_within_sample_cutoff(sample_cutoff, key, specs[group].seed)
            if sample_cutoff
            else lit(num_sampled > 0)
        )
        weights.append(top_weight.when(in_sample, rates.other_weight).otherwise(0.0))
    return weights


def _exceeds_gradient_cutoff(threshold: Column, cutoff_key: Column, key: str) -> Column:
    """Test if the absolute gradient exceeds ``threshold``, or ties with a key below the cutoff."""
    magnitude = F.abs("gradient")
    return (magnitude > threshold) | (
        (magnitude == threshold) & (col(key) < cutoff_key)
    )


def _is_within_sample_cutoff(cutoff: Row, key: str, seed: int | str) -> Column:
    """Test if a row sorts at or before ``cutoff`` by seeded hash and then by key."""
    key_hash = seeded_hash(key, seed)
    return (key_hash < cutoff.draw) | (
        (key_hash == cutoff.draw) & (col(key) <= cutoff[key])
    )
