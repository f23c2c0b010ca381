"""Quantile bins for tree inputs.

Trees only compare values, so a bin number serves as well as the value. Binning once shrinks the
training set to a byte or two per input and spares every tree the search for quantiles.

Edges come from the values at exact ranks, and no value is rounded. Bin numbers therefore do not
depend on how the cards are laid out, nor on a shift or scaling of an input.
"""

import math
import statistics
from collections import Counter
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from cardsignal.functions.names import quoted_col
from cardsignal.operators.distributions import MAX_PIVOTS, exact_quantiles
from cardsignal.session import row_limited_arrow_batches

MAX_BINS = 32

# A feature that is added up in another order may differ by this share of its size. An edge keeps so
# far from its quantile, but no farther than the second share of the range of the quantiles.
ROUNDING_ERROR = 1e-11
MAX_EDGE_MARGIN = 1e-9

BinEdges = list[list[float]]


def bin_inputs(
    cards: DataFrame, names: Sequence[str], max_bins: int = MAX_BINS
) -> DataFrame:
    """Replace the columns ``names`` with ``inputs``, their numbers among the cards' own bins."""
    return apply_bins(cards, names, find_bin_edges(cards, names, max_bins))


def find_bin_edges(
    cards: DataFrame, names: Sequence[str], max_bins: int = MAX_BINS
) -> BinEdges:
    """For each input, the values at which a bin ends among the cards with a ``label``.

    One bin is kept for missing values. A value frequent enough to be several quantiles gets a bin
    of its own, so that the few values beside it can still be told from it.
    """
    if not 4 <= max_bins <= MAX_PIVOTS:
        raise ValueError(f"max_bins must lie within 4 to {MAX_PIVOTS}")
    labelled = cards.filter("label IS NOT NULL")
    with row_limited_arrow_batches(cards.sparkSession):
        quantiles = values_by_position(
            exact_quantiles(labelled, max_bins - 1, names), len(names)
        )
    return [_edges_from_quantiles(own) for own in quantiles]


def apply_bins(cards: DataFrame, names: Sequence[str], edges: BinEdges) -> DataFrame:
    """Replace the columns ``names`` with ``inputs``, an array of their bin numbers.

    Bin 0 holds the missing values, so a tree can set them apart.
    """

    def numbers(*columns: pa.Array) -> pa.Array:
        return find(
            np.array([column.to_numpy(zero_copy_only=False) for column in columns])
        )

    find, kind = _make_binner(edges, 1, missing=0)
    doubles = (quoted_col(name).cast("double") for name in names)
    return cards.withColumn("inputs", arrow_udf(numbers, kind)(*doubles)).drop(*names)


def bin_indices(edges: BinEdges, first: int = 0, missing: int | None = None) -> Column:
    """For each of a card's ``inputs``, ``first`` plus the number of its ``edges`` below it."""

    def numbers(inputs: pa.Array) -> pa.Array:
        return find(
            inputs.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(edges)).T
        )

    find, kind = _make_binner(edges, first, missing)
    return arrow_udf(numbers, kind)("inputs")


def _make_binner(
    edges: BinEdges, first: int, missing: int | None
) -> tuple[Callable[[np.ndarray], pa.Array], str]:
    """A function from a row of values per input to an array of bins per card, and its type."""
    is_small = first + max(map(len, edges)) < 128
    kind, dtype = ("tinyint", np.int8) if is_small else ("smallint", np.int16)

    def find(values: np.ndarray) -> pa.Array:
        columns = zip(edges, values, strict=True)
        below = np.array(
            [np.searchsorted(own, column) for own, column in columns], dtype
        )
        found = pa.array(first + below.T.ravel(), mask=np.isnan(values).T.ravel())
        filled = found if missing is None else found.fill_null(missing)
        return pa.ListArray.from_arrays(
            np.arange(values.shape[1] + 1) * len(edges), filled
        )

    return find, f"array<{kind}>"


def values_by_position(quantiles: DataFrame, width: int) -> list[list[float]]:
    """The sorted ``value`` column of a table of quantiles, for each of ``width`` positions."""
    values = [[] for _position in range(width)]
    columns = quantiles.select("position", "value").toArrow().to_pydict().values()
    for position, value in sorted(zip(*columns, strict=True)):
        values[position].append(value)
    return values


def _edges_from_quantiles(quantiles: list[float]) -> list[float]:
    """An edge just above each quantile, and one just below each that stands there repeatedly.

    A quantile is some card's value. That card must keep its bin when its features are built again.
    """
    repeats, stretches = Counter(quantiles), []
    for low, high, value in sorted(_iter_value_bounds(list(repeats))):
        if stretches and low < stretches[-1][1]:
            start, end, count = stretches.pop()
            stretches.append((start, max(end, high), count + repeats[value]))
        else:
            stretches.append((low, high, repeats[value]))
    return [
        edge for *both, count in stretches for edge in (both if count > 1 else both[1:])
    ]


def _iter_value_bounds(values: list[float]) -> Iterator[tuple[float, float, float]]:
    """For each of some sorted values: a bound below it, one above it, and the value itself."""
    finite = list(filter(math.isfinite, values))
    sizes, clearances = list(map(abs, finite)), {}
    typical = statistics.median(sizes or [0.0])
    for place, value in enumerate(finite):
        # Where sums cancel, a tiny value has the error of the ordinary ones beside it.
        size = max(abs(value), min(typical, max(sizes[max(place - 1, 0) : place + 2])))
        clearances[value] = min(
            ROUNDING_ERROR * size, MAX_EDGE_MARGIN * (finite[-1] - finite[0])
        )
    for value in values:
        clearance = clearances.get(value, 0.0)
        yield math.nextafter(value - clearance, -math.inf), value + clearance, value
