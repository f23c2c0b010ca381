"""What a task does with its share of the binned cards when trees are grown or applied.

The totals of some cards are their number, their weight, and the weighted sums of their steps and of
their squared steps. A node's histogram holds these for every bin of each input it may split on.
Of a large node's children, only the smaller is counted: the other has what is left of their parent.
"""

import sys
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# A tree is an array of these, its root first. A leaf has -1 for its input and its children.
NODE_DTYPE = np.dtype(
    [
        *((name, "i4") for name in ("input", "left", "right")),
        *((name, "f8") for name in ("threshold", "gain", "prediction")),
        ("totals", "f8", 4),
    ]
)

BUNDLE_SCHEMA = "cards binary"
HISTOGRAM_SCHEMA = (
    "tree bigint, node bigint, filled binary, totals binary, listed bigint"
)
SPLIT_SCHEMA = (
    "tree bigint, node bigint, input bigint, bin bigint, gain double, "
    "left array<double>, right array<double>, filled binary, "
    "histogram struct<filled: binary, totals: binary>"
)

# From this many cards per pair of bins on, it pays to count two inputs at once.
CARDS_PER_PAIR = 2
# Up to this many cards per bin take less room listed one by one than as a histogram.
LISTED_PER_BIN = 4
CHUNK_CARDS = 32_768
BATCH_NODES = 32

# Tasks carry this module's code with them, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Level(NamedTuple):
    """A tree so far, and for each open node the inputs to choose from, the preferred first.

    ``siblings`` leads from a node that is counted to the one that follows from it by subtraction.
    The histograms of the ``kept`` nodes are handed back, for their own children.
    """

    nodes: np.ndarray
    candidates: Mapping[int, np.ndarray]
    siblings: Mapping[int, int] = {}
    kept: Collection[int] = ()

    def is_whole(self, node: int) -> bool:
        """Whether the histogram of a counted ``node`` covers all inputs."""
        return node == 0 or node in self.siblings


class TreeLimits(NamedTuple):
    """The number of inputs and of their bins, and the fewest cards and least weight in a leaf."""

    width: int
    bins: int
    min_cards: int
    min_weight: float


def pack(inputs: pa.Array) -> pa.Array:
    """Each card's bin numbers as one binary value, which is far cheaper to move than an array."""
    values = inputs.flatten().to_numpy()
    size = pa.binary(values.nbytes // max(len(inputs), 1))
    return pa.Array.from_buffers(size, len(inputs), [None, pa.py_buffer(values)]).cast(
        pa.binary()
    )


def bundle_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch of cards as one value, so that no later pass has to convert them row by row."""
    for batch in batches:
        sink = pa.BufferOutputStream()
        used = [
            name for name in batch.column_names if batch[name].null_count < len(batch)
        ]
        with pa.ipc.new_stream(sink, batch.select(used).schema) as writer:
            writer.write_batch(batch.select(used))
        yield pa.record_batch({"cards": [sink.getvalue().to_pybytes()]})


def ensemble_sums(
    inputs: pa.Array,
    ensembles: Sequence[Sequence[tuple[np.ndarray, float]]],
    width: int | None,
) -> pa.Array:
    """Per card, what the weighted trees of each ensemble add up to. A tree is applied only once."""
    bins = _to_bin_matrix(inputs, width)
    cards = np.arange(len(inputs))
    outputs = {}
    sums = np.zeros((len(ensembles), len(cards)))
    for total, trees in zip(sums, ensembles, strict=True):
        for nodes, weight in trees:
            if id(nodes) not in outputs:
                outputs[id(nodes)] = nodes["prediction"][_leaves(nodes, bins, cards)]
            total += weight * outputs[id(nodes)]
    return pa.ListArray.from_arrays(
        np.arange(len(cards) + 1) * len(ensembles), sums.T.ravel()
    )


def count_partition(
    batches: Iterator[pa.RecordBatch], levels: Mapping[int, Level], limits: TreeLimits
) -> Iterator[pa.RecordBatch]:
    """The histogram of every open node among bundled cards, unless its sibling's will do."""
    bundles = (bundle.as_buffer() for batch in batches for bundle in batch["cards"])
    if not (tables := [pa.ipc.open_stream(bundle).read_all() for bundle in bundles]):
        return
    table = pa.concat_tables(tables, promote_options="default")
    pieces = [_to_bin_matrix(inputs, limits.width) for inputs in table["inputs"].chunks]
    reached = {tree: [] for tree in levels if f"step_{tree}" in table.column_names}
    # All trees walk one piece while it is in the processor's cache.
    for piece in pieces:
        for tree, own in reached.items():
            nodes = levels[tree].nodes
            leaves = _leaves(nodes, piece, np.arange(len(piece)))
            own.append(leaves.astype(np.min_scalar_type(len(nodes))))
    bins = np.concatenate(pieces)
    for tree, own in reached.items():
        counted = _build_partial_histograms(
            table, bins, np.concatenate(own), tree, levels[tree], limits
        )
        while some := list(islice(counted, BATCH_NODES)):
            yield pa.RecordBatch.from_pylist(some)


def split_partition(
    batches: Iterator[pa.RecordBatch],
    levels: Mapping[int, Level],
    limits: TreeLimits,
    parents: Mapping[tuple[int, int], Mapping[str, bytes]],
) -> Iterator[pa.RecordBatch]:
    """Add up the histograms of each node, which come one after the other, and choose its split.

    By tree and node, ``parents`` has the histogram above each one that stands for its sibling too.
    """
    parts = (part for batch in batches for part in batch.to_pylist())
    splits = []
    for (tree, counted), own in groupby(
        parts, lambda part: (part["tree"], part["node"])
    ):
        level = levels[tree]
        is_whole = level.is_whole(counted)
        shape = (
            limits.width if is_whole else len(level.candidates[counted])
        ), limits.bins
        found = {counted: _merge_histograms(own, shape)}
        if counted in level.siblings:
            both = _decode_histogram(parents[tree, counted], shape)
            found[level.siblings[counted]] = both - found[counted]
        for node, totals in found.items():
            candidates = level.candidates[node]
            tree_weight = level.nodes["totals"][0, 1] if node else totals[1, 0].sum()
            filled = b"" if node else (totals[0] > 0).tobytes()
            kept = (
                _encode_histogram(totals)
                if node in level.kept
                else {"filled": b"", "totals": b""}
            )
            allowed = totals[:, candidates] if is_whole else totals
            best = _find_best_split(allowed, candidates, limits, tree_weight)
            splits.append(
                {
                    "tree": tree,
                    "node": node,
                    **best,
                    "filled": filled,
                    "histogram": kept,
                }
            )
    if splits:
        yield pa.RecordBatch.from_pylist(splits)


def variance(totals: Sequence) -> np.ndarray | float:
    """The weighted variance of the steps."""
    _cards, weight, steps, squares = totals
    return (squares - steps * steps / weight) / weight


def _build_partial_histograms(
    table: pa.Table,
    bins: np.ndarray,
    reached: np.ndarray,
    tree: int,
    level: Level,
    limits: TreeLimits,
) -> Iterator[dict]:
    """What a task sends for the nodes of one tree, given the node each card has ``reached``.

    That is a histogram or, for a few ``listed`` cards, their own bins and terms in its place.
    """
    is_counted = np.zeros(len(level.nodes), bool)
    is_counted[list(level.candidates.keys() - level.siblings.values())] = True
    cards = np.flatnonzero(
        table[f"step_{tree}"].is_valid().to_numpy() & is_counted.take(reached)
    )
    reached = reached.take(cards)
    cards, sizes = cards.take(np.argsort(reached, kind="stable")), np.bincount(reached)
    steps = table[f"step_{tree}"].to_numpy().take(cards)
    if f"weight_{tree}" in table.column_names:
        weights = table[f"weight_{tree}"].to_numpy().take(cards)
        terms = np.array([weights, weights * steps, weights * steps * steps])
    else:
        terms = np.array([steps, steps * steps])
    end = 0
    for node in np.flatnonzero(sizes).tolist():
        start, end = end, end + sizes[node]
        inputs = (
            np.arange(limits.width) if level.is_whole(node) else level.candidates[node]
        )
        if node and end - start <= LISTED_PER_BIN * limits.bins:
            few = bins.take(cards[start:end], axis=0).take(inputs, axis=1)
            sent = {
                "filled": few.T.tobytes(),
                "totals": _byte_shuffle(terms[:, start:end]),
            }
            yield {"tree": tree, "node": node, **sent, "listed": len(few)}
            continue
        chunks = [
            slice(i, min(i + CHUNK_CARDS, end)) for i in range(start, end, CHUNK_CARDS)
        ]
        totals = sum(
            _build_histogram(
                bins.take(cards[some], axis=0), inputs, terms[:, some], limits.bins
            )
            for some in chunks
        )
        yield {"tree": tree, "node": node, **_encode_histogram(totals), "listed": 0}


def _find_best_split(
    totals: np.ndarray, inputs: np.ndarray, limits: TreeLimits, tree_weight: float
) -> dict:
    """The allowed cut that removes the most variance: on ties, the first input's lowest bin."""
    left = totals.cumsum(axis=2)
    whole = left[:, :, -1:]
    right = whole - left
    least_share = limits.min_weight / tree_weight
    allowed = np.minimum(left[0], right[0]) >= limits.min_cards
    allowed &= (np.minimum(left[1], right[1]) >= least_share * tree_weight) & (
        least_share < 0.5
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        kept_left, kept_right = (
            side[1] / whole[1] * variance(side) for side in (left, right)
        )
        gains = np.where(allowed, variance(whole) - kept_left - kept_right, 0.0)
    place, cut = divmod(int(gains.argmax()), limits.bins)
    sides = {
        "left": left[:, place, cut].tolist(),
        "right": right[:, place, cut].tolist(),
    }
    return {
        "input": int(inputs[place]),
        "bin": cut,
        "gain": float(gains[place, cut]),
        **sides,
    }


def _build_histogram(
    cards: np.ndarray, inputs: np.ndarray, terms: np.ndarray, bins: int
) -> np.ndarray:
    """By input and bin: the number of ``cards``, and then the sum of each of their ``terms``."""
    width = len(inputs)
    if len(cards) < CARDS_PER_PAIR * bins**2:
        cells = (cards.take(inputs, axis=1) + bins * np.arange(width)).ravel()
        repeated = None, *terms.repeat(width, axis=1)
        return np.array([np.bincount(cells, term, width * bins) for term in repeated])
    even = np.resize(inputs, width + width % 2)
    # Turned over in pieces that fit the processor's cache.
    columns = np.empty((len(even), len(cards)), cards.dtype)
    for at in range(0, len(cards), 1024):
        columns[:, at : at + 1024] = cards[at : at + 1024].T[even]
    pairs = np.empty((1 + len(terms), len(even) // 2, bins * bins))
    stride = np.int16(bins) if bins * bins < 2**15 else np.int32(bins)
    for place, (one, other) in enumerate(zip(columns[::2], columns[1::2], strict=True)):
        cells = (one.astype(stride.dtype) * stride + other).astype(np.intp)
        for totals, term in zip(pairs, (None, *terms), strict=True):
            totals[place] = np.bincount(cells, term, bins * bins)
    grids = pairs.reshape(len(pairs), -1, bins, bins)
    margins = np.stack(
        [np.einsum("tpij->tpi", grids), np.einsum("tpij->tpj", grids)], axis=2
    )
    return margins.reshape(len(pairs), -1)[:, : width * bins]


def _merge_histograms(parts: Iterable[Mapping], shape: tuple[int, int]) -> np.ndarray:
    """A node's histogram, from the histograms and the listed cards that tasks sent for it."""
    totals = np.zeros((4, *shape))
    cards = []
    terms = []
    for part in parts:
        if listed := part["listed"]:
            kind = f"i{len(part['filled']) // (shape[0] * listed)}"
            cards.append(np.frombuffer(part["filled"], kind).reshape(-1, listed).T)
            terms.append(_byte_unshuffle(part["totals"]).reshape(-1, listed))
        else:
            totals += _decode_histogram(part, shape)
    if cards:
        counted = _build_histogram(
            np.vstack(cards), np.arange(shape[0]), np.hstack(terms), shape[1]
        )
        totals += counted[[0, -3, -2, -1]].reshape(totals.shape)
    return totals


def _encode_histogram(totals: np.ndarray) -> dict[str, bytes]:
    """Only the filled cells of a histogram."""
    filled = totals[0] > 0
    values = totals.reshape(len(totals), -1).compress(filled.ravel(), axis=1)
    return {"filled": np.packbits(filled).tobytes(), "totals": _byte_shuffle(values)}


def _decode_histogram(part: Mapping[str, bytes], shape: tuple[int, int]) -> np.ndarray:
    """A histogram with all four totals. If it came without weights, each card weighs 1."""
    filled = np.flatnonzero(np.unpackbits(np.frombuffer(part["filled"], np.uint8)))
    values = _byte_unshuffle(part["totals"]).reshape(-1, len(filled))
    totals = np.zeros((4, shape[0] * shape[1]))
    for total, row in zip(totals, (0, -3, -2, -1), strict=True):
        total[filled] = values[row]
    return totals.reshape(4, *shape)


def _byte_shuffle(values: np.ndarray) -> bytes:
    """Doubles with like bytes side by side, so that a shuffle compresses them."""
    return values.ravel().view(np.uint8).reshape(-1, 8).T.copy().tobytes()


def _byte_unshuffle(planes: bytes) -> np.ndarray:
    return np.stack(np.frombuffer(planes, np.uint8).reshape(8, -1), axis=1).view(
        np.float64
    )


def _leaves(nodes: np.ndarray, bins: np.ndarray, cards: np.ndarray) -> np.ndarray:
    """The leaf that each of the ``cards``, which are rows of ``bins``, ends in."""
    is_leaf = nodes["left"] < 0
    children = np.where(
        is_leaf, np.arange(len(nodes)), [nodes["left"], nodes["right"]]
    ).T.copy()
    inputs = nodes["input"].clip(0).astype(np.intp)
    cuts = nodes["threshold"].astype(bins.dtype)
    starts = cards * bins.shape[1]
    reached = np.zeros(len(cards), np.intp)
    level = np.array([0])
    while len(level := children[level[~is_leaf[level]]].ravel()):
        goes_right = bins.take(starts + inputs.take(reached)) > cuts.take(reached)
        reached = children.take(2 * reached + goes_right)
    return reached


def _to_bin_matrix(inputs: pa.Array, width: int | None) -> np.ndarray:
    """A row of bin numbers per card, from arrays or, given their ``width``, from packed values."""
    if width is None:
        return inputs.flatten().to_numpy().reshape(len(inputs), -1)
    size = len(inputs[0].as_py())
    fixed = inputs.cast(pa.binary(size))
    values = np.frombuffer(fixed.buffers()[1], f"i{size // width}", len(fixed) * width)
    return values.reshape(-1, width)
