"""Group the spelling variants of a word under its most frequent spelling.

Two words are neighbours (a near pair) if their edit distance is one: a single code point inserted,
deleted or substituted. Near pairs are found by composing the vocabulary's minimal acceptor with a
one-edit transducer and then with itself.

The acceptor is partitioned so that no task holds all of it. Neighbours match outside the half in
which they first differ, so words that match outside a range share their own initial state, from
which only that range is read. Each task builds and composes the acceptor for a bounded number of
initial states.
"""

from collections.abc import Callable
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from cardsignal.llm.arrays import to_byte_buffer, find_run_bounds
from cardsignal.llm.automata import Acceptor, find_one_edit_pairs
from cardsignal.llm.corpus import select_texts
from cardsignal.llm.intermediates import IntermediateStore
from cardsignal.llm.partitions import split_skewed_partitions, assign_shards

WORD_PATTERN = "[A-Za-zÀ-ÿ]+"

# Words per task's acceptor, and the maximum path length in symbols. Neither affects the results.
ACCEPTOR_WORDS = 50_000
ACCEPTOR_DEPTH = 32

# Grouping key shared by all words with the same initial state.
_CONTEXT_KEY_SQL = (
    "concat_ws(':', size, low, high, left(word, low), right(word, size - high))"
)
_NEIGHBOURS_SCHEMA = "word string, n bigint, n_near bigint, best string, best_n bigint"


def extract_word_occurrences(docs: DataFrame, pattern: str = WORD_PATTERN) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every match of ``pattern``, after lowercasing A-Z.

    Null or empty texts yield no words, duplicate rows yield duplicate words, and rows with a null
    id are dropped.
    """
    lowercased = translate("text", ascii_uppercase, ascii_lowercase)
    words = regexp_extract_all(lowercased, lit(pattern), 0)
    return select_texts(docs).select("doc_id", explode(words).alias("word"))


def group_spellings(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    dominance: float = 2,
) -> DataFrame:
    """Map each ``word`` that meets ``min_length`` and ``min_count`` to its canonical spelling.

    Returns one row per word. ``n`` is its occurrence count and ``n_near`` its number of neighbours.
    ``form`` is the most frequent neighbour, with ties broken in code-point order, provided that its
    count ``form_n`` is at least ``dominance`` times ``n``; otherwise both are null. ``root`` is the
    word reached by following ``form`` transitively.

    Every input row counts as an occurrence, including duplicates. Null words are dropped, long
    words are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    if dominance <= 1:
        raise ValueError("dominance must be above 1, or forms could lead in a circle")
    word_counts = (
        occurrences.filter(length("word") >= min_length).groupBy("word").count()
    )
    with IntermediateStore() as store:
        vocabulary = store.table(
            word_counts.toDF("word", "n").filter(col("n") >= min_count)
        )
        neighbours = _map_near_pairs(
            store, vocabulary, _summarize_neighbours, _NEIGHBOURS_SCHEMA
        )
        best = expr(
            "min(if(n_near > 0, struct(-best_n AS rarity, best AS word), NULL))"
        )
        is_dominant = -col("best.rarity") >= dominance * col("n")
        words = store.table(
            neighbours.unionByName(vocabulary, allowMissingColumns=True)
            .groupBy("word", "n")
            .agg(zeroifnull(F.sum("n_near")).alias("n_near"), best.alias("best"))
            .withColumn("form", when(is_dominant, col("best.word")))
            .withColumn("form_n", when(is_dominant, -col("best.rarity")))
            .drop("best")
        )
        variants = words.filter("form IS NOT NULL").join(
            _resolve_root_forms(store, words), "form"
        )
        roots = words.filter("form IS NULL").withColumn("root", col("word"))
        columns = "word", "form", "root", "n", "n_near", "form_n"
        return store.result(variants.unionByName(roots).select(*columns))


def find_near_word_pairs(words: DataFrame) -> DataFrame:
    """Return all pairs of distinct, non-null ``word`` values at edit distance one.

    Each pair appears once. ``word`` is shorter than ``other`` or, at equal length, sorts before it.
    """

    def to_word_pairs(entries: pa.Table, pairs: np.ndarray) -> pa.Table:
        return pa.table(
            [entries["word"].take(indices) for indices in pairs.T], ["word", "other"]
        )

    word_counts = words.filter("word IS NOT NULL").groupBy("word").count()
    with IntermediateStore() as store:
        vocabulary = store.table(word_counts.toDF("word", "n"))
        return store.result(
            _map_near_pairs(
                store, vocabulary, to_word_pairs, "word string, other string"
            )
        )


def _map_near_pairs(
    store: IntermediateStore,
    vocabulary: DataFrame,
    map_fn: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to each shard's entries and the row indices of its near pairs.

    An entry covers the pairs whose shorter word has ``size`` code points and whose first mismatch
    is in ``[low, high)``. The end of a word counts as an extra symbol.
    """
    initial_entries = vocabulary.selectExpr(
        "word",
        "n",
        "explode(sequence(greatest(length(word) - 1, 0), length(word))) AS size",
    ).selectExpr("*", "0 AS low", "size + 1 AS high")
    depth = expr("max(high - low)")
    is_oversized = (depth > ACCEPTOR_DEPTH) | (
        (depth > 1) & (count("*") > ACCEPTOR_WORDS)
    )
    entries = assign_shards(
        split_skewed_partitions(
            store, _bisect_entries(initial_entries), is_oversized, _bisect_entries
        ),
        ACCEPTOR_WORDS,
    )
    shards = entries.selectExpr(
        "shard",
        "word",
        "n",
        f"{_CONTEXT_KEY_SQL} AS context",
        "length(word) > size AS is_longer",
        "high - low + length(word) - size AS depth",
        "substring(word, low + 1, high - low + length(word) - size) AS stretch",
    ).groupBy("shard")
    return shards.applyInArrow(
        lambda shard: map_fn(*_find_near_row_pairs(shard)), schema
    )


def _bisect_entries(entries: DataFrame) -> DataFrame:
    midpoint = "shiftright(low + high, 1)"
    halves_sql = f"stack(2, low, {midpoint}, {midpoint}, high) AS (low, high)"
    bisected = entries.selectExpr("word", "n", "size", halves_sql).filter("low < high")
    return bisected.withColumn("part", xxhash64(expr(_CONTEXT_KEY_SQL)))


def _find_near_row_pairs(entries: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the entries sorted in acceptor order, and the two row indices of each near pair."""
    context_codes = entries["context"].combine_chunks().dictionary_encode().indices
    sort_keys = [(name, "ascending") for name in ("context", "depth", "stretch")]
    entries = (
        entries.drop_columns("context")
        .append_column("context", context_codes)
        .sort_by(sort_keys)
    )
    contexts = entries["context"].to_numpy()
    depths = entries["depth"].to_numpy()

    # Offset code points by one to reserve zero as the end-of-word marker.
    symbols = np.zeros((len(entries), depths.max()), np.int32)
    utf32_bytes = (
        to_byte_buffer(entries["stretch"])[0].tobytes().decode().encode("utf-32-le")
    )
    is_letter = (
        np.arange(depths.max()) < pc.utf8_length(entries["stretch"]).to_numpy()[:, None]
    )
    symbols[is_letter] = np.frombuffer(utf32_bytes, "<u4") + 1

    bounds = find_run_bounds(contexts, depths)
    set_starts = bounds[:-1]
    acceptor = Acceptor(symbols, bounds, depths[set_starts])
    # Compare a context's shorter words with each other and with its longer words (the next set).
    shorter = np.flatnonzero(~entries["is_longer"].to_numpy()[set_starts])
    with_longer = np.flatnonzero(np.diff(contexts[set_starts]) == 0)
    set_pairs = np.column_stack(
        [np.append(shorter, with_longer), np.append(shorter, with_longer + 1)]
    )
    set_pair_ids, offsets = find_one_edit_pairs(acceptor, *set_pairs.T)
    return entries, set_starts[set_pairs[set_pair_ids]] + offsets


def _summarize_neighbours(entries: pa.Table, pairs: np.ndarray) -> pa.Table:
    """Return the neighbour count and most frequent neighbour of each entry in ``pairs``."""
    by_count = pc.sort_indices(
        entries, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    best_rank = np.full(len(entries), len(entries))
    np.minimum.at(
        best_rank, pairs.ravel(), np.argsort(by_count)[pairs[:, ::-1].ravel()]
    )
    rows, n_near = np.unique(pairs, return_counts=True)
    words, neighbours = (
        entries.select(["word", "n"]).take(indices)
        for indices in (rows, by_count[best_rank[rows]])
    )
    names = ["word", "n", "n_near", "best", "best_n"]
    return pa.table([*words.columns, n_near, *neighbours.columns], names)


def _resolve_root_forms(store: IntermediateStore, words: DataFrame) -> DataFrame:
    """Return the ``root`` of every ``form`` by propagating roots down one level at a time.

    Counts shrink geometrically with each level, so few iterations are needed. To avoid skew, the
    join key is a word's direct form, which only its neighbours share, rather than its root, which
    any number of words may share.
    """
    forms = words.filter("form IS NOT NULL").selectExpr("form AS word").distinct()
    parents = store.table(words.join(forms, "word", "left_semi").select("word", "form"))
    levels = [parents.filter("form IS NULL").selectExpr("word AS form", "word AS root")]
    while not levels[-1].isEmpty():
        levels.append(
            store.table(
                parents.join(levels[-1], "form").selectExpr("word AS form", "root")
            )
        )
    return reduce(DataFrame.union, levels)
