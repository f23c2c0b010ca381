"""Exact Jaccard self-join on word shingles using prefix filtering (Xiao et al., 2008).

Documents with identical shingle sets form an equivalence class, represented by its smallest id.
Classes are joined on their prefix shingles, ordered rarest first. Each pair of postings must pass
the length, positional and signature filters. Only then are the full sets shuffled, once per tile of
candidate pairs. Each candidate then goes through the suffix filter and is verified once, regardless
of how many shingles generated it.

Shingles are compared by hash, with a collision probability of 1 in 2^56 per pair.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sqrt,
    xxhash64,
)

from cardsignal.llm.arrays import to_byte_buffer, concat_ranges
from cardsignal.llm.components import (
    COMPONENT_SCHEMA,
    select_group_representatives,
    update_components,
)
from cardsignal.llm.intermediates import IntermediateStore
from cardsignal.llm.overlaps import SortedSets
from cardsignal.llm.shingle_sets import SIGNATURE_WORDS, build_shingle_sets
from cardsignal.operators.lookup import Lookup
from cardsignal.session import SHUFFLE_PARTITIONS_KEY

# Approximate number of postings per tile side when self-joining one shingle's posting list.
TILE_SIZE = 256

# Approximate number of shingles per verification batch, summed over the sets of every pair.
BATCH_SHINGLES = 1 << 19

# At or below this many remaining pairs per posting, checking all is cheaper than another pivot round.
MAX_PAIRS_PER_POSTING = 16

PAIR_KEY = ["left_id", "right_id"]
LINK_SCHEMA = "left_id bigint, right_id bigint, intersection bigint, union bigint"


class JaccardJoinResult(NamedTuple):
    """The class of each document and the links between similar classes."""

    members: DataFrame  # doc_id, n_shingles, class_id
    links: DataFrame  # the class ids left_id < right_id, intersection, union


def jaccard_join(
    docs: DataFrame, width: int = 5, similarity: float = 0.75
) -> JaccardJoinResult:
    """Find all class pairs whose ``width``-word shingle sets meet the ``similarity`` threshold.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``width``
    words is a single shingle. A null or empty text has no shingles and forms its own class with no
    links. The threshold is inclusive. Every row appears in ``members``, including duplicates, and
    rows with the same id share their links. Rows with a null id are dropped, other columns are
    ignored, and empty input gives empty output.

    Near duplicates of a text all link to each other. Use ``near_duplicate_groups`` to group them
    without enumerating those pairs.
    """
    with IntermediateStore() as store:
        state = _JoinState(store, docs, width, similarity)
        links = state.verify(state.open_pairs(state.contested(state.postings)))
        classes = state.classes.select("digest", col("doc_id").alias("class_id"))
        return JaccardJoinResult(
            store.result(state.members(classes, "class_id")), store.result(links)
        )


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, similarity: float = 0.75
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the component.

    Links and edge cases are as in ``jaccard_join``. Only pairs that could still merge two connected
    components are checked. Each shingle's postings are first compared with a single pivot, which
    connects a large cluster of near duplicates with one pair per document. All remaining
    cross-component pairs are then checked, so no link that affects the grouping is missed.
    """
    with IntermediateStore() as store:
        state = _JoinState(store, docs, width, similarity)
        postings = state.postings.withColumn("in_main", lit(False))
        components = _empty_df(docs, COMPONENT_SCHEMA)
        n_pairs = float("inf")
        while True:
            with_pivots = state.facing_pivots(postings)
            links = state.verify(state.filtered_pairs(with_pivots, "pivot", "entry"))
            components = update_components(store, components, links.select(PAIR_KEY))
            non_pivots = with_pivots.filter("entry.doc_id <> pivot.doc_id")
            postings = state.contested(_relabel_postings(non_pivots, components))
            prev_n_pairs, (n_postings, n_pairs) = n_pairs, _estimate_remaining_work(
                postings
            )
            if (
                n_pairs <= MAX_PAIRS_PER_POSTING * n_postings
                or n_pairs > prev_n_pairs / 2
            ):
                break
        if (
            n_pairs
            and not (links := state.verify(state.open_pairs(postings))).isEmpty()
        ):
            components = update_components(store, components, links.select(PAIR_KEY))
        labelled = state.classes.join(components, expr("doc_id = node"), "left")
        groups = labelled.selectExpr(
            "digest", "coalesce(component, doc_id) AS component_id"
        )
        return store.result(state.members(groups, "component_id"))


def remove_near_duplicates(
    docs: DataFrame, width: int = 5, similarity: float = 0.75
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each of the ``near_duplicate_groups``.

    Null and empty texts match nothing and are kept. Among rows with the same id, the one whose text
    sorts first is kept.
    """
    return select_group_representatives(
        docs, near_duplicate_groups(docs, width, similarity)
    )


class _JoinState:
    """The materialized shingle sets and postings of one join, and the pairs already checked.

    A posting is a prefix ``shingle`` plus an ``entry`` struct: the class's ``doc_id`` and ``size``,
    the count and ``signature`` of its shared shingles, the suffix length from that shingle onward
    (``rest``), and its current ``component``.
    """

    def __init__(
        self, store: IntermediateStore, docs: DataFrame, width: int, similarity: float
    ):
        if width < 1 or not 0 < similarity <= 1:
            raise ValueError("width must be positive and similarity must lie in (0, 1]")
        self.store = store
        self.threshold = Fraction(similarity).limit_denominator(10**6)
        self.sets = build_shingle_sets(store, docs, width, self.threshold)
        class_aggs = [
            first(name).alias(name)
            for name in ("size", "prefix", "shared", "signature")
        ]
        self.classes = store.table(
            self.sets.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"), *class_aggs)
        )
        self.postings = self._postings()
        self.tried = _empty_df(docs, "left_id bigint, right_id bigint")

    def _postings(self) -> DataFrame:
        """Build the postings, keeping the first shingle per distinct set of two or more classes."""
        exploded = self.classes.selectExpr(
            "doc_id",
            "size",
            "xxhash64(digest) AS mark",
            "xxhash64(0, digest) AS other_mark",
            "length(shared) div 8 AS n_shared",
            "signature",
            "prefix",
        ).selectExpr("* EXCEPT (prefix)", "posexplode(prefix) AS (place, shingle)")
        first_shingles = self.store.table(
            exploded.groupBy("shingle")
            .agg(
                F.count("*").alias("n"),
                *(bit_xor(c).alias(c) for c in ("mark", "other_mark")),
            )
            .filter("n > 1")
            .groupBy("mark", "other_mark")
            .agg(F.min("shingle").alias("shingle"))
        )
        entry_fields = "doc_id, size, n_shared, signature, n_shared - place AS rest"
        entry = f"struct({entry_fields}, doc_id AS component) AS entry"
        return self.store.table(
            exploded.join(first_shingles, "shingle").selectExpr("shingle", entry)
        )

    def _suffices(self, shared: Column, total_size: Column) -> Column:
        """Check if an overlap of ``shared`` meets the threshold for a combined ``total_size``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (numerator + denominator) * shared >= numerator * total_size

    def filtered_pairs(self, candidates: DataFrame, left: str, right: str) -> DataFrame:
        """Return cross-component pairs that pass the length, positional and signature filters.

        Each row is evaluated as if its shingle were the pair's first match, because a similar pair
        must pass on its first match.
        """
        lhs, rhs = col(left), col(right)
        sizes = lhs["size"], rhs["size"]
        numerator, denominator = self.threshold.as_integer_ratio()
        length_ok = denominator * least(*sizes) >= numerator * greatest(*sizes)
        position_ok = self._suffices(least(lhs.rest, rhs.rest), sum(sizes))
        word_pairs = (
            (lhs.signature[i], rhs.signature[i]) for i in range(SIGNATURE_WORDS)
        )
        hamming_distance = sum(bit_count(a.bitwiseXOR(b)) for a, b in word_pairs)
        signature_ok = self._suffices(
            lhs.n_shared + rhs.n_shared - hamming_distance, 2 * sum(sizes)
        )
        is_candidate = (
            (lhs.component != rhs.component) & length_ok & position_ok & signature_ok
        )
        ids = lhs.doc_id.alias("left_id"), rhs.doc_id.alias("right_id")
        return candidates.filter(is_candidate).select(
            *ids, "shingle", sum(sizes).alias("weight")
        )

    def facing_pivots(self, postings: DataFrame) -> DataFrame:
        """Attach each shingle's ``pivot``, the entry with the fewest rarer shingles."""
        priority = expr("(NOT in_main, entry.rest / entry.size, -entry.doc_id)")
        pivots = postings.groupBy("shingle").agg(
            max_by("entry", priority).alias("pivot")
        )
        # Materialize the join: Spark would not split skewed partitions if a groupBy on shingle followed.
        with_pivots = postings.select("shingle", "entry").join(
            self.store.table(pivots), "shingle"
        )
        return self.store.table(with_pivots)

    def contested(self, postings: DataFrame) -> DataFrame:
        """Return postings of shingles that span multiple components, with counts used for tiling.

        A shingle's main component is the one with the most postings. A posting is ``early`` if its
        set could still match a set of equal size. In every link, the smaller set's posting is early.
        """
        early = self._suffices(col("entry.rest"), 2 * col("entry.size"))
        flagged = postings.select("shingle", "entry", early.alias("early"))
        counts = self.store.table(
            flagged.groupBy("shingle", "entry.component")
            .agg(expr("count(*) AS n"), expr("count_if(early) AS n_early"))
            .groupBy("shingle")
            .agg(
                expr("max(struct(n, n_early, component)) AS main"),
                expr("sum(n) AS n"),
                expr("sum(n_early) AS n_early"),
            )
            .filter("n > main.n AND n_early > 0")
        )
        with_counts = flagged.join(counts, "shingle")
        in_main = expr("entry.component = main.component")
        return self.store.table(with_counts.withColumn("in_main", in_main))

    def open_pairs(self, postings: DataFrame) -> DataFrame:
        """Generate filtered candidate pairs from the output of ``contested``.

        Pairs within a main component are never generated. An early posting outside the main
        component is joined with all postings of its shingle; a late one is joined with the early
        postings inside the main component.
        """
        n_outside = "if(outside_early, n_early - main.n_early, n - n_early - main.n + main.n_early)"
        n_partners = "if(outside_early, n, main.n_early)"
        outside = postings.filter("NOT in_main").withColumn(
            "outside_early", col("early")
        )
        early_flags = expr("if(in_main AND early, array(true, false), array(true))")
        partners = postings.withColumn("outside_early", explode(early_flags))
        joined = _replicate_to_grid(
            outside, "one", ("row", n_outside), ("column", n_partners)
        ).join(
            _replicate_to_grid(
                partners, "other", ("column", n_partners), ("row", n_outside)
            ).hint("merge"),
            ["shingle", "outside_early", "row", "column"],
        )
        return self.filtered_pairs(joined, "one", "other")

    def verify(self, pairs: DataFrame) -> DataFrame:
        """Verify the ``pairs`` not checked before and return those that meet the threshold.

        Pairs with the same first matching shingle have many sets in common, so they are batched
        together, or split into a grid of tiles if too large. Each set is sent to a batch only once.
        """
        new_pairs = self.store.table(
            pairs.groupBy(
                least(*PAIR_KEY).alias("left_id"), greatest(*PAIR_KEY).alias("right_id")
            )
            .agg(F.min("shingle").alias("shingle"), F.max("weight").alias("weight"))
            .join(self.tried, PAIR_KEY, "left_anti")
        )
        self.tried = self.tried.union(new_pairs.select(PAIR_KEY))
        if not (total_weight := new_pairs.agg(F.sum("weight")).first()[0]):
            return _empty_df(pairs, LINK_SCHEMA)
        batched = _assign_batches(new_pairs, total_weight)
        batch_docs = batched.select(
            col("batch").alias("user"), explode(array(*PAIR_KEY))
        ).distinct()
        sets = batch_docs.toDF("user", "doc_id").join(self.classes, "doc_id")
        sets_by_batch = sets.select("user", "doc_id", "size", "shared").groupBy("user")
        cogrouped = batched.groupBy("batch").cogroup(sets_by_batch)
        threshold = self.threshold
        links = cogrouped.applyInArrow(
            lambda lhs, rhs: _verify_pairs(lhs, rhs, threshold), LINK_SCHEMA
        )
        return self.store.table(links)

    def members(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Label each document with its digest's ``label_col``, or its own id if it has no digest."""
        docs = self.sets.select("doc_id", col("size").alias("n_shingles"), "digest")
        singletons = docs.filter("digest IS NULL").withColumn(label_col, col("doc_id"))
        return docs.join(labels, "digest").unionByName(singletons).drop("digest")


def _empty_df(df: DataFrame, schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], schema).limit(0)


def _relabel_postings(postings: DataFrame, components: DataFrame) -> DataFrame:
    labelled = postings.join(components, expr("entry.doc_id = node"), "left")
    entry = col("entry").withField("component", coalesce("component", "entry.doc_id"))
    return labelled.select("shingle", entry.alias("entry"))


def _estimate_remaining_work(postings: DataFrame) -> tuple[int, float]:
    """Count the cross-component postings and the comparisons needed to check all their pairs."""
    comparisons = expr(
        "sum(CASE WHEN in_main THEN 0D WHEN early THEN n ELSE main.n_early END)"
    )
    n_postings, n_comparisons = postings.agg(F.count("*"), comparisons).first()
    return n_postings, n_comparisons or 0.0


def _replicate_to_grid(
    postings: DataFrame,
    entry_alias: str,
    hash_axis: tuple[str, str],
    copy_axis: tuple[str, str],
) -> DataFrame:
    """Hash-partition postings along a grid's ``hash_axis`` and replicate them along ``copy_axis``.

    Each axis is a column name and a SQL expression for the number of postings partitioned along it.
    """
    n_buckets, n_copies = (
        f"int(ceil(({count}) / {TILE_SIZE}))" for _, count in (hash_axis, copy_axis)
    )
    return postings.selectExpr(
        "shingle",
        "outside_early",
        f"entry AS {entry_alias}",
        f"pmod(hash(entry.doc_id), {n_buckets}) AS {hash_axis[0]}",
        f"explode(transform(array_repeat(0, {n_copies}), (zero, tile) -> tile)) AS {copy_axis[0]}",
    )


def _assign_batches(pairs: DataFrame, total_weight: int) -> DataFrame:
    """Assign each materialized pair a ``batch``, balancing ``total_weight`` across batches.

    Pairs that share one document, such as a pivot, fill only one row or column of their grid. Any
    tile heavier than the average batch is therefore split again by hashing the pair key.
    """
    n_batches = max(
        total_weight // BATCH_SHINGLES,
        int(pairs.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)),
    )
    side = ceil(sqrt(F.sum("weight") / BATCH_SHINGLES)).alias("side")
    grid_sizes = Lookup.of(pairs.groupBy("shingle").agg(side).filter("side > 1"))
    tile = xxhash64("shingle", *(pmod(xxhash64(id_col), "side") for id_col in PAIR_KEY))
    tiled = grid_sizes.attach_to(pairs, ["shingle"]).withColumn("tile", tile)

    n_splits = ceil(F.sum("weight") / (total_weight / n_batches)).alias("shares")
    skewed_tiles = Lookup.of(tiled.groupBy("tile").agg(n_splits).filter("shares > 1"))
    salted_tile = xxhash64("tile", pmod(xxhash64(*PAIR_KEY), "shares"))
    batch = pmod(salted_tile, lit(n_batches)).alias("batch")
    return skewed_tiles.attach_to(tiled, ["tile"]).select(batch, *PAIR_KEY, "shingle")


def _verify_pairs(pairs: pa.Table, sets: pa.Table, threshold: Fraction) -> pa.Table:
    """Apply the suffix filter to a batch of pairs, then verify the rest by exact overlap."""
    numerator, denominator = threshold.as_integer_ratio()
    sets = sets.sort_by("doc_id")
    ids = sets["doc_id"].to_numpy()
    sizes = sets["size"].to_numpy()
    elements, bounds = to_byte_buffer(sets["shared"])
    shared_sets = SortedSets(elements.view(np.int64), bounds // 8)

    # Texts with the same id have separate sets, so expand each pair to every combination of them.
    candidates = np.array([pairs[name].to_numpy() for name in (*PAIR_KEY, "shingle")])
    for side in range(len(PAIR_KEY)):
        start, stop = (
            np.searchsorted(ids, candidates[side], end) for end in ("left", "right")
        )
        candidates = np.repeat(candidates, stop - start, axis=1)
        candidates[side] = concat_ranges(start, stop - start)

    left, right, match_shingles = candidates
    min_overlap = -(
        -numerator * (sizes[left] + sizes[right]) // (numerator + denominator)
    )
    suffix_ok = shared_sets.overlap_bounds(left, right, match_shingles) >= min_overlap
    left = left[suffix_ok]
    right = right[suffix_ok]
    min_overlap = min_overlap[suffix_ok]
    overlap = shared_sets.overlaps(left, right)
    columns = [ids[left], ids[right], overlap, sizes[left] + sizes[right] - overlap]
    return pa.table(columns, [*PAIR_KEY, "intersection", "union"]).filter(
        overlap >= min_overlap
    )
