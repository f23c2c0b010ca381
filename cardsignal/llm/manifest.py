"""Merkle manifest of a dataset: a single root digest and a short inclusion proof for every row.

Each source's rows form a tree ordered by id, and the sources' subroots form a top-level tree.
Each level is built with one aggregation that pivots a parent's children into slot columns.
The parent is the hash of those columns, and a child's siblings are the other slot columns.

Digests are lowercase hex SHA-256 strings and are hashed in that text form. A proof lists, from leaf
to root, the concatenated siblings ``before`` and ``after`` the path at each level.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    expr,
    first,
    lit,
    octet_length,
    posexplode,
    reduce,
    sha2,
    struct,
)

from cardsignal.functions.names import quoted_col
from cardsignal.llm.intermediates import IntermediateStore, frugal_settings
from cardsignal.operators.ranking import ordered_rank
from cardsignal.sources import files
from cardsignal.sources.scratch import checkpoint

DEFAULT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 16

_SUMMARY_FILE = "manifest.json"
_EMPTY_PROOF_SQL = "CAST(array() AS array<struct<before: string, after: string>>)"


def leaf_digest(fields: Sequence[str] = DEFAULT_FIELDS) -> Column:
    """Hash a row's ``fields``, encoding each as ``<UTF-8 length>:<text>``, or ``-`` if null."""
    values = [quoted_col(name).cast("string") for name in fields]
    encoded = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(part, lit("-")) for part in encoded)), 256)


def root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a ``leaf`` and its ``proof``."""
    return reduce(
        proof, leaf, lambda acc, step: sha2(concat(step.before, acc, step.after), 256)
    )


@dataclass(frozen=True)
class Manifest:
    """A persisted manifest. ``root`` is None for an empty dataset.

    ``leaves`` holds each row's position. ``runs`` holds the lowest-level parents with their slots
    and proofs, so all but one step of a proof is stored once per run of sibling leaves.
    """

    leaves: DataFrame
    runs: DataFrame
    root: str | None
    fields: Sequence[str]
    fanout: int

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Manifest":
        if not files.exists(spark, f"{folder}/{_SUMMARY_FILE}"):
            raise FileNotFoundError(f"{folder} holds no finished manifest")
        paths = (files.escape_glob(f"{folder}/{name}") for name in ("leaves", "runs"))
        summary = files.read_json(spark, f"{folder}/{_SUMMARY_FILE}")
        return cls(*map(spark.read.parquet, paths), **summary)

    def proofs(self) -> DataFrame:
        """Return ``doc_id``, ``source``, ``position``, ``leaf``, ``subroot`` and ``proof`` per row."""
        return self._with_proofs(self.leaves)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Check each manifest row against ``docs``, adding ``folded_root`` and ``verified`` to ``proofs``.

        The root is recomputed from the row in ``docs`` with the same id. If there are several, an
        unchanged row is preferred, then the one with the smallest digest. If there are none,
        ``folded_root`` is null and ``verified`` is false.
        """
        current_leaves = checkpoint(_build_leaves(docs, self.fields).drop("source"))
        unchanged = current_leaves.selectExpr("leaf", "leaf AS unchanged").distinct()
        by_id = current_leaves.groupBy(col("doc_id").alias("id")).agg(
            F.min("leaf").alias("other")
        )
        leaves_to_verify = (
            self.leaves.join(unchanged, "leaf", "left")
            .join(by_id, expr("doc_id <=> id"), "left")
            .select(*self.leaves.columns, coalesce("unchanged", "other").alias("claim"))
        )
        return (
            self._with_proofs(leaves_to_verify)
            .withColumn("folded_root", root_from_proof(col("claim"), col("proof")))
            .withColumn("verified", col("folded_root").eqNullSafe(self.root))
            .drop("claim")
        )

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``source`` and ``leaf`` for the added or changed rows in ``docs``."""
        leaves = _build_leaves(docs, self.fields)
        known_leaves = self.leaves.select("leaf").distinct()
        return leaves.join(known_leaves, "leaf", "left_anti").select(leaves.columns)

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        merkle = _MerkleLevels(self.fanout)
        with_parents = leaves.withColumns({"tree": struct("source"), **merkle.place})
        # Avoid a broadcast join: proofs compress well, so file size badly understates broadcast size.
        joined = with_parents.join(self.runs.hint("merge"), ["tree", "parent"])
        return joined.select(*leaves.columns, "subroot", merkle.child_proof)


def write_manifest(
    docs: DataFrame,
    folder: str,
    fields: Sequence[str] = DEFAULT_FIELDS,
    fanout: int = FANOUT,
) -> Manifest:
    """Write the manifest of ``docs``, which must have ``doc_id`` and ``source``, to a new ``folder``.

    Every row becomes a leaf, including duplicates and rows with a null id. Its ``fields`` are hashed
    in full; other columns are ignored. Nulls sort first, sources sort by UTF-8 bytes, and ties on id
    are broken by digest. Runs of ``fanout`` nodes are hashed until one node remains. The last run
    may hold a single node, but a source's only leaf is its own subroot. Empty input gives an empty
    manifest.
    """
    spark = docs.sparkSession
    merkle = _MerkleLevels(fanout)
    if files.entries(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    with IntermediateStore() as store, frugal_settings(spark):
        order = [col("doc_id"), col("leaf")]
        ranked = ordered_rank(
            store.table(_build_leaves(docs, fields)), order, by=["source"]
        )
        ranked.selectExpr(
            "doc_id", "source", "rank - 1 AS position", "leaf"
        ).write.parquet(f"{folder}/leaves")
        lower_levels = merkle.levels(
            store, _to_tree_nodes(ranked, "struct(source)", "leaf")
        )

        subroots = lower_levels[-1].selectExpr("tree", "digest AS subroot")
        sources = ordered_rank(subroots, [col("tree.source")])
        upper_levels = merkle.levels(store, _to_tree_nodes(sources, "0", "subroot"))
        roots = upper_levels[-1].selectExpr(
            "tree", "digest AS subroot", f"{_EMPTY_PROOF_SQL} AS proof"
        )
        subroot_proofs = merkle.children(merkle.lowest_runs(upper_levels, roots))
        source_proofs = sources.join(
            subroot_proofs.selectExpr("parent + 1 AS rank", "proof"), "rank"
        )

        runs = merkle.lowest_runs(
            lower_levels, source_proofs.select("tree", "subroot", "proof")
        )
        runs.drop("digest").write.parquet(f"{folder}/runs")
        root = upper_levels[-1].agg(first("digest")).first()[0]
    summary = {"root": root, "fields": list(fields), "fanout": fanout}
    files.commit_json(spark, f"{folder}/{_SUMMARY_FILE}", summary)
    return Manifest.read(spark, folder)


def _build_leaves(docs: DataFrame, fields: Sequence[str]) -> DataFrame:
    keys = col("doc_id").cast("long"), col("source").cast("string")
    return docs.select(*keys, leaf_digest(fields).alias("leaf"))


def _to_tree_nodes(ranked: DataFrame, tree_expr: str, digest_expr: str) -> DataFrame:
    position_exprs = "rank - 1 AS position", "group_size AS width"
    return ranked.selectExpr(
        f"{tree_expr} AS tree", *position_exprs, f"{digest_expr} AS digest"
    )


class _MerkleLevels:
    """Builds and traverses the levels of multiple Merkle trees in bounded runs of sibling nodes.

    A node has a ``tree``, ``position``, ``digest`` and the ``width`` of its level. A run has its
    ``parent``'s index and ``digest``, the ``width`` of the child level and one slot per child.
    """

    def __init__(self, fanout: int):
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self.fanout = fanout
        self.slots = [f"slot_{slot}" for slot in range(fanout)]

    @property
    def place(self) -> dict[str, Column]:
        """Columns for a node's ``parent`` index and its ``slot`` within that parent."""
        operators = {"parent": "div", "slot": "%"}
        return {
            name: expr(f"position {op} {self.fanout}") for name, op in operators.items()
        }

    @property
    def child_proof(self) -> Column:
        """The proof of the child in ``slot``, derived from its run and its parent's ``proof``."""

        def siblings_sql(op: str) -> str:
            slot_exprs = (
                f"if({i} {op} slot, {name}, NULL)" for i, name in enumerate(self.slots)
            )
            return f"concat_ws('', {', '.join(slot_exprs)})"

        step = f"struct({siblings_sql('<')} AS before, {siblings_sql('>')} AS after)"
        return expr(f"if(width = 1, proof, concat(array({step}), proof)) AS proof")

    def levels(self, store: IntermediateStore, nodes: DataFrame) -> list[DataFrame]:
        """Materialize each level's runs bottom-up. Finished trees carry their root up unchanged."""
        levels = []
        max_width = nodes.agg(F.max("width")).first()[0] or 0
        pivot_exprs = [
            f"max(if(slot = {i}, digest, NULL)) AS slot_{i}" for i in range(self.fanout)
        ]
        digest = (
            f"if(width = 1, slot_0, sha2(concat_ws('', {', '.join(self.slots)}), 256))"
        )
        while not levels or max_width > self.fanout ** len(levels):
            by_parent = nodes.withColumns(self.place).groupBy("tree", "parent", "width")
            runs = by_parent.agg(*map(expr, pivot_exprs)).withColumn(
                "digest", expr(digest)
            )
            levels.append(store.table(runs))
            parent_width = f"(width - 1) div {self.fanout} + 1 AS width"
            nodes = levels[-1].selectExpr(
                "tree", "parent AS position", parent_width, "digest"
            )
        return levels

    def lowest_runs(self, levels: Sequence[DataFrame], roots: DataFrame) -> DataFrame:
        """Propagate each root's ``subroot`` and ``proof`` down and return the lowest-level runs."""
        runs = levels[-1].join(roots, "tree")
        for level in reversed(levels[:-1]):
            runs = level.join(self.children(runs).hint("merge"), ["tree", "parent"])
        return runs

    def children(self, runs: DataFrame) -> DataFrame:
        """Explode ``runs`` into children, each with its ``proof`` and next-level ``parent`` index."""
        exploded_slots = posexplode(array(*self.slots)).alias("slot", "child")
        position = expr(f"parent * {self.fanout} + slot AS parent")
        children = runs.select("*", exploded_slots).filter("child IS NOT NULL")
        return children.select("tree", position, "subroot", self.child_proof)
