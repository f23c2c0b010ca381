"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, struct

from cardsignal.llm.intermediates import IntermediateStore, broadcast_if_small

COMPONENT_SCHEMA = "node bigint, component bigint"


def connected_components(store: IntermediateStore, input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, the smallest reachable node. Roots are omitted.

    ``input_edges`` has two node id columns. Each batch is first contracted locally. Then large-star
    and small-star steps alternate until the graph is a star forest (Kiveris et al., 2014), which
    takes few iterations even on a chain. Neighbours are only ever aggregated, so no task holds a
    node's full adjacency list.
    """
    edges = store.table(input_edges.mapInArrow(as_stars, COMPONENT_SCHEMA))
    while not _is_star_forest(edges):
        edges = store.table(_large_star(_small_star(edges)))
    return edges


def update_components(
    store: IntermediateStore, components: DataFrame, edges: DataFrame
) -> DataFrame:
    """Merge new ``edges`` into ``components``, treating each existing component as one node."""
    if components.isEmpty():
        return connected_components(store, edges)
    for column in edges.columns:
        edges = _relabel_nodes(edges, column, components)
    updates = connected_components(store, edges)
    return store.table(
        _relabel_nodes(components, "component", updates).unionByName(updates)
    )


def select_group_representatives(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Select one row of ``docs`` per ``component_id``. ``groups`` has one row per row of ``docs``.

    The representative is the row whose ``doc_id`` equals the component id, with ties broken by the
    smallest text. Only duplicate ids need that comparison, so only their texts are shuffled for it.
    """
    root_counts = broadcast_if_small(
        groups.filter("doc_id = component_id").groupBy("doc_id").count()
    )
    keyed_docs = docs.select(col("doc_id").cast("long"), struct("*").alias("row"))
    representatives = keyed_docs.join(
        root_counts.filter("count = 1"), "doc_id", "left_semi"
    )
    if not (duplicate_ids := root_counts.filter("count > 1")).isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy("row.text")
        )
        ranked = keyed_docs.join(duplicate_ids, "doc_id", "left_semi").withColumn(
            "place", row_number
        )
        representatives = representatives.union(
            ranked.filter("place = 1").drop("place")
        )
    return representatives.select("row.*")


def _relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component id, if it has one."""
    labelled = df.join(components.toDF(column, "label"), column, "left")
    return labelled.withColumn(column, coalesce("label", column)).select(df.columns)


def as_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each batch of edges into stars, linking nodes to their smallest reachable node."""
    for batch in batches:
        nodes, endpoints = np.unique(
            [column.to_numpy() for column in batch.columns], return_inverse=True
        )
        root = np.arange(len(nodes))
        while (root[endpoints[0]] != root[endpoints[1]]).any():
            np.minimum.at(
                root, root[endpoints].max(axis=0), root[endpoints].min(axis=0)
            )
            while (root[root] != root).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "component": nodes[root]}).filter(
            nodes[root] < nodes
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    # Rebalancing makes the aggregate a plain shuffled join input, which Spark requires in order to
    # split skewed join partitions.
    return (
        edges.groupBy("node").agg(F.min("component").alias("least")).hint("rebalance")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour."""
    return _relabel_nodes(edges, "component", _min_neighbours(edges)).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.selectExpr(
        "if(component = least, node, component) AS node", "least AS component"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (node, is_larger)"
    )
    node_status = endpoints.groupBy("node").agg(
        expr("any(is_larger) AND count(*) > 1 AS unsettled")
    )
    return not node_status.filter("unsettled").count()
