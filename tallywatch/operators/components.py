"""Distributed connected components for graphs of any size.

Uses graph contraction, following Bögeholz, Brand and Todor, "In-database connected component
analysis" (2020). Each iteration merges nodes towards their lowest-hashed neighbours and reduces a
chain to about a third of its length, so n nodes take O(log n) progressively smaller iterations.
No component is ever collected.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallywatch.operators.skew import HotKeys, get_min_hot_key_rows
from tallywatch.sources.scratch import Scratch


def _edges(pairs: DataFrame) -> DataFrame:
    """Return the distinct (`node`, `neighbour`) edges in both directions, excluding self-loops."""
    reverse_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    both_directions = F.inline(F.array(F.struct("node", "neighbour"), reverse_edge))
    return (
        pairs.where(F.col("node") != F.col("neighbour"))
        .select(both_directions)
        .distinct()
    )


def _relabel(
    df: DataFrame, column: str, labels: DataFrame, hot_nodes: HotKeys
) -> DataFrame:
    """Replace each node in `column` with its `label`, leaving unlabelled nodes unchanged."""
    keyed = df.select(F.col(column).alias("node"), F.struct(*df.columns).alias("row"))
    labelled = hot_nodes.join(keyed, labels, "left")
    row = F.col("row").withField(column, F.coalesce("label", "node"))
    return labelled.select(row.alias("row")).select("row.*")


def _choose_merge_targets(
    edges: DataFrame, hot_nodes: HotKeys, scratch: Scratch
) -> DataFrame:
    """Label each node by taking two hops, each to the lowest hash of a node and its neighbours."""

    def hash_node(column: str) -> Column:
        return F.struct(F.xxhash64(column).alias("number"), F.col(column).alias("node"))

    min_hash_node = F.min(F.least(hash_node("node"), hash_node("neighbour")))["node"]
    # With both join sides materialized, Spark can itself split skewed keys too small to be salted.
    first_hop = scratch.materialize(
        edges.groupBy("node").agg(min_hash_node.alias("label"))
    )
    return _relabel(first_hop, "label", first_hop, hot_nodes)


def connected_components(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign a component `label` to each `node` or `neighbour` connected to another node.

    The label is one of the component's nodes. `pairs` is read once, and the result reads from
    `scratch`.
    """
    iterations = []
    edges, edge_count = scratch.materialize_counted(_edges(pairs))
    if not edge_count:
        return edges.toDF("node", "label")
    while edge_count:
        may_be_skewed = edge_count >= get_min_hot_key_rows(pairs.sparkSession)
        hot_nodes = HotKeys.of(edges, ["node"]) if may_be_skewed else HotKeys(["node"])
        labels = scratch.materialize(_choose_merge_targets(edges, hot_nodes, scratch))
        iterations.append((labels, hot_nodes))
        contracted = edges.where(F.col("node") < F.col("neighbour"))
        for endpoint in ("node", "neighbour"):
            contracted = _relabel(contracted, endpoint, labels, hot_nodes)
        edges, edge_count = scratch.materialize_counted(_edges(contracted))

    # Propagate the final labels back through the earlier iterations.
    final_labels, _ = iterations.pop()
    for labels, hot_nodes in reversed(iterations):
        final_labels = _relabel(labels, "label", final_labels, hot_nodes)
    return final_labels
