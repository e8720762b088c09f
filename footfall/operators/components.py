"""Connected components using iterative joins and aggregations.

Each iteration is checkpointed, so query plans stay short and a lost executor costs at most one
iteration.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.lookup import lookup
from footfall.sources.scratch import Scratch

logger = logging.getLogger(__name__)


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return a `component` label for each `node` of the undirected graph with edges (`a`, `b`).

    Each iteration labels every node with a nearby node that has a small hash, then contracts nodes
    with the same label. Reseeding the hash each time shrinks any graph by a constant factor on
    average, so even a long chain needs few iterations, each on less data than the last (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020).
    """
    label_history = []
    while not label_history or not edges.isEmpty():
        labels = scratch.keep(
            _find_min_hash_neighbours(edges, seed=len(label_history)), "names"
        )
        label_history.append(labels)
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "a", labels), "b", labels
        ).where(F.col("a") != F.col("b"))
        contracted = contracted.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = scratch.keep(contracted.distinct(), "edges")
    logger.info("components found in %d passes", len(label_history))

    components = label_history.pop()
    for labels in reversed(label_history):
        components = _relabel_nodes(labels, "component", components)
    return components


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Label each `node` by taking two hops to the minimum-hash neighbour, itself included."""
    both_directions = F.array(
        F.struct(F.col("a").alias("node"), F.col("b").alias("neighbour")),
        F.struct(F.col("b").alias("node"), F.col("a").alias("neighbour")),
    )
    candidates = (
        F.struct(
            F.xxhash64(F.lit(seed), column).alias("draw"), F.col(column).alias("name")
        )
        for column in ("node", "neighbour")
    )
    min_hash_node = F.min(F.least(*candidates))["name"].alias("component")
    labels = edges.select(F.inline(both_directions)).groupBy("node").agg(min_hash_node)
    return _relabel_nodes(labels, "component", labels)


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its `component` from `labels`, if it has one."""
    mapping = labels.select(
        F.col("node").alias(column), F.col("component").alias("_name")
    )
    relabelled = lookup(df, mapping, [column]).withColumn(
        column, F.coalesce("_name", column)
    )
    return relabelled.drop("_name")
