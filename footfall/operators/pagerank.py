"""PageRank by power iteration, without collecting edges or scores to the driver.

Iterations run in passes of several steps. Each pass is one Spark query and ends in a checkpoint,
so query plans stay short and a lost executor costs at most one pass.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.grouping import union_by_name
from footfall.operators.lookup import lookup
from footfall.sources.scratch import Scratch

logger = logging.getLogger(__name__)

STEPS_PER_PASS = 6


def compute_page_rank(
    edges: DataFrame, scratch: Scratch, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return each `node` with its `out_weight` and PageRank `score` (stationary probability).

    `edges` has one row per `source` and `target` with a `weight`. Every node must appear as a
    source, with a null target if necessary. The random walk follows an edge with probability
    `damping` and otherwise teleports to a random node. It always teleports from a dangling node.
    The L1 error of the scores is at most `tolerance`.

    Teleportation adds the same mass to every node, which only affects the scale of the scores. It
    is therefore a scalar, updated once per pass to match the mass that the nodes lose.
    """
    out_weight = F.sum(F.when(F.isnotnull("target"), F.col("weight")).otherwise(0))
    nodes = edges.groupBy("source").agg(out_weight.alias("out_weight"))
    node = F.col("source").alias("node")
    score = F.col("score")
    lost_mass = score * F.when(F.col("out_weight") > 0, 1 - damping).otherwise(1.0)
    scores = nodes.withColumn("score", F.lit(1.0))
    teleport_mass = scores.agg(F.avg(lost_mass)).first()[0]
    if teleport_mass is None:
        return scores.select(node, "out_weight", score)

    transitions = scratch.keep(
        compute_transition_weights(edges, nodes, damping), "moves"
    )
    while True:
        for _ in range(STEPS_PER_PASS):
            scores = step(scores, transitions, teleport_mass)
        scores = scratch.keep(scores, "scores")
        totals = scores.agg(
            F.sum(score), F.sum(F.abs(score - F.col("previous"))), F.avg(lost_mass)
        )
        total_score, l1_delta, teleport_mass = totals.first()
        error_bound = 2 * damping / (1 - damping) * l1_delta / total_score
        logger.info("scores are within %.1e of their limit", error_bound)
        if error_bound <= tolerance:
            return scores.select(
                node, "out_weight", (score / total_score).alias("score")
            )


def compute_transition_weights(
    edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Compute the `share` of its score that each `source` sends to each `target` per iteration.

    Each node also gets a zero-weight self-loop, which is the only row with its `out_weight`.
    """
    transitions = lookup(edges.where(F.isnotnull("target")), nodes, ["source"]).select(
        "source",
        "target",
        (F.col("weight") / F.col("out_weight") * damping).alias("share"),
    )
    return union_by_name(
        transitions, nodes.withColumns({"target": F.col("source"), "share": F.lit(0.0)})
    )


def step(scores: DataFrame, transitions: DataFrame, teleport_mass: float) -> DataFrame:
    """Run one power iteration and return each node's new `score` and its `previous` score.

    A hub's outgoing edges are split across tasks, and its incoming contributions are partially
    aggregated before the shuffle. Neither side is broadcast, because that would route it through
    the driver on every pass or step.
    """
    score = F.col("score")
    is_node_row = F.isnotnull("out_weight")
    scores = scores.select("source", "score").hint("shuffle_hash")
    contributions = lookup(transitions, scores, ["source"], "inner")
    return contributions.groupBy(F.col("target").alias("source")).agg(
        (F.sum(score * F.col("share")) + teleport_mass).alias("score"),
        F.max(F.when(is_node_row, score)).alias("previous"),
        F.max("out_weight").alias("out_weight"),
    )
