"""Weighted PageRank, iterated to convergence using joins."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from clinicflow.operators.joins import find_hot_keys, lookup_join, salted_join
from clinicflow.scratch import materialized, release, stage

# Iterations planned as one query before the scores are staged and checked for convergence.
_ITERATIONS_PER_CHECK = 5


@materialized
def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Return ``node, score`` for distinct non-null ``node`` rows and ``source, target, weight`` edges.

    A dangling node (no outgoing edges) distributes its score across all nodes. Scores sum to 1, and
    iteration stops once the L1 change in one iteration is below ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    node_count = nodes.count()
    if node_count == 0:
        return nodes.withColumn("score", lit(0.0))
    transitions = stage(_build_transitions(nodes, edges, damping, node_count))
    hot_keys = find_hot_keys(transitions, ["source"])

    def update_scores(scores: DataFrame) -> DataFrame:
        # Avoid a broadcast, which would send the edges or scores through the driver every iteration.
        joined = salted_join(
            transitions,
            scores.hint("shuffle_hash"),
            ["source"],
            ["target"],
            "inner",
            hot_keys,
        )
        return joined.groupBy(col("target").alias("source")).agg(
            F.sum(col("score") * col("share")).alias("score"),
            F.max(when(col("source") == col("target"), col("score"))).alias("before"),
        )

    teleport_edges = transitions.filter("source.node IS NULL")
    scores = teleport_edges.select(
        col("target").alias("source"), col("share").alias("score")
    )
    # Each iteration shrinks the error by at least the damping factor, bounding the iteration count.
    for _ in range(
        0, math.ceil(math.log(tolerance / 2, damping)), _ITERATIONS_PER_CHECK
    ):
        previous_scores = scores
        for _ in range(_ITERATIONS_PER_CHECK):
            scores = update_scores(scores)
        scores = stage(scores)
        release(previous_scores)
        if (
            scores.agg(F.sum(F.abs(col("score") - col("before")))).first()[0]
            < tolerance
        ):
            break

    node_scores = scores.select("source.node", "score").filter("node IS NOT NULL")
    return node_scores.withColumn(
        "score", col("score") / node_scores.agg(F.sum("score")).first()[0]
    )


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, damping: float, node_count: int
) -> DataFrame:
    """Build the transition matrix as ``source, target, share`` rows, with an extra teleport state.

    Random jumps go through the teleport state, which distributes its score uniformly, so iterations
    need no global sum. Relative node scores are unchanged. The teleport state has a null ``node``.
    Every state also has a self-loop, which exposes its previous score to each iteration.
    """
    node, teleport = col("node"), lit(None)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    weighted = lookup_join(edges, out_weights, ["source"], spread_by=["target"])
    node_weights = nodes.join(
        out_weights.withColumnRenamed("source", "node"), "node", "left"
    )
    teleport_prob = when(col("outgoing").isNull(), 1.0).otherwise(1 - damping)
    transitions = (
        weighted.select("source", "target", damping * col("weight") / col("outgoing"))
        .union(node_weights.select(node, teleport, teleport_prob))
        .union(nodes.select(teleport, node, lit(damping / node_count)))
        .union(nodes.limit(1).select(teleport, teleport, lit(1 - damping)))
        .union(nodes.select(node, node, lit(0.0)))
        .toDF("source", "target", "share")
    )
    # Wrap the join keys in structs so that the teleport state's null matches like any other value.
    states = [
        struct(col(column).alias("node")).alias(column)
        for column in ("source", "target")
    ]
    return transitions.select(*states, "share")
