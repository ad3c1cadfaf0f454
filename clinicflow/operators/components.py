"""Connected components by iterative graph contraction.

Each iteration partitions the edges, merges the nodes connected within each partition, and rewrites
the edges between the merged nodes. Edges are partitioned by an endpoint chosen at random in each
iteration, so even a long chain shrinks by a constant fraction. A smaller graph needs fewer
partitions, so each holds more of the graph and contraction accelerates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from clinicflow.operators.joins import find_hot_keys, lookup_join
from clinicflow.scratch import materialized, release, stage
from clinicflow.session import register_pickle_by_value, get_shuffle_partitions

register_pickle_by_value(__name__)

_EDGES_PER_TASK = 1_000_000


@materialized
def connected_components(
    edges: DataFrame, edges_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` linked by ``a, b`` edges with the smallest node in its ``component``."""
    edges = stage(_normalize_edges(edges))
    label_history = []
    for seed in count():
        num_partitions = math.ceil(edges.count() / edges_per_task)
        if seed == 0:
            num_partitions = max(
                num_partitions, get_shuffle_partitions(edges.sparkSession)
            )
        if num_partitions == 0:
            break
        local_labels = _merge_within_partitions(edges, num_partitions, seed)
        if num_partitions == 1:
            label_history.append(local_labels)
            break
        merged = stage(
            local_labels.groupBy("node").agg(F.min("component").alias("component"))
        )
        label_history.append(merged)
        # A node that appears in several partitions connects its local components.
        roots = local_labels.toDF("node", "a")
        release(edges)
        edges = stage(
            _normalize_edges(
                lookup_join(roots, merged.toDF("node", "b"), ["node"], spread_by=["a"])
            )
        )
        release(local_labels)

    labels = label_history.pop()
    for previous_labels in reversed(label_history):
        label_mapping = labels.toDF("component", "merged_into")
        labels = lookup_join(
            previous_labels, label_mapping, ["component"], spread_by=["node"]
        ).select("node", coalesce("merged_into", "component").alias("component"))
        labels = stage(labels)
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
    return edges.filter("a != b").select(*endpoints).distinct()


def _merge_within_partitions(
    edges: DataFrame, num_partitions: int, seed: int
) -> DataFrame:
    partitioned = (
        edges.coalesce(1)
        if num_partitions == 1
        else _partition_edges(edges, num_partitions, seed)
    )
    return stage(
        partitioned.mapInArrow(
            _find_local_components, edges.toDF("node", "component").schema
        )
    )


def _partition_edges(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    a = xxhash64("a", lit(seed))
    b = xxhash64("b", lit(seed))
    hot_keys = find_hot_keys(
        edges.select(explode(array("a", "b")).alias("node")), ["node"]
    )
    # Hash a high-degree node's edges individually to avoid skew. Each task still contracts its
    # share into one node.
    is_hot = xxhash64("a").isin(hot_keys) | xxhash64("b").isin(hot_keys)
    return edges.repartition(
        num_partitions, when(is_hot, a.bitwiseXOR(b)).otherwise(least(a, b))
    )


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run vectorised union-find on one partition: link roots to smaller ones, then compress paths."""
    buffered = list(batches)
    if not buffered:
        return
    endpoints = pa.chunked_array(
        [batch[column] for column in ("a", "b") for batch in buffered]
    )
    nodes = pc.unique(endpoints).sort()
    a, b = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pa.record_batch({"node": nodes, "component": nodes.take(root)})
