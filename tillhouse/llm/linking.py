"""Group documents into connected components from an edge list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup_join

EDGE_SCHEMA = "a bigint, b bigint"


def build_spanning_forest(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges between ``a`` and ``b`` to at most one per node, preserving connectivity."""
    nodes, endpoints = np.unique(np.concatenate([a, b]), return_inverse=True)
    src, dst = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
        roots_differ = root[src] != root[dst]
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
    is_child = nodes[root] != nodes
    return pa.record_batch({"a": nodes[root][is_child], "b": nodes[is_child]})


def assign_component_ids(edges: DataFrame, nodes: DataFrame, key: str) -> DataFrame:
    """Assign each node a ``component_id``, the minimum ``doc_id`` in its component. Node keys must be unique."""
    components = connected_components(edges).withColumnRenamed("node", key)
    labelled = lookup_join(nodes, components, key, how="left").withColumn(
        "component", F.coalesce("component", key)
    )
    component_ids = labelled.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return lookup_join(labelled, component_ids, "component").select(key, "component_id")
