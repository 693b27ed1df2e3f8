"""Connected components for graphs of any size and diameter.

Uses randomised contraction: each iteration maps every node to a representative (its leader) in the same component,
then rewrites the edges to connect the leaders. Leaders are chosen by random priority, so even a long path loses a
constant fraction of its nodes per iteration (Bögeholz, Brand and Todor, "In-database connected component analysis",
2020). The number of iterations is logarithmic, and each one processes a smaller graph than the last.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.storage.scratch import ScratchFolder, stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the id of one member.

    ``edges`` holds bigint node ids in columns ``a`` and ``b``. Self-loops are ignored.
    """
    with ScratchFolder(edges.sparkSession) as scratch:
        leader_mappings = []
        edges = scratch.stage(edges.filter("a <> b"))
        while not edges.isEmpty():
            leader_mappings.append(
                scratch.stage(_choose_leaders(edges, seed=len(leader_mappings)))
            )
            edges = scratch.stage(_contract_edges(edges, leader_mappings[-1]))
        components = edges.selectExpr("a AS node", "b AS component").limit(0)
        for leaders in reversed(leader_mappings):
            joined = lookup_join(
                leaders,
                components.withColumnRenamed("node", "leader"),
                "leader",
                how="left",
            )
            components = joined.selectExpr(
                "node", "coalesce(component, leader) AS component"
            )
        return stage(components)


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its leader: the node with the lowest seeded hash reachable within any single Arrow batch."""

    # Nested so that it is serialised with the job and executors do not need this package installed.
    def find_local_leaders(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            endpoints = np.column_stack(batch.columns).reshape(-1, 2)
            nodes, node_indices = np.unique(endpoints, axis=0, return_inverse=True)
            local_edges = node_indices.reshape(-1, 2)
            root = np.arange(len(nodes))
            while (root[local_edges[:, 0]] != root[local_edges[:, 1]]).any():
                np.minimum.at(
                    root, root[local_edges].max(axis=1), root[local_edges].min(axis=1)
                )
                while (root[root] != root).any():
                    root = root[root]
            yield pa.record_batch(
                {"node": nodes[:, 1], "lot": nodes[root, 0], "leader": nodes[root, 1]}
            )

    hashed_edges = edges.selectExpr(
        f"xxhash64(a, {seed}) AS lot_a", "a", f"xxhash64(b, {seed}) AS lot_b", "b"
    )
    local_leaders = hashed_edges.mapInArrow(
        find_local_leaders, "node bigint, lot bigint, leader bigint"
    )
    return local_leaders.groupBy("node").agg(F.min_by("leader", "lot").alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup_join(
            edges,
            leaders.selectExpr(f"node AS {endpoint}", f"leader AS leader_{endpoint}"),
            endpoint,
        )
    remaining_edges = edges.filter("leader_a <> leader_b")
    return remaining_edges.selectExpr(
        "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
    ).distinct()
