"""Graph algorithms on edge tables. Each iteration is materialized to truncate lineage."""

from __future__ import annotations

from functools import partial, reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, min_by, struct

from molspark.functions.batches import Batches, coalesce_batches, map_batches
from molspark.kernels.arrays import splitmix64, run_starts, union_components
from molspark.operators.joins import lookup_join
from molspark.runtime import (
    MaterializedFrame,
    stage,
    stage_and_clean_shuffle,
    stage_as_table,
)

# Maximum number of edges a task holds in memory at a time.
EDGES_PER_TASK = 2_000_000
# A frontier round is cheaper than computing connected components, and is worthwhile as long as
# at most this fraction of the edges remains afterwards.
_MIN_SHRINK_FACTOR = 0.9


def connected_components(edges: DataFrame | MaterializedFrame) -> MaterializedFrame:
    """Label each ``node`` of the edges ``(a, b)`` with an arbitrary member of its ``component``.

    Each task computes local components, each node joins the one with the lowest random priority,
    and edges between different groups carry over to the next iteration. The graph shrinks by a
    constant factor per iteration, even on path graphs (Łącki et al., "Connected Components at Scale
    via Local Contractions", 2018), and no node's adjacency list is ever collected in one place.
    """
    edges, labels = stage(edges), None
    for seed in count():
        with edges.sized_tasks():
            groups, edges = _contract_graph(edges.frame, seed)
        if labels is None:
            labels = groups.renamed("node", "component")
        else:
            with labels.sized_tasks():
                labels = stage(_relabel(labels.frame, "component", groups))
        if edges.n_rows == 0:
            return labels


def sparsify_edges(edges: DataFrame) -> DataFrame:
    """Reduce to at most one edge per node per task, preserving connectivity without a shuffle."""
    star_edges = _find_local_components(edges, seed=0).where(
        col("node") != col("leader")
    )
    return star_edges.select(col("leader").alias("a"), col("node").alias("b"))


def cluster_by_leader(edges: DataFrame) -> DataFrame:
    """Run leader clustering: in order, each unassigned node claims its unassigned neighbours.

    Nodes are ordered by ``(turn, a)``, and each edge is directed from ``a`` to a later neighbour
    ``b``. The result contains the ``leader`` of every assigned ``node``.

    Components that fit in one task are processed sequentially. In larger ones, all nodes with no
    earlier unassigned neighbour (the frontier) are processed in parallel, until the remaining
    graph splits into components that fit.
    """
    all_edges = active_edges = stage_and_clean_shuffle(edges.select("a", "b", "turn"))
    assigned = [all_edges.frame.select("b").limit(0)]
    n_rounds, prev_edge_count = 2, np.inf
    while EDGES_PER_TASK < active_edges.n_rows <= _MIN_SHRINK_FACTOR * prev_edge_count:
        prev_edge_count = active_edges.n_rows
        newly_assigned, active_edges = _assign_frontier(active_edges.frame)
        assigned.append(newly_assigned)
    while active_edges.n_rows:
        components = connected_components(active_edges).renamed("a", "component")
        labelled_edges = lookup_join(active_edges.frame, components, ["a"])
        large_components = stage(
            labelled_edges.groupBy("component")
            .count()
            .where(col("count") > EDGES_PER_TASK)
        )
        small_component_edges = lookup_join(
            labelled_edges, large_components, ["component"], "left_anti"
        )
        sorted_edges = small_component_edges.repartition(
            "component"
        ).sortWithinPartitions("component", "turn", "a")
        assigned.append(
            map_batches(sorted_edges, _assign_leaders_sequentially, "b bigint")
        )
        if large_components.n_rows == 0:
            break
        large_component_edges = lookup_join(
            labelled_edges, large_components, ["component"], "left_semi"
        )
        active_edges = stage_as_table(large_component_edges.select("a", "b", "turn"))
        for _ in range(n_rounds):
            if active_edges.n_rows:
                newly_assigned, active_edges = _assign_frontier(active_edges.frame)
                assigned.append(newly_assigned)
        n_rounds *= 2

    followers = reduce(DataFrame.union, assigned).withColumnRenamed("b", "a")
    return (
        lookup_join(all_edges.frame, followers, ["a"], "left_anti")
        .groupBy(col("b").alias("node"))
        .agg(min_by("a", struct("turn", "a")).alias("leader"))
    )


def _contract_graph(
    edges: DataFrame, seed: int
) -> tuple[MaterializedFrame, MaterializedFrame]:
    """Return the node-to-group mapping and the edges between different groups."""
    local_components = _find_local_components(edges, seed)
    groups = stage(local_components.groupBy("node").agg(min_by("leader", "priority")))
    group_edges = _relabel(_relabel(edges.select("a", "b"), "a", groups), "b", groups)
    group_edges = group_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
    return groups, stage_as_table(group_edges.where(col("a") != col("b")).distinct())


def _find_local_components(edges: DataFrame, seed: int) -> DataFrame:
    return map_batches(
        edges.select("a", "b"),
        partial(_merge_locally, seed=seed, n_edges=EDGES_PER_TASK),
        "node bigint, leader bigint, priority bigint",
    )


def _relabel(rows: DataFrame, column: str, groups: MaterializedFrame) -> DataFrame:
    joined = lookup_join(rows, groups.renamed(column, "_group"), [column], "left")
    return joined.withColumn(column, coalesce("_group", column)).select(rows.columns)


def _merge_locally(batches: Batches, seed: int, n_edges: int) -> Batches:
    for edges in coalesce_batches(batches, n_edges):
        endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
        hashes = splitmix64(splitmix64(endpoints) + np.uint64(seed)).view(np.int64)
        priority, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        root = union_components(np.arange(len(priority)), *inverse.reshape(2, -1))
        nodes = endpoints[first_indices]
        yield pa.record_batch(
            [nodes, nodes[root], priority[root]], ["node", "leader", "priority"]
        )


def _assign_leaders_sequentially(batches: Batches) -> Batches:
    """Yield the nodes assigned to a leader, given edges sorted by ``component`` and ``turn``.

    A node's outgoing edges are processed together, or skipped if the node is already assigned.
    """
    current_component, assigned = None, set()
    for edges in batches:
        starts = np.flatnonzero(run_starts(edges["a"].to_numpy()))
        components, nodes = (
            edges[name].to_numpy()[starts].tolist() for name in ("component", "a")
        )
        ranges = pairwise([*starts.tolist(), len(edges)])
        neighbours = edges["b"].to_numpy()
        newly_assigned = []
        for component, node, (start, end) in zip(components, nodes, ranges):
            if component != current_component:
                current_component, assigned = component, set()
            if node not in assigned:
                unassigned = set(neighbours[start:end].tolist()) - assigned
                assigned |= unassigned
                newly_assigned += unassigned
        yield pa.record_batch([pa.array(newly_assigned, pa.int64())], ["b"])


def _assign_frontier(edges: DataFrame) -> tuple[DataFrame, MaterializedFrame]:
    """Return the nodes assigned to leaders with no incoming edges, and the remaining edges."""
    blocked_nodes = edges.select(col("b").alias("a")).distinct()
    assigned = stage(
        lookup_join(edges, blocked_nodes, ["a"], "left_anti").select("b").distinct()
    )
    for endpoint in ("a", "b"):
        edges = lookup_join(edges, assigned.renamed(endpoint), [endpoint], "left_anti")
    return assigned.frame, stage_and_clean_shuffle(edges)
