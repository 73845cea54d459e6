"""Greedy selection of cluster centres over a similarity join, without materializing all pairs."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by, struct

from molspark.functions.batches import Batches
from molspark.operators.graphs import cluster_by_leader
from molspark.operators.joins import lookup_join
from molspark.operators.similarity_join import Pairs, SimilarityJoin
from molspark.runtime import MaterializedFrame, materialize, stage, stage_as_table

# Prune graphs with more edges per node first, while each pass retains at most this share of edges.
LINKS_PER_NODE, _WORTHWHILE_SHARE = 32, 0.8


def assign_centres(join: SimilarityJoin, nodes: MaterializedFrame) -> DataFrame:
    """Return each non-centre node with its centre, visiting nodes in ``(turn, key)`` order.

    ``nodes`` are the join's items with their ``turn`` and ``n_links``. A node with no earlier
    unassigned neighbour is a centre. While the graph is dense, these centres and their neighbours
    are pruned inside the join, so only the remaining edges are materialized as rows.
    """

    def aggregate_predecessors(candidates: MaterializedFrame) -> DataFrame:
        partials = join.reduce(
            _find_earliest_neighbours,
            "key long, leader long, turn long, n long",
            candidates,
        )
        earliest = min_by("leader", struct("turn", "leader")).alias("leader")
        return partials.groupBy("key").agg(earliest, F.sum("n").alias("n_earlier"))

    def assign_to_centres(
        centres: DataFrame, candidates: MaterializedFrame
    ) -> DataFrame:
        flagged = lookup_join(
            candidates.frame, centres.withColumn("leads", lit(True)), ["key"], "left"
        )
        return aggregate_predecessors(stage(flagged.fillna({"leads": False}))).select(
            "key", "leader"
        )

    def anti_join(
        candidates: MaterializedFrame, excluded: DataFrame | MaterializedFrame
    ) -> DataFrame:
        return lookup_join(candidates.frame, excluded, ["key"], "left_anti")

    unassigned, centres = nodes, []
    n_edges = (nodes.frame.agg(F.sum("n_links")).first()[0] or 0) // 2
    prev_n_edges = np.inf
    while n_edges > LINKS_PER_NODE * nodes.n_rows:
        pending = stage(aggregate_predecessors(unassigned))
        n_edges = pending.frame.agg(F.sum("n_earlier")).first()[0] or 0
        if (
            not LINKS_PER_NODE * nodes.n_rows
            < n_edges
            < _WORTHWHILE_SHARE * prev_n_edges
        ):
            break
        centres.append(materialize(anti_join(unassigned, pending).select("key")))
        resolved = centres[-1].union(
            assign_to_centres(centres[-1], unassigned).select("key")
        )
        unassigned = stage_as_table(anti_join(unassigned, resolved))
        prev_n_edges = n_edges

    assignments = cluster_by_leader(
        join.reduce(_build_arcs, "a bigint, b bigint, turn bigint", unassigned)
    )
    if not centres:
        return assignments
    centres.append(
        anti_join(unassigned, assignments.toDF("key", "leader")).select("key")
    )
    return assign_to_centres(reduce(DataFrame.union, centres), nodes)


def _orient_pairs(items: pa.RecordBatch, pairs: Pairs) -> Iterator[np.ndarray]:
    """Yield pairs as (earlier, later) row indices, ordered by ``turn``."""
    ranks = items["turn"].to_numpy()
    for a, b, _ in pairs:
        yield np.where(ranks[a] <= ranks[b], [a, b], [b, a])


def _build_arcs(items: pa.RecordBatch, pairs: Pairs) -> Batches:
    keys = items["key"].to_numpy()
    ranks = items["turn"].to_numpy()
    for earlier, later in _orient_pairs(items, pairs):
        yield pa.record_batch(
            {"a": keys[earlier], "b": keys[later], "turn": ranks[earlier]}
        )


def _find_earliest_neighbours(items: pa.RecordBatch, pairs: Pairs) -> Batches:
    """Yield each item's first predecessor and predecessor count, masked by ``leads`` if present."""
    keys = items["key"].to_numpy()
    ranks = items["turn"].to_numpy()
    is_eligible = (
        np.asarray(items["leads"])
        if "leads" in items.column_names
        else np.ones(len(keys), bool)
    )
    order = np.argsort(ranks, kind="stable")
    position = np.argsort(order)
    min_position = np.full(len(keys), len(keys))
    counts = np.zeros_like(keys)
    for earlier, later in _orient_pairs(items, pairs):
        earlier, later = earlier[is_eligible[earlier]], later[is_eligible[earlier]]
        np.minimum.at(min_position, later, position[earlier])
        np.add.at(counts, later, 1)
    matched_rows = np.flatnonzero(counts)
    leader_rows = order[min_position[matched_rows]]
    columns = [
        keys[matched_rows],
        keys[leader_rows],
        ranks[leader_rows],
        counts[matched_rows],
    ]
    yield pa.record_batch(columns, ["key", "leader", "turn", "n"])
