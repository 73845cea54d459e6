"""Evaluation of fingerprint similarity against assay results."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, desc, try_divide

from molspark.kernels.bits import BitVectors
from molspark.operators.joins import fetch_join, lookup_join
from molspark.operators.neighbours import ANALOG_THRESHOLD
from molspark.operators.ordering import argmax_key, rank_within
from molspark.operators.scan import Query, group_row_indices, scan, take
from molspark.operators.search import filter_usable_compounds, filter_usable_queries
from molspark.operators.similarity_join import SimilarityJoin, distinct_fingerprints
from molspark.runtime import materialize


def label_compounds(compounds: DataFrame, assay_results: DataFrame) -> DataFrame:
    """Label usable compounds that have a result in a campaign: ``active`` if any result is."""
    labels = (
        assay_results.dropna(subset=["db_index", "active"])
        .groupBy("campaign_id", "db_index")
        .agg(bool_or("active").alias("active"))
    )
    vectors = filter_usable_compounds(compounds).select("db_index", "fingerprints")
    return fetch_join(labels, vectors, ["db_index"])


def roc_auc(scored: DataFrame) -> DataFrame:
    """Compute ROC AUC for each campaign with both classes, counting tied pairs as 0.5.

    ``score`` must be rounded so that the window runs over a small histogram, not every compound.
    """
    score_window = Window.partitionBy("campaign_id").orderBy("score")
    actives = col("actives")
    inactives = col("inactives")
    n_pairs = F.sum(actives).cast("double") * F.sum(inactives)
    return (
        scored.groupBy("campaign_id", "score")
        .agg(
            count_if("active").alias("actives"),
            count_if(~col("active")).alias("inactives"),
        )
        .withColumn("beaten", F.sum(inactives).over(score_window) - inactives / 2)
        .groupBy("campaign_id")
        .agg(
            F.sum(actives + inactives).alias("n_tested"),
            F.sum(actives).alias("n_active"),
            try_divide(F.sum(actives * col("beaten")), n_pairs).alias("auc"),
        )
        .where(col("auc").isNotNull())
    )


def measure_enrichment(
    labelled: DataFrame, queries: DataFrame, top_percent: int = 1
) -> DataFrame:
    """Compute each campaign's enrichment factor and AUC, ranking by maximum query similarity."""
    scored = materialize(_best_campaign_scores(labelled, queries))
    ranked = rank_within(scored, ["campaign_id"], [desc("score"), "db_index"])
    hit_rate = count_if("active") / count("*")
    return (
        lookup_join(ranked, roc_auc(scored), ["campaign_id"])
        .where((col("rank") - 1) * 100 < col("n_tested") * top_percent)
        .groupBy("campaign_id", "n_tested", "n_active", "auc")
        .agg((hit_rate / (col("n_active") / col("n_tested"))).alias("enrichment"))
    )


def find_cliffs(labelled: DataFrame, threshold: float = ANALOG_THRESHOLD) -> DataFrame:
    """Find activity cliffs: actives with close inactive analogs in the same campaign.

    Returns the nearest inactive analog and the number of inactive analogs for each such active.
    """
    labelled = materialize(labelled)
    join_columns = {"scope": col("campaign_id"), "side": (~col("active")).cast("int")}
    fingerprints = distinct_fingerprints(labelled.withColumns(join_columns))
    nearest_inactives = (
        SimilarityJoin(fingerprints, threshold)
        .closest()
        .groupBy("scope", "key")
        .agg(
            argmax_key("other_key").alias("inactive_key"),
            F.max("score").alias("score"),
            F.sum("n_copies").alias("n_inactive"),
        )
    )
    cliffs = lookup_join(
        fingerprints.frame.where("side = 0"), nearest_inactives, ["scope", "key"]
    )
    actives = labelled.where("active")
    cliffs = cliffs.withColumnRenamed("scope", "campaign_id")
    return lookup_join(actives, cliffs, ["campaign_id", "fingerprints"]).select(
        "campaign_id",
        col("db_index").alias("active_key"),
        "inactive_key",
        "score",
        "n_inactive",
    )


def _best_campaign_scores(labelled: DataFrame, queries: DataFrame) -> DataFrame:
    label_columns = ["campaign_id", "db_index", "active"]

    def score_block(block: pa.RecordBatch, query_block: list[Query]):
        for row_indices in group_row_indices(block["campaign_id"]):
            campaign = block["campaign_id"][row_indices[0]].as_py()
            query_fps = [
                q["query_fingerprint"]
                for q in query_block
                if q["campaign_id"] == campaign
            ]
            if query_fps:
                vectors = BitVectors(block["fingerprints"].take(row_indices))
                max_scores = reduce(np.maximum, map(vectors.tanimoto, query_fps))
                yield {**take(block, label_columns, row_indices), "score": max_scores}

    scores = scan(
        labelled,
        filter_usable_queries(queries)
        .select("campaign_id", "query_fingerprint")
        .dropna(),
        score_block,
        "campaign_id bigint, db_index bigint, active boolean, score double",
    )
    return scores.groupBy(label_columns).agg(F.max("score").alias("score"))
