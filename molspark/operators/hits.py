"""Process user-saved hits: ``export_id``, ``query_smiles``, ``id``, ``smiles`` and ``score``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, lit, when

from molspark.functions.fingerprints import tanimoto
from molspark.functions.keys import empty_to_null, has_text
from molspark.functions.structures import morgan_fingerprint
from molspark.operators.joins import lookup_join, prefilter_by_keys
from molspark.operators.ordering import rank_within, top_per_group
from molspark.operators.search import DEFAULT_K
from molspark.runtime import materialize, run_concurrently, stage


def rescore_hits(hits: DataFrame) -> DataFrame:
    """Recompute each hit's Tanimoto similarity to its query and rerank within each export."""
    similarity = tanimoto(
        morgan_fingerprint("smiles"), morgan_fingerprint("query_smiles")
    )
    scored = materialize(
        hits.withColumn("tanimoto_similarity", similarity).drop("query_smiles")
    )
    order_by = [
        desc("tanimoto_similarity"),
        *map(asc_nulls_last, ["id", "smiles", "score"]),
    ]
    return rank_within(scored, ["export_id"], order_by).select(
        "export_id",
        col("rank").cast("int"),
        "id",
        "smiles",
        "score",
        "tanimoto_similarity",
    )


def merge_hits(hits: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Return the top ``k`` hits by saved score for each ``query_smiles``, across all exports."""
    valid_hits = hits.where(has_text("query_smiles") & col("score").between(0, 1))
    order_by = [
        desc("score"),
        "export_id",
        asc_nulls_last("id"),
        asc_nulls_last("smiles"),
    ]
    ranked = top_per_group(valid_hits, ["query_smiles"], order_by, k)
    return ranked.select("query_smiles", "rank", "export_id", "id", "smiles", "score")


def recheck_hits(hits: DataFrame, library: DataFrame) -> DataFrame:
    """Classify each distinct hit as 'listed', 'renamed', 'changed' or 'gone' in the library.

    The library is deduplicated on the join key before each join to prevent fan-out.
    """
    distinct_hits = stage(hits.select("export_id", "id", "smiles").distinct())
    valid_listings = library.where(has_text("id")).select(
        "id", empty_to_null("smiles").alias("smiles")
    )
    id_matches = (
        prefilter_by_keys(valid_listings, distinct_hits, ["id"])
        .distinct()
        .withColumn("listed", lit(True))
    )
    smiles_matches = prefilter_by_keys(
        valid_listings, distinct_hits, ["smiles"]
    ).groupBy("smiles")
    listings, smallest_ids = run_concurrently(
        hits.sparkSession,
        lambda: stage(id_matches),
        lambda: stage(smiles_matches.agg(F.min("id").alias("smallest_id"))),
    )
    known_ids = listings.frame.select("id", col("listed").alias("id_known")).distinct()

    joined = lookup_join(distinct_hits.frame, listings, ["id", "smiles"], "left")
    joined = lookup_join(joined, smallest_ids, ["smiles"], "left")
    joined = lookup_join(joined, known_ids, ["id"], "left")
    status = (
        when(col("listed"), "listed")
        .when(col("smallest_id").isNotNull(), "renamed")
        .when(col("id_known"), "changed")
        .otherwise("gone")
    )
    current_id = when(col("listed"), col("id")).otherwise(col("smallest_id"))
    status_cols = [status.alias("status"), current_id.alias("current_id")]
    return joined.select("export_id", "id", "smiles", *status_cols)
