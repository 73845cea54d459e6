"""Exact searches, in which every compound is scored against every query.

``compounds`` has an integer key and ``fingerprints``; its other columns are carried into the
hits. ``queries`` has ``query_id`` and ``query_fingerprint``. Rows without a usable fingerprint
take no part on either side, and sides of different kinds are refused. Ties go to the smaller key,
so no result depends on partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, when
from pyspark.sql.types import StructType

from molspark.functions.fingerprints import (
    is_valid_fingerprint,
    get_fingerprint_kind,
    require_same_kind,
)
from molspark.kernels.arrays import smallest_k_indices, run_starts
from molspark.kernels.bits import SCORE_STEPS, BitVectors
from molspark.operators.ordering import argmax_key, require_positive, top_per_group
from molspark.operators.scan import Query, scan, take

DEFAULT_K = 20

SimilarityMeasure = Callable[[BitVectors, bytes], np.ndarray]
_RowsAndScores = tuple[np.ndarray, np.ndarray]
_HitSelector = Callable[[BitVectors, np.ndarray, Query], _RowsAndScores]


def filter_usable_compounds(compounds: DataFrame) -> DataFrame:
    return compounds.where(is_valid_fingerprint("fingerprints"))


def filter_usable_queries(queries: DataFrame) -> DataFrame:
    return queries.where(is_valid_fingerprint("query_fingerprint"))


def tversky(query_weight: float = 9, compound_weight: float = 1) -> SimilarityMeasure:
    """The unrounded Tversky index, with weights on the bits that only one side has.

    The weights count relative to their sum. A heavier query weight favours compounds that contain
    the query's features, however much else they have.
    """
    total_weight = query_weight + compound_weight
    if min(query_weight, compound_weight) < 0 or total_weight == 0:
        raise ValueError("the weights must not be negative or both zero")

    def measure(vectors: BitVectors, query: bytes) -> np.ndarray:
        common, _ = vectors.overlap(query)
        size = (
            query_weight * int.from_bytes(query).bit_count()
            + compound_weight * vectors.n_set
        )
        return np.divide(
            total_weight * common, size, out=np.zeros(len(size)), where=size > 0
        )

    return measure


def top_k(
    compounds: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_K,
    key: str = "db_index",
    measure: SimilarityMeasure = BitVectors.tanimoto,
) -> DataFrame:
    """Each query's ``k`` best compounds, with ``score`` and ``rank``.

    If the queries have a column ``k``, it lowers the limit query by query.
    """
    own_limit = ["k"] if "k" in queries.columns else []
    hits = _scan_for_hits(
        compounds, queries, own_limit, key, _top_k_selector(k, measure)
    )
    ranked = top_per_group(hits, ["query_id"], [desc("score"), key], k)
    return ranked.where(col("rank") <= col("k")).drop("k") if own_limit else ranked


def search_above_threshold(
    compounds: DataFrame, queries: DataFrame, threshold: float, key: str = "db_index"
) -> DataFrame:
    """Every query and compound that score at least ``threshold``. Nothing is shuffled."""

    def close(vectors: BitVectors, keys: np.ndarray, query: Query) -> _RowsAndScores:
        return vectors.at_least(query["query_fingerprint"], threshold)

    return _scan_for_hits(compounds, queries, [], key, close)


def fuse_by_campaign(
    compounds: DataFrame, queries: DataFrame, k: int = 100
) -> DataFrame:
    """Each campaign's ``k`` best compounds by their best score against any of its queries.

    A compound in the campaign's top ``k`` is also in the top ``k`` of every query that gives it
    that score, so only those lists are fused.
    """
    queries = queries.where(col("campaign_id").isNotNull())
    vectors = compounds.select("db_index", "fingerprints")
    fused = (
        _scan_for_hits(
            vectors,
            queries,
            ["campaign_id"],
            "db_index",
            _top_k_selector(k, BitVectors.tanimoto),
        )
        .groupBy("campaign_id", "db_index")
        .agg(
            argmax_key("query_id").alias("best_query_id"), F.max("score").alias("score")
        )
    )
    ranked = top_per_group(fused, ["campaign_id"], [desc("score"), "db_index"], k)
    return ranked.select("campaign_id", "rank", "db_index", "best_query_id", "score")


def best_per_series(
    members: DataFrame, queries: DataFrame, close: float = 0.5
) -> DataFrame:
    """Each query's best compound in each ``series``, and how many score at least ``close``."""

    def summarise(block: pa.RecordBatch, query_block: list[Query]):
        block = block.sort_by([("series", "ascending"), ("db_index", "ascending")])
        first = run_starts(block["series"].dictionary_encode().indices.to_numpy())
        starts = np.flatnonzero(first)
        series = np.cumsum(first) - 1
        vectors = BitVectors(block["fingerprints"])
        for query in query_block:
            scores = vectors.tanimoto(query["query_fingerprint"])
            leaders = np.flatnonzero(
                scores == np.maximum.reduceat(scores, starts)[series]
            )
            rows = leaders[run_starts(series[leaders])]
            yield {
                "query_id": query["query_id"],
                **take(block, ["series", "db_index"], rows),
                "score": scores[rows],
                "n_close": np.bincount(series[scores >= close], minlength=len(starts)),
            }

    per_block = scan(
        filter_usable_compounds(members).select("series", "db_index", "fingerprints"),
        _query_vectors(queries, members),
        summarise,
        "query_id bigint, series string, db_index bigint, score double, n_close bigint",
    )
    return per_block.groupBy("query_id", "series").agg(
        argmax_key("db_index").alias("db_index"),
        F.max("score").alias("score"),
        F.sum("n_close").alias("n_close"),
    )


def score_histogram(
    compounds: DataFrame, queries: DataFrame, n_bins: int = 20
) -> DataFrame:
    """Compounds per query and bin of unrounded similarity; bin ``n_bins`` holds exact matches."""

    def bins(vectors: BitVectors, query: bytes) -> np.ndarray:
        common, either = vectors.overlap(query)
        return n_bins * common // np.maximum(either, 1)

    from_the_top = Window.partitionBy("query_id").orderBy(desc("bin"))
    counts = _count_by_bin(compounds, queries, bins)
    return counts.withColumn("n_at_least", F.sum("n_compounds").over(from_the_top))


def score_quantiles(
    compounds: DataFrame,
    queries: DataFrame,
    permilles: Sequence[int] = (500, 900, 990, 999),
) -> DataFrame:
    """Quantiles of each query's scores. They are exact, since a score has only 10,001 values."""

    def steps(vectors: BitVectors, query: bytes) -> np.ndarray:
        return np.rint(vectors.tanimoto(query) * SCORE_STEPS).astype(np.int32)

    query = Window.partitionBy("query_id")
    return (
        _count_by_bin(compounds, queries, steps)
        .withColumn("up_to", F.sum("n_compounds").over(query.orderBy("bin")))
        .withColumn("total", F.sum("n_compounds").over(query))
        .withColumn("permille", explode(lit(list(permilles))))
        .where(col("up_to") * 1000 >= col("total") * col("permille"))
        .groupBy("query_id", "permille")
        .agg((F.min("bin") / SCORE_STEPS).alias("score"))
    )


def compare_encodings(
    compounds: DataFrame, queries: DataFrame, k: int = DEFAULT_K
) -> DataFrame:
    """Each query's ``k`` best by ``old`` and by ``new`` fingerprints, which both sides have.

    A compound in either list gets both scores, and a null rank in a list that lacks it.
    """
    require_positive(k=k)
    encodings = ("old", "new")
    usable = is_valid_fingerprint("old") & is_valid_fingerprint("new")

    def best_by_either(block: pa.RecordBatch, query_block: list[Query]):
        vectors = {name: BitVectors(block[name]) for name in encodings}
        keys = block["db_index"].to_numpy()
        for query in query_block:
            scores = {name: vectors[name].tanimoto(query[name]) for name in encodings}
            for name in encodings:
                rows = smallest_k_indices(-scores[name], keys, k)
                found = {
                    "by": name,
                    "db_index": keys[rows],
                    "score": scores[name][rows],
                }
                yield query | found | {
                    f"{each}_score": scores[each][rows] for each in encodings
                }

    hits = scan(
        compounds.where(usable).select("db_index", *encodings),
        queries.where(usable).select("query_id", *encodings),
        best_by_either,
        "query_id bigint, by string, db_index bigint, score double, old_score double, "
        "new_score double",
    )
    ranked = top_per_group(hits, ["query_id", "by"], [desc("score"), "db_index"], k)
    return ranked.groupBy("query_id", "db_index").agg(
        *(
            F.min(when(col("by") == by, col("rank"))).alias(f"{by}_rank")
            for by in encodings
        ),
        *(F.min(f"{by}_score").alias(f"{by}_score") for by in encodings),
    )


def require_comparable(compounds: DataFrame, queries: DataFrame) -> None:
    require_same_kind(
        compounds=get_fingerprint_kind(compounds.schema),
        queries=get_fingerprint_kind(queries.schema, "query_fingerprint"),
    )


def _query_vectors(queries: DataFrame, compounds: DataFrame, *extra: str) -> DataFrame:
    require_comparable(compounds, queries)
    return filter_usable_queries(queries).select(
        "query_id", "query_fingerprint", *extra
    )


def _top_k_selector(k: int, measure: SimilarityMeasure) -> _HitSelector:
    require_positive(k=k)

    def best(vectors: BitVectors, keys: np.ndarray, query: Query) -> _RowsAndScores:
        scores = measure(vectors, query["query_fingerprint"])
        rows = smallest_k_indices(-scores, keys, min(k, query.get("k", k)))
        return rows, scores[rows]

    return best


def _scan_for_hits(
    compounds: DataFrame,
    queries: DataFrame,
    query_columns: list[str],
    key: str,
    choose: _HitSelector,
) -> DataFrame:
    """The rows that ``choose`` picks from each block of compounds for each query."""
    queries = _query_vectors(queries, compounds, *query_columns)
    carried = compounds.drop("fingerprints").schema
    names = carried.fieldNames()

    def compare(block: pa.RecordBatch, query_block: list[Query]):
        vectors = BitVectors(block["fingerprints"])
        keys = block[key].to_numpy()
        for query in query_block:
            rows, scores = choose(vectors, keys, query)
            if len(rows):
                yield {**query, **take(block, names, rows), "score": scores}

    schema = StructType([*queries.drop("query_fingerprint").schema, *carried])
    return scan(
        filter_usable_compounds(compounds),
        queries,
        compare,
        schema.add("score", "double"),
    )


def _count_by_bin(
    compounds: DataFrame, queries: DataFrame, bins: SimilarityMeasure
) -> DataFrame:
    def count(block: pa.RecordBatch, query_block: list[Query]):
        vectors = BitVectors(block["fingerprints"])
        for query in query_block:
            counts = np.bincount(bins(vectors, query["query_fingerprint"]))
            filled = np.flatnonzero(counts)
            yield {
                "query_id": query["query_id"],
                "bin": filled,
                "n_compounds": counts[filled],
            }

    per_block = scan(
        filter_usable_compounds(compounds).select("db_index", "fingerprints"),
        _query_vectors(queries, compounds),
        count,
        "query_id bigint, bin int, n_compounds bigint",
    )
    return per_block.groupBy("query_id", "bin").agg(
        F.sum("n_compounds").alias("n_compounds")
    )
