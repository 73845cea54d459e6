"""Diverse compound selection and within-series similarity metrics."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    desc,
    pmod,
    try_divide,
    xxhash64,
)

from molspark.functions.batches import Batches, coalesce_batches, map_batches
from molspark.functions.fingerprints import count_set_bits
from molspark.kernels import bits
from molspark.kernels.arrays import smallest_k_indices
from molspark.kernels.bits import BitVectors
from molspark.operators.joins import lookup_join
from molspark.operators.neighbours import ANALOG_THRESHOLD
from molspark.operators.ordering import require_positive, top_per_group
from molspark.operators.scan import ROWS_PER_BLOCK, Query, scan, take
from molspark.operators.search import (
    DEFAULT_K,
    filter_usable_compounds,
    filter_usable_queries,
)
from molspark.runtime import materialize, ship_package, task_count

# Candidates fetched per library scan. Exhausting a page triggers another scan.
PAGE_ROWS = 2048

_HIT_SCHEMA = "query_id bigint, db_index bigint, fingerprints binary, score double"
_PAGE_SCHEMA = f"{_HIT_SCHEMA}, n_kept int"
_SELECTED_SCHEMA = f"{_HIT_SCHEMA}, rank int, more boolean"


def pick_diverse(compounds: DataFrame, n_picks: int = 32) -> DataFrame:
    """Run MaxMin picking: start at the smallest key and repeatedly add the least similar compound.

    Each scan fetches a page of the compounds least similar to the current picks. Scores against
    the picks can only increase, so picking within the page is equivalent to a full scan per pick
    as long as its lowest remaining score does not exceed its initial highest score.
    """
    require_positive(n_picks=n_picks)
    library = filter_usable_compounds(compounds).where(
        count_set_bits("fingerprints") > 0
    )
    library = library.select("db_index", "id", "fingerprints")
    picks = library.orderBy("db_index").limit(1).toArrow().to_pylist()
    while (
        0 < len(picks) < n_picks
        and (page := _find_least_similar(library, picks)).num_rows
    ):
        vectors = BitVectors(page["fingerprints"])
        keys = page["db_index"].to_numpy()
        nearest_scores = page["nearest_score"].to_numpy().copy()
        page_boundary = (nearest_scores[-1], keys[-1])
        while len(picks) < n_picks:
            idx = smallest_k_indices(nearest_scores, keys, 1)[0]
            if (nearest_scores[idx], keys[idx]) > page_boundary:
                break
            picks.append(
                page.slice(idx, 1).to_pylist()[0]
                | {"nearest_score": nearest_scores[idx]}
            )
            nearest_scores = np.maximum(
                nearest_scores, vectors.tanimoto(picks[-1]["fingerprints"])
            )
            nearest_scores[idx] = np.inf

    schema = pa.schema(
        {
            "pick_no": "int32",
            "db_index": "int64",
            "id": "string",
            "nearest_score": "double",
        }
    )
    numbered = [
        pick | {"pick_no": pick_no} for pick_no, pick in enumerate(picks, start=1)
    ]
    return compounds.sparkSession.createDataFrame(
        pa.Table.from_pylist(numbered, schema)
    )


def select_diverse_hits(
    compounds: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_K,
    min_score: float = 0.3,
    too_close: float = ANALOG_THRESHOLD,
) -> DataFrame:
    """Greedily select the top hits per query, keeping pairwise similarity below ``too_close``.

    Each scan fetches a page of the top candidates not excluded by an already selected hit, and a
    single task processes it in rank order. Only queries that exhaust their page before reaching
    ``k`` hits need another scan.
    """
    require_positive(k=k)
    if min_score <= 0 or too_close > 1:
        raise ValueError("min_score must be above 0 and too_close at most 1")
    library = filter_usable_compounds(compounds).select("db_index", "fingerprints")
    page_rows = min(25 * k, PAGE_ROWS)

    def select_from_page(page: pa.Table) -> pa.Table:
        return _select_diverse_from_page(page, k, too_close, page_rows)

    def find_candidates(block: pa.RecordBatch, query_block: list[Query]):
        vectors = BitVectors(block["fingerprints"])
        keys = block["db_index"].to_numpy()
        for query in query_block:
            scores = vectors.tanimoto(query["query_fingerprint"])
            eligible = scores >= min_score
            for selected_fingerprint in query["kept"]:
                eligible &= vectors.tanimoto(selected_fingerprint) < too_close
            indices = np.flatnonzero(eligible)[
                smallest_k_indices(-scores[eligible], keys[eligible], page_rows)
            ]
            extra_cols = {"n_kept": len(query["kept"]), "score": scores[indices]}
            yield {
                "query_id": query["query_id"],
                **take(block, block.column_names, indices),
                **extra_cols,
            }

    query_vectors = filter_usable_queries(queries).select(
        "query_id", "query_fingerprint"
    )
    pending_queries = query_vectors.withColumn("kept", array().cast("array<binary>"))
    results = []
    while True:
        candidates = scan(library, pending_queries, find_candidates, _PAGE_SCHEMA)
        pages = top_per_group(
            candidates, ["query_id"], [desc("score"), "db_index"], page_rows
        )
        results.append(
            materialize(
                pages.groupBy("query_id").applyInArrow(
                    select_from_page, _SELECTED_SCHEMA
                )
            )
        )
        hits = reduce(DataFrame.union, results)
        unfinished = results[-1].where("more")
        if unfinished.isEmpty():
            return hits.select("query_id", "rank", "db_index", "score")
        selected = hits.groupBy("query_id").agg(
            collect_list("fingerprints").alias("kept")
        )
        pending_queries = query_vectors.join(unfinished, "query_id", "left_semi").join(
            selected, "query_id"
        )


def mean_similarity_by_series(members: DataFrame, block_rows: int = 256) -> DataFrame:
    """Compute the mean unrounded pairwise similarity for each series with at least two compounds.

    The mean is exact for a series that fits in one block of ``block_rows`` compounds. Larger series
    are hash-partitioned into blocks of about that size. Within-block pairs sample all compounds
    uniformly, giving an unbiased estimate.
    """
    ship_package(members.sparkSession)
    members = materialize(
        filter_usable_compounds(members).select("series", "db_index", "fingerprints")
    )
    series_sizes = members.groupBy("series").count().where(col("count") >= 2)
    block_id = pmod(xxhash64("db_index"), ceil(col("count") / block_rows))
    return (
        lookup_join(members, series_sizes, ["series"])
        .select("series", "fingerprints", block_id.alias("block"))
        .repartition(task_count(members), "series", "block")
        .groupBy("series", "block")
        .applyInArrow(
            _sum_similarities,
            "series string, size bigint, n_pairs bigint, total double",
        )
        .groupBy("series")
        .agg(
            F.sum("size").alias("n_compounds"),
            try_divide(F.sum("total"), F.sum("n_pairs")).alias("mean_similarity"),
        )
    )


def _find_least_similar(library: DataFrame, picks: list[dict]) -> pa.Table:
    """Return the page of unpicked compounds with the lowest ``nearest_score`` against the picks."""
    page_rows = PAGE_ROWS

    def score_batches(batches: Batches) -> Batches:
        for block in coalesce_batches(batches, ROWS_PER_BLOCK):
            vectors, keys = (
                BitVectors(block["fingerprints"]),
                block["db_index"].to_numpy(),
            )
            nearest_scores = reduce(
                np.maximum, (vectors.tanimoto(pick["fingerprints"]) for pick in picks)
            )
            unpicked = np.flatnonzero(
                ~np.isin(keys, [pick["db_index"] for pick in picks])
            )
            indices = unpicked[
                smallest_k_indices(nearest_scores[unpicked], keys[unpicked], page_rows)
            ]
            yield block.take(indices).append_column(
                "nearest_score", pa.array(nearest_scores[indices])
            )

    schema = "db_index bigint, id string, fingerprints binary, nearest_score double"
    scored = map_batches(library, score_batches, schema)
    return scored.orderBy("nearest_score", "db_index").limit(page_rows).toArrow()


def _select_diverse_from_page(
    page: pa.Table, k: int, too_close: float, page_rows: int
) -> pa.Table:
    page = page.sort_by("rank")
    vectors = BitVectors(page["fingerprints"])
    n_prior_hits = page["n_kept"][0].as_py()
    eligible = np.ones(page.num_rows, bool)
    indices = []
    while n_prior_hits + len(indices) < k and eligible.any():
        indices.append(int(eligible.argmax()))
        eligible &= (
            vectors.tanimoto(page["fingerprints"][indices[-1]].as_py()) < too_close
        )
    needs_next_page = page.num_rows == page_rows and n_prior_hits + len(indices) < k
    selected = page.take(indices).drop_columns(["rank", "n_kept"])
    selected = selected.append_column(
        "rank", pa.array(n_prior_hits + 1 + np.arange(len(indices)), pa.int32())
    )
    return selected.append_column("more", pa.array([needs_next_page] * len(indices)))


def _sum_similarities(block: pa.Table) -> pa.Table:
    vectors = bits.unpack(bits.as_matrix(block["fingerprints"])).astype(np.float32)
    intersection = (vectors @ vectors.T).astype(np.float64)
    union = intersection.diagonal() + intersection.diagonal()[:, None] - intersection
    total = np.triu(intersection / np.maximum(union, 1), 1).sum()
    size = block.num_rows
    sums = {"size": [size], "n_pairs": [size * (size - 1) // 2], "total": [total]}
    return pa.table({"series": block["series"][:1], **sums})
