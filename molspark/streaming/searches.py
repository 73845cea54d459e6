"""Stream-static similarity searches over streams of requests, compounds or vendor changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    least,
    length,
    lit,
    sequence,
    shiftright,
    when,
)

from molspark.functions.fingerprints import is_valid_fingerprint
from molspark.jobs.search import queries_from_structures
from molspark.operators.joins import lookup_join
from molspark.operators.ordering import require_positive, top_per_group
from molspark.operators.search import DEFAULT_K, search_above_threshold, top_k
from molspark.operators.structures import with_fingerprints
from molspark.runtime import materialize, run_concurrently
from molspark.streaming.base import (
    Flow,
    StreamJob,
    append_once,
    is_batch_committed,
    deduplicate_stream,
)

_LARGEST_PAGE_BITS = 20


class SearchRequests(StreamJob):
    """Serves exact top-k search requests for saved queries.

    Results go to ``answers``, and invalid requests to ``rejects`` with a reason. Each micro-batch
    scans the compounds once, and each query is searched once, using its largest requested ``k``.
    """

    streamed_table = "search_requests"
    standing_tables = ("fingerprint_store", "search_queries")

    def __init__(
        self, spark: SparkSession, folder: str, compounds: DataFrame, queries: DataFrame
    ):
        super().__init__(spark, folder)
        self.compounds = compounds.select("db_index", "id", "fingerprints")
        self.queries = queries.select("query_id", "query_fingerprint")
        self.answers = self._table("answers", "request_id", "rank")
        self.rejects = self._table("rejects", "request_id")

    def flows(self, source: DataFrame) -> list[Flow]:
        return [
            Flow("requests", deduplicate_stream(source, ["request_id"]), self._serve)
        ]

    def _serve(self, batch: DataFrame, batch_id: int) -> None:
        query_validity = self.queries.select(
            "query_id", is_valid_fingerprint("query_fingerprint").alias("usable")
        )
        reject_reason = (
            when(col("k") < 1, "bad_k")
            .when(col("usable").isNull(), "unknown_query")
            .when(~col("usable"), "unusable_query")
        )
        requests = materialize(batch.fillna({"k": DEFAULT_K}))
        validated = lookup_join(
            requests, query_validity, ["query_id"], "left"
        ).withColumn("reason", reject_reason)
        rejected = validated.where(col("reason").isNotNull()).drop("usable")
        accepted = validated.where(col("reason").isNull()).select(
            "request_id", "query_id", "k"
        )
        run_concurrently(
            self.spark,
            lambda: append_once(self.rejects, rejected, batch_id),
            lambda: append_once(self.answers, self._answer(accepted), batch_id),
        )

    def _answer(self, requests: DataFrame) -> DataFrame:
        max_k_per_query = materialize(
            requests.groupBy("query_id").agg(F.max("k").alias("k"))
        )
        max_k = max_k_per_query.agg(F.max("k")).first()[0] or 1
        hits = top_k(
            self.compounds, self.queries.join(max_k_per_query, "query_id"), max_k
        )
        pages = explode(sequence(lit(1), _page_for_rank(col("k"))))
        results = lookup_join(
            requests.withColumn("page", pages),
            hits.withColumn("page", _page_for_rank(col("rank"))),
            ["query_id", "page"],
        )
        return results.where("rank <= k").select(
            "request_id", "rank", "db_index", "id", "score"
        )


class StandingTopK(StreamJob):
    """Maintains each query's running top-k ``hits``. Each batch is scored once and merged in."""

    streamed_table = "fingerprint_store"
    standing_tables = ("search_queries",)

    def __init__(
        self, spark: SparkSession, folder: str, queries: DataFrame, k: int = DEFAULT_K
    ):
        require_positive(k=k)
        super().__init__(spark, folder)
        self.queries, self.k = queries, k
        self.hits = self._table("hits", "query_id", "rank")

    def flows(self, source: DataFrame) -> list[Flow]:
        return [
            Flow(
                "compounds",
                source.select("db_index", "id", "fingerprints"),
                self._merge,
            )
        ]

    def _merge(self, compounds: DataFrame, batch_id: int) -> None:
        if is_batch_committed(self.hits, batch_id):
            return
        top_hits = top_k(compounds, self.queries, self.k)
        if self.hits.exists:
            candidates = top_hits.unionByName(self.hits.read()).drop("rank")
            top_hits = top_per_group(
                candidates, ["query_id"], [desc("score"), "db_index"], self.k
            )
        hit_lists = top_hits.select("query_id", "rank", "db_index", "id", "score")
        self.hits.replace(hit_lists, {"batch_id": batch_id})


class SimilarityAlerts(StreamJob):
    """Appends ``alerts`` when an added or amended structure is similar to a saved query."""

    streamed_table = "compound_changes"
    standing_tables = ("search_queries",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        queries: DataFrame,
        threshold: float = 0.6,
    ):
        super().__init__(spark, folder)
        self.queries = queries_from_structures(queries)
        self.threshold = threshold
        self.alerts = self._table("alerts", "change_id", "query_id")

    def flows(self, source: DataFrame) -> list[Flow]:
        upserts = source.where(col("op").isin("add", "amend"))
        structures = deduplicate_stream(
            upserts.select("change_id", "id", "smiles"), ["change_id"]
        )
        return [Flow("changes", structures, self._raise_alerts)]

    def _raise_alerts(self, changes: DataFrame, batch_id: int) -> None:
        structures = with_fingerprints(materialize(changes)).drop("smiles")
        matches = search_above_threshold(
            structures, self.queries, self.threshold, key="change_id"
        )
        append_once(
            self.alerts,
            matches.select("change_id", "query_id", "id", "score"),
            batch_id,
        )


def _page_for_rank(rank: Column) -> Column:
    """Return the page number for a rank. Page sizes double up to a fixed limit.

    A request joins only the pages it needs, so its cost is unaffected by requests with a larger
    ``k``, and a very long hit list is distributed across many tasks.
    """
    bit_length = length(F.bin(least(rank, lit(1 << _LARGEST_PAGE_BITS))))
    return bit_length + shiftright(rank, _LARGEST_PAGE_BITS)
