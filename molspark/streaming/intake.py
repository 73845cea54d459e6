"""Streaming ingestion jobs for vendor lines, catalog rows and fingerprints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from molspark.jobs.index import extend_index
from molspark.jobs.load import fingerprint_in_key_ranges
from molspark.operators.catalog import (
    get_loadable_rows,
    dedup_priority,
    get_invalid_key_rows,
)
from molspark.operators.deliveries import (
    LINE_KEY,
    apply_headers,
    is_header,
    read_headers,
)
from molspark.operators.joins import fetch_join, lookup_join
from molspark.runtime import materialize, run_concurrently, stage
from molspark.sources.fingerprint_table import FingerprintTable
from molspark.sources.signature_index import IndexSettings, SignatureIndex
from molspark.streaming.base import (
    Flow,
    StreamJob,
    append_once,
    compact_if_due,
    is_batch_committed,
    upsert_once,
    deduplicate_stream,
)


class DeliveryIntake(StreamJob):
    """Routes vendor lines to ``records`` or ``quarantine``, with per-delivery counts in ``tally``.

    A line that arrives before its header is quarantined as 'no_header' and reprocessed when the
    header arrives. State is keyed by line, so one large delivery does not cause skew.
    """

    streamed_table = "delivery_lines"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.headers = self._table("headers", "delivery_id")
        self.records = self._table("records", *LINE_KEY)
        self.quarantine = self._table("quarantine", *LINE_KEY)
        self.tally = self._table("tally", "delivery_id")

    def flows(self, source: DataFrame) -> list[Flow]:
        return [Flow("lines", deduplicate_stream(source, LINE_KEY), self._take_in)]

    def _take_in(self, batch: DataFrame, batch_id: int) -> None:
        lines = materialize(batch)
        new_headers = headers = stage(read_headers(lines))
        lines_to_parse = lines.withColumn("waited", lit(False))
        if self.quarantine.exists:
            pending_lines = (
                self.quarantine.read().where(~col("header_seen")).select(lines.columns)
            )
            retry_lines = lookup_join(
                pending_lines, new_headers, ["delivery_id"], "left_semi"
            )
            lines_to_parse = lines_to_parse.unionByName(
                retry_lines.withColumn("waited", lit(True))
            )
            headers = self.headers.read().union(new_headers.frame).distinct()
        parsed = materialize(apply_headers(lines_to_parse, headers))
        is_valid = col("status") == "ok"

        records = parsed.where(is_valid).select(
            *LINE_KEY, "received_at", "id", "smiles"
        )
        run_concurrently(
            self.spark,
            lambda: append_once(self.headers, new_headers.frame, batch_id),
            lambda: append_once(self.records, records, batch_id),
            lambda: upsert_once(
                self.tally, self._new_tallies(lines, records), batch_id
            ),
        )
        # Commit the quarantine last, so that a replay of this batch sees the same pending lines.
        quarantine_updates = parsed.where(~is_valid | col("waited")).drop(
            "id", "smiles", "waited"
        )
        upsert_once(self.quarantine, quarantine_updates, batch_id, delete=is_valid)

    def _new_tallies(self, lines: DataFrame, records: DataFrame) -> DataFrame:
        line_counts = lines.select(
            "delivery_id",
            col("received_at").alias("first_received"),
            (~is_header()).cast("bigint").alias("n_lines"),
        )
        partial_counts = line_counts.unionByName(
            records.selectExpr("delivery_id", "1L AS n_ok"), True
        )
        if self.tally.exists:
            delivery_ids = lines.select("delivery_id").distinct()
            partial_counts = partial_counts.unionByName(
                self.tally.read().join(delivery_ids, "delivery_id", "semi"), True
            )
        n_lines = F.sum("n_lines")
        n_ok = zeroifnull(F.sum("n_ok"))
        return partial_counts.groupBy("delivery_id").agg(
            F.min("first_received").alias("first_received"),
            n_lines.alias("n_lines"),
            n_ok.alias("n_ok"),
            (n_lines - n_ok).alias("n_rejected"),
        )


class FingerprintLoad(StreamJob):
    """Incrementally updates ``fingerprints`` to match a full load of the catalog rows seen so far.

    The stream is stateless: each micro-batch is deduplicated against the stored rows.
    """

    streamed_table = "catalog_rows"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.fingerprints = FingerprintTable(spark, f"{folder}/fingerprints")
        self.rejects = self._table("rejects")

    def flows(self, source: DataFrame) -> list[Flow]:
        return [Flow("rows", source, self._load)]

    def _load(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: append_once(self.rejects, get_invalid_key_rows(batch), batch_id),
            lambda: upsert_once(self.fingerprints, self._winners(batch), batch_id),
        )

    def _winners(self, batch: DataFrame) -> DataFrame:
        """Compute fingerprints for rows that have a new key or take priority over the stored row."""
        candidates = stage(get_loadable_rows(batch).drop("n_rows"))
        if not self.fingerprints.exists:
            return fingerprint_in_key_ranges(candidates.frame)
        stored = self.fingerprints.read().select(
            "db_index", dedup_priority().alias("stored")
        )
        duplicates = fetch_join(candidates, stored, ["db_index"]).where(
            col("stored") <= dedup_priority()
        )
        return fingerprint_in_key_ranges(
            materialize(candidates.frame.join(duplicates, "db_index", "anti"))
        )


class IndexBuild(StreamJob):
    """Incrementally adds compounds to the ``index``. Keys may arrive out of order."""

    streamed_table = "fingerprint_store"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: IndexSettings = IndexSettings(),
    ):
        super().__init__(spark, folder)
        self.index = SignatureIndex(spark, f"{folder}/index", settings)

    def flows(self, source: DataFrame) -> list[Flow]:
        return [
            Flow("signatures", source.select("db_index", "fingerprints"), self._extend)
        ]

    def _extend(self, compounds: DataFrame, batch_id: int) -> None:
        if not is_batch_committed(self.index.table, batch_id):
            extend_index(self.index, compounds, {"batch_id": batch_id})
        compact_if_due(self.index.table)
