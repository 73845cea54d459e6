"""Plans that run each streaming job until it has processed all available input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from molspark.functions.fingerprints import positions_text, to_hex
from molspark.runtime import work_folder
from molspark.streaming.changes import CompoundState, DailyChanges
from molspark.streaming.intake import DeliveryIntake, FingerprintLoad, IndexBuild
from molspark.streaming.searches import SearchRequests, SimilarityAlerts, StandingTopK


def stream_delivery_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest vendor lines as they arrive, and return the valid and invalid counts per file."""
    job = DeliveryIntake.run_once(
        spark, data_dir, work_folder(spark, "stream_delivery_intake")
    )
    return job.tally.read()


def stream_fingerprint_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint catalog rows as they arrive, and return the resulting table."""
    job = FingerprintLoad.run_once(
        spark, data_dir, work_folder(spark, "stream_fingerprint_load")
    )
    bits = positions_text("fingerprints").alias("bits")
    return job.fingerprints.read().select("db_index", "id", "smiles", bits)


def stream_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index fingerprinted compounds as they arrive, and return the index."""
    job = IndexBuild.run_once(spark, data_dir, work_folder(spark, "stream_index_build"))
    return job.index.signatures().withColumn("signature", to_hex("signature"))


def stream_search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each search request once, returning the requested number of hits."""
    job = SearchRequests.run_once(
        spark, data_dir, work_folder(spark, "stream_search_requests")
    )
    return job.answers.read()


def stream_standing_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each saved query's top 20 hits as compounds are loaded."""
    job = StandingTopK.run_once(
        spark, data_dir, work_folder(spark, "stream_standing_top_k")
    )
    return job.hits.read()


def stream_similarity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever the vendor publishes a structure similar to a saved query."""
    job = SimilarityAlerts.run_once(
        spark, data_dir, work_folder(spark, "stream_similarity_alerts")
    )
    return job.alerts.read()


def stream_compound_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest structure and availability of every compound in the change feed."""
    job = CompoundState.run_once(
        spark, data_dir, work_folder(spark, "stream_compound_state")
    )
    return job.state.read()


def stream_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and late-arriving changes per day, to plan index refreshes."""
    job = DailyChanges.run_once(
        spark, data_dir, work_folder(spark, "stream_daily_changes")
    )
    return job.days.read()
