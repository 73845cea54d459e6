"""Test helpers for Spark session setup, reading data without Spark, and comparing results."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cached_property
from pathlib import Path
from tempfile import TemporaryDirectory
from threading import Event, Thread
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from molspark.sources import files
from molspark.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}
# Limits low enough that a few hundred rows exercise the code paths meant for billions.
TINY_LIMITS = {
    "molspark.runtime.BROADCAST_BYTES": 0,
    "molspark.operators.joins.HOT_KEY_ROWS": 20,
    "molspark.operators.sphere_exclusion.LINKS_PER_NODE": 0,
    "molspark.operators.scan.QUERIES_PER_BLOCK": 3,
    "molspark.operators.scan.ROWS_PER_BLOCK": 60,
    "molspark.operators.similarity_join.BLOCK_ENTRIES": 8,
    "molspark.operators.similarity_join.BIN_ENTRIES": 200,
    "molspark.operators.graphs.EDGES_PER_TASK": 10,
    "molspark.operators.diversity.PAGE_ROWS": 16,
    "molspark.models.fitting.FAN_IN": 2,
    "molspark.jobs.waves.ROWS_PER_CORE": 20,
    "molspark.sources.database.MAX_LISTED_KEYS": 5,
}
TINY_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    "spark.sql.optimizer.windowGroupLimitThreshold": "10",
}


def create_local_session() -> SparkSession:
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.stage.maxConsecutiveAttempts", "50")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a large UTC offset to catch results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


@contextmanager
def tiny_limits(spark: SparkSession) -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch, settings(spark, TINY_SETTINGS):
        for name, value in TINY_LIMITS.items():
            patch.setattr(name, value)
        yield


class Stopped(Exception):
    """Raised to simulate a driver crash during a job."""


@contextmanager
def stopping_at(table_name: str) -> Iterator[None]:
    """Simulate a crash after a table's rows are written but before its manifest is committed."""
    original_publish = files.publish_json

    def publish_or_fail(spark: SparkSession, path: str, content: dict) -> None:
        if f"{table_name}/_manifests/" in path:
            raise Stopped(path)
        original_publish(spark, path, content)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "publish_json", publish_or_fail)
        yield


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output once per Spark job."""
    spark_env = spark.sparkContext._jsc.sc().env()
    host = spark_env.blockManager().blockManagerId().host()
    status_tracker = spark.sparkContext.statusTracker()
    stop_event = Event()
    seen_job_ids = set()

    def inject_shuffle_loss() -> None:
        while not stop_event.wait(0.02):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - seen_job_ids:
                seen_job_ids.update(new_job_ids)
                spark_env.mapOutputTracker().removeOutputsOnHost(host)

    injector_thread = Thread(target=inject_shuffle_loss)
    # With more tasks than cores, some read the original output and others the recomputed output.
    many_tasks_conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "9",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    }
    with settings(spark, many_tasks_conf), stage_metrics(spark) as stages:
        injector_thread.start()
        try:
            yield
        finally:
            stop_event.set()
            injector_thread.join()
    assert any(stage.failed for stage in stages), "no stage missed the lost output"


@contextmanager
def stage_metrics(spark: SparkSession) -> Iterator[list[SimpleNamespace]]:
    """Yield a list of per-stage input and shuffle metrics, populated from an event log on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics = []
    log_conf = sc.getConf().set("spark.eventLog.compress", "false")
    log_conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        listener_args = (
            "events",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            *listener_args, log_conf
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            yield metrics
        finally:
            sc.listenerBus().waitUntilEmpty()
            sc.removeSparkListener(listener)
            listener.stop()
        max_task_records, max_task_bytes = Counter(), Counter()
        for event in map(json.loads, Path(log_dir, "events").read_bytes().splitlines()):
            if task_metrics := event.get("Task Metrics"):
                records_read = task_metrics["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                records_written = task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                max_task_records |= {
                    event["Stage ID"]: max(records_read, records_written)
                }
                bytes_written = task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                max_task_bytes |= {event["Stage ID"]: bytes_written}
            if event["Event"] == "SparkListenerStageCompleted":
                totals = {
                    acc["Name"]: acc["Value"]
                    for acc in event["Stage Info"]["Accumulables"]
                }
                input_records = totals.get("internal.metrics.input.recordsRead", 0)
                shuffle_records = totals.get(
                    "internal.metrics.shuffle.write.recordsWritten", 0
                )
                failed = "Failure Reason" in event["Stage Info"]
                size_metrics = {
                    "shuffled_bytes": totals.get(
                        "internal.metrics.shuffle.write.bytesWritten", 0
                    ),
                    "result_bytes": totals.get("internal.metrics.resultSize", 0),
                    "most_per_task": max_task_records[event["Stage Info"]["Stage ID"]],
                    "most_bytes_per_task": max_task_bytes[
                        event["Stage Info"]["Stage ID"]
                    ],
                }
                metrics.append(
                    SimpleNamespace(
                        read=input_records,
                        shuffled=shuffle_records,
                        failed=failed,
                        **size_metrics,
                    )
                )


def to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = {
        name: ARROW_TYPES[dtype] for name, dtype in map(str.split, schema.split(","))
    }
    return pa.Table.from_pylist(
        [dict(zip(fields, row)) for row in rows], pa.schema(fields)
    )


def frame(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, SCHEMAS.get(schema, schema)))


class Tables:
    """Access the Parquet tables in a data folder through PyArrow and DuckDB, without Spark."""

    def __init__(self, folder: str | Path):
        self.folder = str(folder)

    @classmethod
    def write(
        cls, folder: Path, rows_by_table: dict[str, list[tuple]], n_files: int = 3
    ) -> Tables:
        for name, schema in SCHEMAS.items():
            (folder / f"{name}.parquet").mkdir(parents=True)
            for file_index in range(n_files):
                part = to_arrow_table(
                    rows_by_table.get(name, [])[file_index::n_files], schema
                )
                pq.write_table(
                    part, folder / f"{name}.parquet" / f"part-{file_index}.parquet"
                )
        return cls(folder)

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(f"{self.folder}/{name}.parquet")

    def rows(self, name: str) -> list[SimpleNamespace]:
        return [SimpleNamespace(**row) for row in self.arrow(name).to_pylist()]

    def sql(self, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in SCHEMAS:
                connection.register(name, self.arrow(name))
            return connection.sql(statement).to_arrow_table()

    @cached_property
    def compounds(self) -> dict[int, bytes]:
        """Return the valid (128-byte) stored fingerprints, keyed and sorted by db_index."""
        records = sorted(
            (row.db_index, row.fingerprints) for row in self.rows("fingerprint_store")
        )
        return {key: vector for key, vector in records if len(vector or b"") == 128}

    @cached_property
    def queries(self) -> dict[int, bytes]:
        records = (
            (row.query_id, row.query_fingerprint) for row in self.rows("search_queries")
        )
        return {key: vector for key, vector in records if len(vector or b"") == 128}


def similarity(left: bytes, right: bytes) -> float:
    a, b = int.from_bytes(left), int.from_bytes(right)
    return (a & b).bit_count() / max((a | b).bit_count(), 1)


def score(left: bytes, right: bytes) -> float:
    return round(similarity(left, right), 4)


def vector_of(positions: Iterable[int]) -> bytes:
    return sum(1 << position for position in set(positions)).to_bytes(128, "little")


def to_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Assert multiset equality, treating NaNs as equal and rounding off float summation error."""

    def normalize(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else round(value, 11)
        return tuple(value) if isinstance(value, list) else value

    actual_counts, expected_counts = (
        Counter(tuple(map(normalize, row)) for row in to_tuples(rows))
        for rows in (actual, expected)
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (extra or missing), (
        f"{len(extra)} unexpected, such as {extra[:3]}; "
        f"{len(missing)} missing, such as {missing[:3]}"
    )


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that the rows, column names and column types all match."""

    def get_name_and_type(field: pa.Field) -> tuple:
        return field.name, field.type.id

    result = actual.toArrow()
    assert list(map(get_name_and_type, result.schema)) == list(
        map(get_name_and_type, expected.schema)
    )
    assert_same_rows(result, expected)
