"""Base classes and helpers for streaming into stored tables with exactly-once semantics."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import StreamingQuery

from molspark.runtime import is_local, ship_package, unique_column_name
from molspark.sources.stored_table import StoredTable
from molspark.sources.tables import read_table, stream_table

# Compact a table after this many batches, to limit the directories that readers list and merge.
BATCHES_PER_COMPACTION = 1000
# State holds every key ever seen, so keep it on disk and use changelog checkpointing.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Flow:
    """A streaming DataFrame and its ``foreachBatch`` handler."""

    name: str
    rows: DataFrame
    handle: Callable[[DataFrame, int], None]
    output_mode: str = "append"


class StreamJob(ABC):
    # Tables in the data directory: the streaming source, and the constructor's static inputs.
    streamed_table: ClassVar[str]
    standing_tables: ClassVar[tuple[str, ...]] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, str(folder)

    @classmethod
    def over(
        cls, spark: SparkSession, data_dir: str, folder: str
    ) -> tuple[Self, DataFrame]:
        """Build the job, with default settings, and its source stream from a data directory."""
        static_tables = (
            read_table(spark, data_dir, name) for name in cls.standing_tables
        )
        return cls(spark, folder, *static_tables), stream_table(
            spark, data_dir, cls.streamed_table
        )

    @classmethod
    def run_once(cls, spark: SparkSession, data_dir: str, folder: str) -> Self:
        job, source = cls.over(spark, data_dir, folder)
        return job.catch_up(source)

    @abstractmethod
    def flows(self, source: DataFrame) -> list[Flow]:
        """Define the streaming queries that make up the job."""

    def start(self, source: DataFrame, **trigger) -> list[StreamingQuery]:
        """Start the streaming queries; ``trigger`` is passed to ``DataStreamWriter.trigger``.

        Uses the RocksDB state store unless the session already configures a provider.
        """
        ship_package(self.spark)
        with _state_store_defaults(self.spark):
            return [
                flow.rows.writeStream.foreachBatch(flow.handle)
                .outputMode(flow.output_mode)
                .option("checkpointLocation", f"{self.folder}/checkpoints/{flow.name}")
                .trigger(**(trigger or {"processingTime": "1 minute"}))
                .start()
                for flow in self.flows(source)
            ]

    def catch_up(self, source: DataFrame) -> Self:
        """Process all currently available data, then stop."""
        active_queries = self.start(source, availableNow=True)
        try:
            for query in active_queries:
                query.awaitTermination()
        finally:
            for query in active_queries:
                query.stop()
        return self

    def _table(self, name: str, *key_columns: str) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", key_columns)


def deduplicate_stream(source: DataFrame, key_columns: list[str]) -> DataFrame:
    """Deduplicate a stream by key, regardless of how late duplicates arrive.

    Spark shuffles all rows for a key to one task, so each input partition is deduplicated first to
    limit skew.
    """
    partition_id_column = unique_column_name(source, "_origin")
    locally_deduped = source.withColumn(
        partition_id_column, spark_partition_id()
    ).dropDuplicates([*key_columns, partition_id_column])
    return locally_deduped.drop(partition_id_column).dropDuplicates(key_columns)


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether the table has already committed this batch.

    Spark may replay a batch after a restart, so each table records its last committed batch ID.
    """
    return table.properties.get("batch_id", -1) >= batch_id


def append_once(table: StoredTable, rows: DataFrame, batch_id: int) -> None:
    if is_batch_committed(table, batch_id):
        _force_evaluation(rows)
    else:
        table.append(rows, {"batch_id": batch_id})
    compact_if_due(table)


def upsert_once(
    table: StoredTable, rows: DataFrame, batch_id: int, delete: Column | None = None
) -> None:
    if is_batch_committed(table, batch_id):
        _force_evaluation(rows)
    else:
        table.upsert(rows, {"batch_id": batch_id}, delete)
    compact_if_due(table)


def compact_if_due(table: StoredTable) -> None:
    if table.n_folders > BATCHES_PER_COMPACTION:
        table.compact()


def _force_evaluation(rows: DataFrame) -> None:
    """Evaluate a batch without writing it, so that the streaming state is still updated."""
    rows.write.format("noop").mode("append").save()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store defaults for any configs the session has not set.

    A query copies the session config when it starts, so the config can be restored right after.
    """
    defaults = dict(_ROCKSDB_STATE_CONF)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = spark.sparkContext.defaultParallelism
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
