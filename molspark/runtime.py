"""Spark session setup, shared storage, materialization and package distribution to executors."""

from __future__ import annotations

import atexit
import io
import math
import shutil
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, replace
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    col,
    count,
    lit,
    octet_length,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from molspark.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Maximum broadcast size. Every broadcast join has a fallback for larger inputs.
BROADCAST_BYTES = 32 << 20
# Target uncompressed input size per task for aggregations, sorts and joins.
TASK_BYTES = 32 << 20
_MAX_SIZED_TASKS = 10_000
_ROW_OVERHEAD = 32
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped_to: WeakSet[SparkContext] = WeakSet()


def build_session(app_name: str = "molspark") -> SparkSession:
    """Build the CLI session. Master, memory and the shared folder come from the cluster config."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors, which must be set on a cluster.

    A local session falls back to a temporary folder that is deleted when the process exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local(spark):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="molspark-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def work_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared folder for the output of one run."""
    return f"{shared_folder(spark)}/molspark/{label}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


@dataclass(frozen=True)
class MaterializedFrame:
    """A materialized DataFrame with its row count and estimated size in bytes."""

    frame: DataFrame
    n_rows: int
    n_bytes: int

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= BROADCAST_BYTES

    def renamed(self, *names: str) -> MaterializedFrame:
        return replace(self, frame=self.frame.toDF(*names))

    def union(self, other: MaterializedFrame) -> MaterializedFrame:
        combined = self.frame.union(other.frame)
        return MaterializedFrame(
            combined, self.n_rows + other.n_rows, self.n_bytes + other.n_bytes
        )

    def sized_tasks(self) -> AbstractContextManager:
        return size_partitions_for(self.frame.sparkSession, self.n_bytes)


def stage(frame: DataFrame | MaterializedFrame) -> MaterializedFrame:
    """Materialize a DataFrame and measure its size in the same pass."""
    return (
        frame
        if isinstance(frame, MaterializedFrame)
        else _materialize_and_measure(frame, materialize)
    )


def stage_as_table(frame: DataFrame) -> MaterializedFrame:
    """Like ``stage``, but write a Parquet table, which is smaller and supports predicate pushdown.

    Iterative joins must use this between iterations. A checkpoint keeps Spark's size estimate, and
    a join's estimate is the product of its inputs', so planning hangs after about 15 iterations.
    """
    spark = frame.sparkSession

    def write_and_read(df: DataFrame) -> DataFrame:
        path = work_folder(spark, "pass")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return _materialize_and_measure(frame, write_and_read)


def stage_and_clean_shuffle(frame: DataFrame) -> MaterializedFrame:
    """Like ``stage_as_table``, but delete the shuffle files as soon as the table is written.

    Otherwise they accumulate on disk until a later garbage collection.
    """
    with _override_conf(frame.sparkSession, {_SHUFFLE_CLEANUP: "true"}):
        return stage_as_table(frame)


def size_partitions_for(spark: SparkSession, n_bytes: int) -> AbstractContextManager:
    """Return a context manager that sizes scan and shuffle partitions to about ``TASK_BYTES``.

    Spark partitions by compressed size, but sparse fingerprints and key-only rows are several times
    larger in memory. The settings are session-wide and affect other threads until the block exits.
    """
    cores = spark.sparkContext.defaultParallelism
    required_tasks = n_bytes / TASK_BYTES
    if required_tasks <= min(
        cores, int(spark.conf.get("spark.sql.shuffle.partitions"))
    ):
        return nullcontext()
    n_tasks = cores * math.ceil(min(required_tasks, _MAX_SIZED_TASKS) / cores)
    overrides = {
        "spark.sql.files.minPartitionNum": str(n_tasks),
        "spark.sql.shuffle.partitions": str(n_tasks),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return _override_conf(spark, overrides)


@contextmanager
def _override_conf(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _materialize_and_measure(
    frame: DataFrame, write_fn: Callable[[DataFrame], DataFrame]
) -> MaterializedFrame:
    column_sizes = (
        _estimate_bytes(col(field.name), field.dataType) for field in frame.schema
    )
    observation = Observation()
    n_rows = count("*")
    n_bytes = F.sum(sum(column_sizes, lit(_ROW_OVERHEAD).cast("bigint")))
    staged = write_fn(
        frame.observe(observation, n_rows.alias("rows"), n_bytes.alias("bytes"))
    )
    metrics = observation.get
    return MaterializedFrame(staged, metrics["rows"], metrics["bytes"] or 0)


def _estimate_bytes(column: Column, data_type: DataType) -> Column | int:
    """Estimate the size of a numeric, string or binary value, or an array or struct of those."""
    if isinstance(data_type, StringType | BinaryType):
        return zeroifnull(octet_length(column)) + 8
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_bytes(column[field.name], field.dataType)
                for field in data_type
            ),
            8,
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        if isinstance(element_type, NumericType):
            return zeroifnull(array_size(column)) * 8 + 8
        return zeroifnull(
            aggregate(
                column, lit(8), lambda acc, x: acc + _estimate_bytes(x, element_type)
            )
        )
    return 8


def unique_column_name(frame: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in frame.columns}
    while candidate.lower() in existing_names:
        candidate += "_"
    return candidate


def task_count(frame: DataFrame) -> int:
    """Return the task count for expensive work: one per input split, and at least one per core."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return max(frame.rdd.getNumPartitions(), cores)


def ensure_parallelism(frame: DataFrame) -> DataFrame:
    """Repartition a table with few input splits across all cores. A large table is not shuffled."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    n_splits = frame.rdd.getNumPartitions()
    # Spark divides small files into one split per core even if few splits contain a row group.
    needs_repartition = n_splits < cores or (n_splits == cores and frame.inputFiles())
    return frame.repartition(cores) if needs_repartition else frame


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per Spark context."""
    package = Path(__file__).parent
    # If the package is not a directory, it came from an archive that spark-submit distributes.
    if spark.sparkContext in _shipped_to or not package.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package.rglob("*.py"):
            archive.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = f"{work_folder(spark, 'code')}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_to.add(spark.sparkContext)
