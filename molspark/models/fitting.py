"""Shared model utilities: distributed aggregation of statistics and model persistence."""

from __future__ import annotations

import io
import math
from collections.abc import Callable
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from molspark.functions.batches import Batches, map_batches
from molspark.sources import files

# Maximum number of partial sums merged by a single task or by the driver.
FAN_IN = 32
_TEST_SPLIT_MODULUS = 5

Statistic = Callable[[pa.RecordBatch], np.ndarray]


@dataclass(frozen=True)
class ArrayModel:
    """A model whose fields are NumPy arrays."""

    def save(self, spark: SparkSession, path: str) -> None:
        buffer = io.BytesIO()
        np.savez(buffer, **asdict(self))
        files.write_bytes(spark, path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            **np.load(io.BytesIO(files.read_bytes(spark, path)), allow_pickle=False)
        )


def role(is_labelled: Column, key: str) -> Column:
    """Assign a split: 'unlabelled' if no label, else 'test' for every fifth key, else 'train'."""
    is_test = col(key) % _TEST_SPLIT_MODULUS == 0
    return when(is_labelled, when(is_test, "test").otherwise("train")).otherwise(
        "unlabelled"
    )


def sum_over_batches(
    df: DataFrame, statistic: Statistic, shape: tuple[int, ...]
) -> np.ndarray:
    """Sum an array statistic over all batches, first per partition, then by tree aggregation.

    ``df`` must be a table scan or a materialized DataFrame.
    """
    partial_sums = _sum_per_task(df, statistic)
    n_partitions = df.rdd.getNumPartitions()
    while n_partitions > FAN_IN:
        n_partitions = math.ceil(n_partitions / FAN_IN)
        partial_sums = _sum_per_task(partial_sums.repartition(n_partitions), _merge)
    collected_sums = partial_sums.toArrow()
    return (
        _merge(collected_sums).reshape(shape)
        if collected_sums.num_rows
        else np.zeros(shape)
    )


def _sum_per_task(df: DataFrame, statistic: Statistic) -> DataFrame:
    def sum_partition(batches: Batches) -> Batches:
        total = None
        for batch in batches:
            value = statistic(batch).astype(np.float64)
            total = value if total is None else total + value
        if total is not None:
            yield pa.record_batch({"total": [total.tobytes()]})

    return map_batches(df, sum_partition, "total binary")


def _merge(sums: pa.RecordBatch | pa.Table) -> np.ndarray:
    return sum(np.frombuffer(total.as_buffer()) for total in sums["total"])
