"""The two ways in which NumPy code is attached to a plan."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, explode
from pyspark.sql.types import StructType

from molspark.runtime import ship_package

Batches = Iterator[pa.RecordBatch]


def make_batch_udf(
    name: str, kernel: Callable[..., pa.Array | np.ndarray], return_type: str
) -> Callable[..., Column]:
    """Make a column function of a batch kernel. Rows with a null argument bypass it."""
    ship_package(SparkSession.active())

    def apply(*arguments: pa.Array) -> pa.Array:
        present = np.logical_and.reduce(
            [np.asarray(values.is_valid()) for values in arguments]
        )
        if not present.any():
            return pa.nulls(len(present))
        if present.all():
            return pa.array(kernel(*arguments))
        results = pa.array(kernel(*(values.filter(present) for values in arguments)))
        return results.take(pa.array(np.cumsum(present) - 1, mask=~present))

    apply.__name__ = name
    return arrow_udf(apply, return_type)


def map_batches(
    frame: DataFrame, kernel: Callable[[Batches], Batches], schema: str | StructType
) -> DataFrame:
    """``mapInArrow`` for kernels that need this package on the executors."""
    ship_package(frame.sparkSession)
    return frame.mapInArrow(kernel, schema)


def coalesce_batches(batches: Iterable[pa.RecordBatch], n_rows: int) -> Batches:
    """Join small batches into ones of at least ``n_rows``; the last may be smaller, never empty."""
    waiting, n_waiting = [], 0
    for batch in batches:
        waiting.append(batch)
        n_waiting += batch.num_rows
        if n_waiting >= n_rows:
            yield pa.concat_batches(waiting)
            waiting, n_waiting = [], 0
    if n_waiting:
        yield pa.concat_batches(waiting)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Cut batches that are sorted by a numeric key anew, so that no key is in two of them."""
    waiting = []
    for batch in batches:
        keys = batch[key].to_numpy()
        if len(keys) == 0:
            continue
        last_group = int(np.argmax(keys == keys[-1]))
        if last_group or (waiting and waiting[-1][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*waiting, batch.slice(0, last_group)])
            waiting = []
        waiting.append(batch.slice(last_group))
    if waiting:
        yield pa.concat_batches(waiting)


def prevent_filter_pushdown(column: Column) -> Column:
    """The same value, for ``select`` or ``withColumn``, in a form that filters do not recompute.

    Spark pushes a filter below a projection by copying the expression, which would run a costly
    function twice. It cannot push one below the generator that makes the column.
    """
    return explode(array(column))
