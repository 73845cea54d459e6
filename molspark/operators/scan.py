"""Compare a library against many queries in a single scan, without a cross join.

A *comparison* function receives a block of library rows and a block of queries, and yields only
the results that need to be shuffled: the block's top rows, matches or counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from molspark.functions.batches import Batches, coalesce_batches, map_batches
from molspark.kernels.arrays import run_starts
from molspark.operators.ordering import number_rows_without_shuffle
from molspark.runtime import stage_as_table

QUERIES_PER_BLOCK = 16_384
ROWS_PER_BLOCK = 50_000

Query = dict[str, Any]
# Yields dicts mapping column names to equal-length arrays, or to scalars repeated for every row.
Comparison = Callable[[pa.RecordBatch, list[Query]], Iterator[dict[str, Any]]]


def scan(
    library: DataFrame,
    queries: DataFrame,
    compare: Comparison,
    schema: str | StructType,
) -> DataFrame:
    """Apply ``compare`` in blocks, covering each (library row, query) pair exactly once.

    Each query block is sent in the task closure, so query columns must have bounded width and the
    library is never shuffled. The library is scanned once per query block; rereading it is cheap
    relative to the comparisons.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    schema = schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def scan_library(query_block: pa.Table) -> DataFrame:
        def compare_with_queries(batches: Batches) -> Batches:
            query_rows = query_block.to_pylist()
            for block in coalesce_batches(batches, ROWS_PER_BLOCK):
                result_batches = (
                    _to_record_batch(columns, arrow_schema)
                    for columns in compare(block, query_rows)
                )
                yield from coalesce_batches(result_batches, ROWS_PER_BLOCK)

        df = library if query_block.num_rows else library.limit(0)
        return map_batches(df, compare_with_queries, schema)

    first_block = queries.limit(QUERIES_PER_BLOCK + 1).toArrow()
    if first_block.num_rows <= QUERIES_PER_BLOCK:
        return scan_library(first_block)
    numbered = number_rows_without_shuffle(queries, "_nth")
    results = []
    for offset in range(0, numbered.count(), QUERIES_PER_BLOCK):
        block = numbered.where(
            F.col("_nth").between(offset, offset + QUERIES_PER_BLOCK - 1)
        )
        results.append(stage_as_table(scan_library(block.drop("_nth").toArrow())).frame)
    return reduce(DataFrame.union, results)


def take(
    block: pa.RecordBatch, names: list[str], rows: np.ndarray
) -> dict[str, pa.Array]:
    """Return the named columns at the given row indices."""
    rows = pa.array(rows)
    return {name: block[name].take(rows) for name in names}


def group_row_indices(column: pa.Array) -> list[np.ndarray]:
    """Return the row indices for each distinct value of an integer column."""
    values = column.to_numpy()
    order = np.argsort(values, kind="stable")
    return np.split(order, np.flatnonzero(run_starts(values[order]))[1:])


def _to_record_batch(columns: dict[str, Any], schema: pa.Schema) -> pa.RecordBatch:
    n_rows = next(len(values) for values in columns.values() if not np.isscalar(values))
    ordered_cols = (columns[name] for name in schema.names)
    arrays = [
        pa.repeat(col, n_rows) if np.isscalar(col) else pa.array(col)
        for col in ordered_cols
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
