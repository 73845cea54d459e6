"""Distributed row numbering and ranking without moving a whole table or group to one partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    min_by,
    monotonically_increasing_id,
    percentile_approx,
    row_number,
    shiftright,
    spark_partition_id,
    split,
    struct,
)

from molspark.functions.keys import ColumnOrName
from molspark.operators.joins import lookup_join
from molspark.runtime import materialize

# monotonically_increasing_id stores the row index in the low 33 bits and the partition id above.
_ROW_BITS = 33
_QUANTILE_ACCURACY = 10_000
_ROWS_PER_TASK = 1_000_000


def number_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    start: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Sort by ``order_by`` and add consecutive bigint row numbers beginning at ``start``.

    Rows are range-partitioned, sorted and materialized so that task retries cannot change the
    partition boundaries. Each partition is then offset by the row count of those before it. Ties
    are broken by input partition id, so even a large run of duplicates spans many partitions.
    """
    tagged = df.withColumn("_origin", spark_partition_id())
    partitioned = tagged.repartitionByRange(
        *([partitions] if partitions else []), *order_by, "_origin"
    )
    return number_rows_without_shuffle(
        partitioned.sortWithinPartitions(*order_by).drop("_origin"), output_col, start
    )


def number_rows_without_shuffle(
    df: DataFrame, output_col: str, start: int = 0
) -> DataFrame:
    """Number rows in their current order without a shuffle, collecting only partition counts."""
    materialized = materialize(df.withColumn(output_col, monotonically_increasing_id()))
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    local_index = col(output_col) % (1 << _ROW_BITS)
    sizes = dict(materialized.groupBy(partition_id).count().collect())
    starts = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=start
    )
    offsets = split(lit(",".join(map(str, starts))), ",").cast("array<bigint>")
    return materialized.withColumn(output_col, offsets[partition_id] + local_index)


def take_first_rows(df: DataFrame, key: str, n: int, output_col: str) -> DataFrame:
    """Return the first ``n`` rows in ascending order of a unique numeric key, numbered from 1.

    ``orderBy(key).limit(n)`` would move them to a single partition. Instead, a quantile sketch
    gives a guaranteed upper bound on the nth key, and only rows up to that bound are sorted.
    """
    quantile = n / max(df.count(), 1) + 2 / _QUANTILE_ACCURACY
    if quantile < 1:
        upper_bound = df.agg(
            percentile_approx(key, quantile, _QUANTILE_ACCURACY)
        ).first()[0]
        # Pad the bound because the sketch uses doubles, which lose precision above 2**53.
        df = df.where(
            col(key) <= min(upper_bound + (abs(upper_bound) >> 52), 2**63 - 1)
        )
    n_tasks = max(df.sparkSession.sparkContext.defaultParallelism, n // _ROWS_PER_TASK)
    return number_rows(df, [key], output_col, start=1, partitions=n_tasks).where(
        col(output_col) <= n
    )


def rank_within(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str = "rank",
) -> DataFrame:
    """Add a bigint ``row_number`` within groups of any size. Group keys must not be null."""
    numbered = number_rows(df, [*group_cols, *order_by], output_col)
    group_offsets = numbered.groupBy(*group_cols).agg(F.min(output_col).alias("_first"))
    ranked = lookup_join(numbered, group_offsets, group_cols)
    return ranked.withColumn(output_col, col(output_col) - col("_first") + 1).drop(
        "_first"
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with an int ``rank`` column.

    For ``k`` up to ``windowGroupLimitThreshold``, Spark limits each group to ``k`` rows per task
    before the shuffle. Above that threshold, distributed ranking is used instead of a window.
    """
    require_positive(k=k)
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*group_cols).orderBy(*order_by)
        return df.withColumn("rank", row_number().over(window)).where(col("rank") <= k)
    ranked = rank_within(materialize(df), group_cols, order_by).where(col("rank") <= k)
    return ranked.withColumn("rank", col("rank").cast("int"))


def argmax_key(key: str, score_col: str = "score") -> Column:
    """Aggregate to the key with the highest score, breaking ties by smallest key."""
    return min_by(key, struct(-col(score_col), key))


def require_positive(**counts: int) -> None:
    for name, count in counts.items():
        if count < 1:
            raise ValueError(f"{name} must be at least 1, not {count}")
