"""Split a long job into separately committed batches (waves), so a failure loses at most one."""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from molspark.functions.keys import block_id_for_key
from molspark.operators.ordering import number_rows, require_positive
from molspark.runtime import stage

# Default rows per core in a wave. Waves grow larger if their number would exceed the maximum.
ROWS_PER_CORE = 1_000_000
_DEFAULT_MAX_WAVES = 64


def split_into_waves(
    df: DataFrame, n_rows: int, part_size: int, parts_per_wave: int | None = None
) -> list[DataFrame]:
    """Split into consecutive ``db_index`` ranges of whole, non-empty partitions (chunks or shards).

    Each range filter is pushed down to the scan, so a wave skips other rows in sorted files. Files
    outside the range are pruned, and the remaining files are distributed across all cores.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_waves = min(math.ceil(n_rows / (ROWS_PER_CORE * n_cores)), _DEFAULT_MAX_WAVES)
    if n_waves == 0 or (n_waves == 1 and parts_per_wave is None):
        return [df]
    key = col("db_index")
    partitions = df.groupBy(block_id_for_key(key, part_size)).agg(
        F.min(key).alias("first_key")
    )
    partitions = stage(partitions.select("first_key"))
    if parts_per_wave is None:
        parts_per_wave = max(math.ceil(partitions.n_rows / n_waves), 1)
    require_positive(parts_per_wave=parts_per_wave)
    numbered_df = number_rows(partitions.frame, ["first_key"], "nth")
    start_keys = [
        row.first_key
        for row in numbered_df.where(f"nth % {parts_per_wave} = 0").collect()
    ]
    boundaries = pairwise([*sorted(start_keys), 2**63])
    return _split_by_key_ranges(df, [(start, stop - 1) for start, stop in boundaries])


def _split_by_key_ranges(
    df: DataFrame, key_ranges: list[tuple[int, int]]
) -> list[DataFrame]:
    waves = [df.where(col("db_index").between(*bounds)) for bounds in key_ranges]
    if len(waves) < 2 or len(df.inputFiles()) < 2:
        return waves
    try:
        file_name_col = df.metadataColumn("_metadata")["file_name"]
        file_stats = df.select(file_name_col.alias("file"), "db_index").groupBy("file")
    except AnalysisException:
        # Source file metadata is unavailable after a union or an aggregation.
        return waves
    file_stats = file_stats.agg(F.min("db_index"), F.max("db_index")).collect()
    for i, (first, last) in enumerate(key_ranges):
        file_names = [
            name
            for name, low, high in file_stats
            if low is None or low <= last and high >= first
        ]
        if len(file_names) < len(file_stats):
            waves[i] = waves[i].where(file_name_col.isin(file_names))
    return waves
