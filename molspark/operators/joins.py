"""Skew-resistant joins that avoid shuffling large tables where possible.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
which excludes the most common case here: joining a table to its own aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    IntegralType,
    NumericType,
    StringType,
    TimestampType,
)

from molspark.runtime import MaterializedFrame, stage, unique_column_name

# Keys with more rows than this are salted across all shuffle partitions.
HOT_KEY_ROWS = 100_000
# Only the most frequent keys are salted; any other has less than 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 4096
# Maximum number of 16-word blocks in a Bloom filter table, capping it at 32 MB for any input.
MAX_BLOOM_BLOCKS = 200_000
# Maximum number of keys pushed down as filter literals to enable data skipping.
# Parquet tests each key against every row group, so longer lists cost more than they save.
MAX_LISTED_KEYS = 100
# Broadcast threshold for joins in a loop, kept low because every iteration broadcasts again.
LOOP_BROADCAST_BYTES = 1 << 20
# Parquet reduces longer IN lists to a min/max range check.
_KEYS_PER_LIST = 10
_KEYS_PER_BLOOM_BLOCK = 64
_KEYS_TO_FILL_BLOOM_BLOCK = 512
_SAMPLES_PER_HOT_KEY = 100
_HASHABLE_TYPES = BinaryType | NumericType | StringType | TimestampType


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | MaterializedFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a lookup with few rows per key: broadcast if its measured size is small, else salt."""
    lookup = stage(lookup)
    if lookup.is_small:
        return df.join(broadcast(lookup.frame), list(keys), how)
    return salted_join(df, lookup.frame, keys, how)


def broadcast_if_tiny(lookup: MaterializedFrame) -> DataFrame:
    """Add a hint for a join in a loop: broadcast if tiny, else sort-merge to avoid collecting."""
    should_broadcast = lookup.is_small and lookup.n_bytes <= LOOP_BROADCAST_BYTES
    return lookup.frame.hint("broadcast" if should_broadcast else "merge")


def selective_join(
    df: DataFrame,
    lookup: DataFrame | MaterializedFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or semi ``lookup_join`` with few matches, prefiltering to reduce the shuffle."""
    lookup = stage(lookup)
    candidates = df if lookup.is_small else prefilter_by_keys(df, lookup, keys)
    return lookup_join(candidates, lookup, keys, how)


def sparse_left_join(
    df: DataFrame, lookup: DataFrame | MaterializedFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left ``lookup_join`` optimized for wide rows with a low match rate.

    If the lookup is too large to broadcast, ``df`` is read twice: candidate matches are shuffled,
    and the remaining rows bypass the join.
    """
    lookup = stage(lookup)
    if lookup.is_small or not _fits_bloom_filter(lookup):
        return lookup_join(df, lookup, keys, "left")
    candidates, unmatched = _split_by_bloom_filter(df, lookup, keys)
    joined = salted_join(candidates, lookup.frame, keys, "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def fetch_join(
    wanted: DataFrame | MaterializedFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Enrich ``wanted`` by inner joining it to a large table that is unique on the join keys."""
    wanted = stage(wanted)
    if wanted.is_small:
        return broadcast(wanted.frame).join(
            _push_down_key_filter(table, wanted, keys[0]), list(keys)
        )
    return salted_join(wanted.frame, prefilter_by_keys(table, wanted, keys), keys)


def drop_existing_keys(
    df: DataFrame | MaterializedFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti join ``df``, which is unique by key, to a large table that may have duplicate keys."""
    df = stage(df)
    existing_keys = prefilter_by_keys(table.select(*keys), df, keys).distinct()
    return df.frame.join(existing_keys, list(keys), "left_anti")


def with_group_totals(
    df: DataFrame, group_col: str, key: str, first: str, size: str
) -> DataFrame:
    """Add each group's minimum ``key`` and row count to its rows, for groups of any size.

    Most groups have a single row, and those are excluded from the lookup side of the join.
    """
    totals = df.groupBy(group_col).agg(F.min(key).alias(first), count("*").alias(size))
    joined = lookup_join(df, totals.where(col(size) > 1), [group_col], "left")
    return joined.withColumns(
        {first: coalesce(first, key), size: coalesce(size, lit(1))}
    )


def prefilter_by_keys(
    table: DataFrame, wanted: MaterializedFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter to keys in ``wanted`` without a shuffle. Allows false positives, never negatives."""
    if wanted.is_small:
        return table.join(
            broadcast(wanted.frame.select(*keys)), list(keys), "left_semi"
        )
    if not _fits_bloom_filter(wanted):
        return table
    candidates, _ = _split_by_bloom_filter(table, wanted, keys)
    return candidates


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``df`` to reduce skew.

    Hot keys are detected by sampling, which affects partitioning but never the join result. The
    salt is derived from a row's values and its input partition, so exact duplicates are also
    distributed and task retries are deterministic.
    """
    hot_hashes = _hot_key_hashes(df, keys)
    if not hot_hashes:
        return df.join(lookup, list(keys), how)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = (
        when(_key_hash(df, keys).isin(hot_hashes), 4 * n_partitions)
        .otherwise(1)
        .cast("bigint")
    )
    hashable_cols = [
        field.name for field in df.schema if isinstance(field.dataType, _HASHABLE_TYPES)
    ]
    row_hash = xxhash64(
        spark_partition_id(),
        *(f"`{name.replace('`', '``')}`" for name in hashable_cols),
    )
    salt_col = unique_column_name(df, "_salt")
    salted = df.withColumn(salt_col, pmod(row_hash, n_salts))
    replicated = lookup.withColumn(
        salt_col, explode(sequence(lit(0).cast("bigint"), n_salts - 1))
    )
    return salted.join(replicated, [*keys, salt_col], how).drop(salt_col)


def _fits_bloom_filter(wanted: MaterializedFrame) -> bool:
    return wanted.n_rows <= MAX_BLOOM_BLOCKS * _KEYS_TO_FILL_BLOOM_BLOCK


def _split_by_bloom_filter(
    table: DataFrame, wanted: MaterializedFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and non-matches. Each key sets three bits of one word."""
    n_blocks = min(wanted.n_rows // _KEYS_PER_BLOOM_BLOCK + 1, MAX_BLOOM_BLOCKS)
    temp_cols = [
        unique_column_name(table, name) for name in ("_hash", "_block", "_words")
    ]
    hash_col, block_col, words_col = temp_cols
    word_index = f"int({hash_col} & 15)"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(({hash_col} >> {shift}) & 63))" for shift in (4, 10, 16)
    )

    def add_hash_and_block(df: DataFrame) -> DataFrame:
        df = df.withColumn(hash_col, _key_hash(table, keys))
        return df.withColumn(block_col, pmod(shiftright(hash_col, 22), n_blocks))

    block_words = array(
        [expr(f"bit_or(if({word_index} = {i}, {bit_mask}, 0))") for i in range(16)]
    )
    bloom_filter = (
        add_hash_and_block(wanted.frame.select(*keys))
        .groupBy(block_col)
        .agg(block_words.alias(words_col))
    )
    joined = add_hash_and_block(table).join(broadcast(bloom_filter), block_col, "left")
    might_contain = expr(f"({words_col}[{word_index}] & ({bit_mask})) <=> ({bit_mask})")
    return joined.where(might_contain).drop(*temp_cols), joined.where(
        ~might_contain
    ).drop(*temp_cols)


def _push_down_key_filter(
    table: DataFrame, wanted: MaterializedFrame, key: str
) -> DataFrame:
    """Push a small set of integer keys down to the scan so it reads only the matching pages."""
    if wanted.n_rows > MAX_LISTED_KEYS or not isinstance(
        table.schema[key].dataType, IntegralType
    ):
        return table
    key_values = sorted({row[0] for row in wanted.frame.select(key).collect()} - {None})
    chunks = (
        key_values[i : i + _KEYS_PER_LIST]
        for i in range(0, len(key_values), _KEYS_PER_LIST)
    )
    predicates = [f"`{key}` IN ({', '.join(map(str, chunk))})" for chunk in chunks]
    return table.where(" OR ".join(predicates) or "false")


def _key_hash(reference_df: DataFrame, keys: Sequence[str]) -> Column:
    """Hash keys using ``reference_df``'s types, as equal int and bigint values hash differently."""
    return xxhash64(
        *(col(key).try_cast(reference_df.schema[key].dataType) for key in keys)
    )


def _hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS)
    hot_keys = (
        df.select(_key_hash(df, keys).alias("key_hash"))
        .sample(fraction, seed=0)
        .groupBy("key_hash")
        .count()
        .where(col("count") >= HOT_KEY_ROWS * fraction)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return [row.key_hash for row in hot_keys.collect()]
