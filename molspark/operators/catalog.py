"""Operators for the catalog, which maps a numeric key, ``db_index``, to library ids and SMILES.

``catalog_rows`` refers to a raw catalog read from CSV, with the key still a string.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
    trim,
    when,
)

from molspark.functions.keys import (
    KEYS_PER_BLOCK,
    block_id_for_key,
    empty_to_null,
    has_text,
    parse_key,
    sanitize_vendor_field,
)
from molspark.operators.joins import selective_join
from molspark.operators.ordering import number_rows
from molspark.runtime import task_count


def project_catalog(library: DataFrame) -> DataFrame:
    """Select ``id`` and ``smiles`` case-insensitively, sanitized for the vendor file format."""
    required_columns = ("id", "smiles")
    if missing := set(required_columns) - {name.lower() for name in library.columns}:
        raise ValueError(
            f"the library lacks {sorted(missing)}; it has {library.columns}"
        )
    return library.select(
        [sanitize_vendor_field(name).alias(name) for name in required_columns]
    )


def assign_catalog_keys(records: DataFrame, first_key: int = 0) -> DataFrame:
    """Assign sequential keys in lexicographic order of id, then SMILES, without deduplicating."""
    numbered = number_rows(
        records, ["id", "smiles"], "db_index", first_key, task_count(records)
    )
    return numbered.select("db_index", "id", "smiles")


def get_max_key(compounds: DataFrame) -> DataFrame:
    """Return a single row with the maximum key as ``last_key``, or -1 if there are no keys."""
    return compounds.agg(coalesce(F.max("db_index"), lit(-1)).alias("last_key"))


def get_next_key(compounds: DataFrame) -> int:
    return get_max_key(compounds).first().last_key + 1


def with_parsed_keys(catalog_rows: DataFrame) -> DataFrame:
    """Parse ``db_index`` as a number (null if invalid), keeping the raw string as ``key_text``."""
    key_text = col("db_index").cast("string")
    return catalog_rows.select(
        key_text.alias("key_text"),
        parse_key(key_text).alias("db_index"),
        empty_to_null("id").alias("id"),
        empty_to_null("smiles").alias("smiles"),
    )


def deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep the first row per ``db_index``, ordered by id, then SMILES, with nulls last.

    ``n_rows`` is the key's row count before deduplication.
    """
    return (
        df.groupBy("db_index")
        .agg(F.min(dedup_priority()).alias("first"), count("*").alias("n_rows"))
        .select("db_index", "first.id", "first.smiles", "n_rows")
    )


def dedup_priority() -> Column:
    """Return the sort value for rows that share a key; the row with the lowest value is loaded."""
    return struct(isnull("id"), "id", isnull("smiles"), "smiles")


def get_loadable_rows(catalog_rows: DataFrame) -> DataFrame:
    """Return one deduplicated row to load for each valid key."""
    return deduplicate_by_key(with_parsed_keys(catalog_rows).dropna(subset="db_index"))


def take_first_chunks(
    catalog_rows: DataFrame, n_chunks: int, chunk_size: int = KEYS_PER_BLOCK
) -> DataFrame:
    """Return the rows in the first ``n_chunks`` chunks, for a trial load that can be resumed."""
    return catalog_rows.where(
        block_id_for_key(parse_key("db_index"), chunk_size) <= n_chunks
    )


def get_invalid_key_rows(catalog_rows: DataFrame) -> DataFrame:
    reason = when(has_text(trim("key_text")), "malformed").otherwise("missing")
    invalid = with_parsed_keys(catalog_rows).where(col("db_index").isNull())
    return invalid.select("key_text", "id", "smiles", reason.alias("reason"))


def get_rejected_rows(catalog_rows: DataFrame, loadable: DataFrame) -> DataFrame:
    """Return rows rejected by ``get_loadable_rows``, with a ``reason`` and an ``n_rows`` count."""
    duplicate_keys = loadable.where(col("n_rows") > 1).select(
        "db_index", col("id").alias("loaded_id"), col("smiles").alias("loaded_smiles")
    )
    matches_loaded = struct("id", "smiles").eqNullSafe(
        struct("loaded_id", "loaded_smiles")
    )
    duplicates = (
        selective_join(with_parsed_keys(catalog_rows), duplicate_keys, ["db_index"])
        .groupBy(
            col("db_index").cast("string").alias("key_text"),
            "id",
            "smiles",
            when(matches_loaded, "repeated").otherwise("conflict").alias("reason"),
        )
        .count()
        .withColumn(
            "count", col("count") - (col("reason") == "repeated").cast("bigint")
        )
        .where(col("count") > 0)
    )
    invalid = get_invalid_key_rows(catalog_rows)
    return (
        invalid.groupBy(invalid.columns)
        .count()
        .union(duplicates)
        .withColumnRenamed("count", "n_rows")
    )


def find_key_violations(catalog_rows: DataFrame) -> DataFrame:
    """Find primary key violations: 'missing', 'malformed', 'repeated' and 'conflict'."""
    is_valid = col("db_index").isNotNull()
    is_blank = ~has_text(trim("key_text"))
    key_text = when(is_valid, col("db_index").cast("string")).when(
        ~is_blank, col("key_text")
    )
    problem = (
        when(col("key_text").isNull(), "missing")
        .when(~col("good"), "malformed")
        .when(col("n_variants") > 1, "conflict")
        .when(col("n_rows") > 1, "repeated")
    )
    return (
        with_parsed_keys(catalog_rows)
        .groupBy(is_valid.alias("good"), key_text.alias("key_text"), "id", "smiles")
        .count()
        .groupBy("good", "key_text")
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_variants"))
        .select(problem.alias("problem"), "key_text", "n_rows")
        .where(col("problem").isNotNull())
    )


def catalog_tail(catalog_rows: DataFrame, n: int = 5) -> DataFrame:
    """Return the last ``n`` rows by numeric key; ``from_end`` is 1 for the last row."""
    columns = ["db_index", "id", "smiles"]
    tail = (
        with_parsed_keys(catalog_rows)
        .where(col("db_index").isNotNull())
        .orderBy(*map(desc, columns))
        .limit(n)
        .agg(sort_array(collect_list(struct(*columns)), asc=False).alias("rows"))
    )
    numbered = tail.select(posexplode("rows").alias("position", "row"))
    return numbered.select((col("position") + 1).alias("from_end"), "row.*")


def table_shape(df: DataFrame) -> DataFrame:
    return df.agg(count("*").alias("n_rows"), lit(len(df.columns)).alias("n_cols"))
