"""Data quality and reconciliation checks across pipeline stages and releases.

Tables are compared with a union and an aggregation instead of a join. Partial aggregation then
collapses any number of duplicate rows before the shuffle, and there is no join fan-out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from molspark.functions.fingerprints import is_valid_fingerprint
from molspark.functions.keys import (
    KEYS_PER_BLOCK,
    block_id_for_key,
    empty_to_null,
    has_text,
    parse_key,
)
from molspark.functions.signatures import SIGNATURE_BITS
from molspark.functions.structures import extract_structure_text
from molspark.operators.catalog import with_parsed_keys
from molspark.runtime import materialize

# A HyperLogLog sketch with 2**14 registers estimates distinct counts with 0.8% standard error.
_SKETCH_REGISTER_BITS = 14
_MEDIAN_ACCURACY = 1000


def count_rows_by_stage(
    vendor_library: DataFrame,
    catalog_rows: DataFrame,
    fingerprint_store: DataFrame,
    index_entries: DataFrame,
) -> DataFrame:
    """Count each stage's rows and columns; ``n_ready`` counts records usable by the next stage."""
    stages = {
        "vendor_library": (vendor_library, count_if(has_text("smiles"))),
        "catalog_rows": (catalog_rows, count_distinct(parse_key("db_index"))),
        "fingerprint_store": (
            fingerprint_store,
            count_if(is_valid_fingerprint("fingerprints")),
        ),
        "index_entries": (index_entries, count_distinct("db_index")),
    }
    counts = (
        df.agg(
            lit(name).alias("stage"),
            count("*").alias("n_rows"),
            lit(len(df.columns)).alias("n_cols"),
            n_ready.alias("n_ready"),
        )
        for name, (df, n_ready) in stages.items()
    )
    return reduce(DataFrame.union, counts)


def compare_releases(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the 'added', 'removed' and 'changed' ids, each with an example differing SMILES."""
    columns = ("id", empty_to_null("smiles").alias("smiles"))
    status = (
        when(~col("left"), "added")
        .when(~col("right"), "removed")
        .when(coalesce("old_smiles", "new_smiles").isNotNull(), "changed")
    )
    return (
        _compare_row_presence(old.select(*columns), new.select(*columns))
        .where(has_text("id"))
        .groupBy("id")
        .agg(
            *_side_flag_aggregates(),
            F.min(when(~col("right"), col("smiles"))).alias("old_smiles"),
            F.min(when(~col("left"), col("smiles"))).alias("new_smiles"),
        )
        .select("id", status.alias("status"), "old_smiles", "new_smiles")
        .where(col("status").isNotNull())
    )


def reconcile_chunks(
    catalog_rows: DataFrame, compounds: DataFrame, chunk_size: int = KEYS_PER_BLOCK
) -> DataFrame:
    """Reconcile a load with the catalog, counting missing, extra and mismatched keys per chunk."""
    catalog = (
        with_parsed_keys(catalog_rows)
        .drop("key_text")
        .where(col("db_index").isNotNull())
    )
    stored = compounds.select("db_index", empty_to_null("id"), empty_to_null("smiles"))
    in_catalog = col("left")
    in_store = col("right")
    return (
        _compare_row_presence(catalog, stored)
        .groupBy("db_index")
        .agg(*_side_flag_aggregates(), bool_or(in_catalog & in_store).alias("agree"))
        .groupBy(block_id_for_key("db_index", chunk_size).alias("chunk"))
        .agg(
            count_if(in_catalog).alias("n_catalog"),
            count_if(in_store).alias("n_stored"),
            count_if(~in_store).alias("n_missing"),
            count_if(~in_catalog).alias("n_extra"),
            count_if(in_catalog & in_store & ~col("agree")).alias("n_differing"),
        )
    )


def find_ambiguous_ids(library: DataFrame) -> DataFrame:
    """Find ids that map to more than one distinct SMILES string, ignoring SMILES extensions."""
    return (
        library.select(
            "id", extract_structure_text("smiles").alias("structure"), "line_no"
        )
        .where(has_text("id"))
        .groupBy("id", "structure")
        .agg(count("*").alias("n_rows"), F.min("line_no").alias("first_line"))
        .where(has_text("structure"))
        .groupBy("id")
        .agg(
            count("*").alias("n_structures"),
            F.sum("n_rows").alias("n_rows"),
            F.min("first_line").alias("first_line"),
        )
        .where(col("n_structures") > 1)
    )


def profile_series(library: DataFrame) -> DataFrame:
    """Return the row count, distinct id and SMILES counts, and median molecular weight per series.

    The distinct counts and the median are approximated with mergeable sketches.
    """

    def estimate_distinct(column: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        return hll_sketch_estimate(hll_sketch_agg(hashed, _SKETCH_REGISTER_BITS))

    valid_mw = when((col("mw") > 0) & (col("mw") < float("inf")), col("mw"))
    return library.groupBy("series").agg(
        count("*").alias("n_rows"),
        estimate_distinct("id").alias("n_ids"),
        estimate_distinct("smiles").alias("n_smiles"),
        percentile_approx(valid_mw, 0.5, _MEDIAN_ACCURACY).alias("median_mw"),
    )


def describe_index(
    entries: DataFrame, file_column: str = "file_no", dim: int = SIGNATURE_BITS
) -> DataFrame:
    """Return the size and key range per index file or shard, with index-wide totals on each row."""
    file_stats = materialize(
        entries.groupBy(file_column).agg(
            count("*").alias("n_vectors"),
            count_distinct("db_index").alias("n_keys"),
            F.min("db_index").alias("first_key"),
            F.max("db_index").alias("last_key"),
        )
    )
    n_files, max_key = file_stats.agg(count("*"), F.max("last_key")).first()
    return file_stats.select(
        "*",
        lit(dim).alias("dim"),
        lit(n_files).cast("bigint").alias("n_files"),
        lit(max_key).cast("bigint").alias("high_water_mark"),
    )


def find_coverage_problems(
    compounds: DataFrame, entries: DataFrame, file_column: str = "file_no"
) -> DataFrame:
    """Find keys 'missing' or 'repeated' in the index, or indexed but 'unusable' or 'unknown'."""
    stored = compounds.select(
        "db_index", is_valid_fingerprint("fingerprints").alias("usable")
    )
    usable = col("usable")
    n_entries = col("n_entries")
    problem = (
        when(usable.isNull(), "unknown")
        .when(usable & (n_entries == 0), "missing")
        .when(usable & (n_entries > 1), "repeated")
        .when(~usable & (n_entries > 0), "unusable")
    )
    return (
        stored.unionByName(
            entries.select("db_index", file_column), allowMissingColumns=True
        )
        .groupBy("db_index")
        .agg(
            bool_or("usable").alias("usable"),
            count(file_column).alias("n_entries"),
            F.min(file_column).alias("first_file"),
        )
        .select("db_index", problem.alias("problem"), "n_entries", "first_file")
        .where(col("problem").isNotNull())
    )


def count_removed(before: DataFrame, after: DataFrame, file_column: str) -> DataFrame:
    """Count each file's entries before and after a deletion, including files left empty."""
    n_before = count_if("left")
    n_after = count_if("right")
    return (
        _union_with_side_flags(before.select(file_column), after.select(file_column))
        .groupBy(file_column)
        .agg(
            n_before.alias("n_before"),
            (n_before - n_after).alias("n_removed"),
            n_after.alias("n_after"),
        )
    )


def _union_with_side_flags(left: DataFrame, right: DataFrame) -> DataFrame:
    combined = left.withColumn("left", lit(True)).union(
        right.withColumn("left", lit(False))
    )
    return combined.withColumn("right", ~col("left"))


def _compare_row_presence(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return distinct rows of two same-schema tables with ``left`` and ``right`` presence flags."""
    return (
        _union_with_side_flags(left, right)
        .groupBy(left.columns)
        .agg(*_side_flag_aggregates())
    )


def _side_flag_aggregates() -> list[Column]:
    return [bool_or(side).alias(side) for side in ("left", "right")]
