"""CSV readers and writers for catalogs and exported hits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import monotonically_increasing_id, row_number

from molspark.sources.files import require_replaceable

CATALOG_SCHEMA = "db_index string, id string, smiles string"
HITS_SCHEMA = "ID string, SMILES string, Score double"

VERBATIM_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# RFC 4180 doubles quotes. Spark's default escape, a backslash, would corrupt SMILES cis/trans bonds.
_STANDARD_CSV_OPTIONS = {
    **VERBATIM_OPTIONS,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read standard CSV, validating the header against the schema."""
    reader = spark.read.options(
        **_STANDARD_CSV_OPTIONS, multiLine=True, enforceSchema=False
    )
    return reader.csv(path, schema=schema)


def write_csv(
    df: DataFrame,
    path: str,
    compression: str = "none",
    partition_by: Sequence[str] = (),
) -> None:
    """Write standard CSV part files, each with a header, overwriting any previous output."""
    require_replaceable(df.sparkSession, path)
    writer = df.write.options(**_STANDARD_CSV_OPTIONS).partitionBy(*partition_by)
    writer.csv(path, mode="overwrite", compression=compression)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog with all columns as strings, so that invalid keys can be reported."""
    return read_csv(spark, path, CATALOG_SCHEMA)


def write_catalog(catalog: DataFrame, path: str, single_file: bool = False) -> None:
    """Write the catalog as gzip CSV part files, preserving row order.

    Use ``single_file`` for tools that expect one file. A single task then writes the whole catalog
    and, because gzip is not splittable, a single task reads it too.
    """
    catalog = catalog.select("db_index", "id", "smiles")
    write_csv(
        _sort_into_single_partition(catalog, ["db_index"]) if single_file else catalog,
        path,
        "gzip",
    )


def read_hits(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, HITS_SCHEMA)


def select_export_columns(hits: DataFrame, *extra_columns: str) -> DataFrame:
    """Select and rename hit columns to match the export schema."""
    return hits.select("id", "smiles", "score", *extra_columns).toDF(
        "ID", "SMILES", "Score", *extra_columns
    )


def write_hits(hits: DataFrame, path: str) -> None:
    """Export one query's hits as a single file, sorted by rank."""
    write_csv(select_export_columns(_sort_into_single_partition(hits, ["rank"])), path)


def write_hit_lists(hits: DataFrame, path: str) -> None:
    """Export hits as one file per ``query_id=<n>`` partition, in the ``write_hits`` format."""
    sorted_hits = hits.repartition("query_id").sortWithinPartitions("query_id", "rank")
    write_csv(
        select_export_columns(sorted_hits, "query_id"), path, partition_by=["query_id"]
    )


def read_hit_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read the output of ``write_hit_lists``, deriving ``rank`` from the row order in each file."""
    hits = read_csv(spark, path, f"{HITS_SCHEMA}, query_id bigint")
    rank = (
        row_number().over(Window.partitionBy("query_id").orderBy("place")).alias("rank")
    )
    hits_with_position = hits.withColumn("place", monotonically_increasing_id())
    return hits_with_position.select("query_id", rank, "ID", "SMILES", "Score")


def _sort_into_single_partition(
    df: DataFrame, sort_columns: Sequence[str]
) -> DataFrame:
    return df.repartition(1).sortWithinPartitions(*sort_columns)
