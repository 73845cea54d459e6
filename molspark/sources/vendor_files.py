"""Read and write vendor libraries: TSV files with a header and no quoting or escaping.

Files are read as text lines, because Spark's CSV reader drops records whose fields are all blank.
The compression codec is inferred from the file extension, and bzip2 files are split across tasks.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    get,
    monotonically_increasing_id,
    split,
    struct,
    xxhash64,
)

from molspark.functions.keys import empty_to_null, sanitize_vendor_field
from molspark.operators.ordering import number_rows
from molspark.runtime import materialize, task_count
from molspark.sources import files
from molspark.sources.text_files import VERBATIM_OPTIONS

# Estimated record size on disk. It only affects how much input the first attempt reads.
_RECORD_BYTES = 32
_SPLIT_KEY = ["_file", "_offset"]
_SORT_KEY = [*_SPLIT_KEY, "_place"]
# Spark cannot disable quotes and comments (an empty option means NUL), so they are set to
# characters that cannot appear in a field.
_UNQUOTED_TSV_OPTIONS = {
    **VERBATIM_OPTIONS,
    "sep": "\t",
    "quote": "\r",
    "escape": "\r",
    "comment": "\n",
}


def read_vendor_file(
    spark: SparkSession, path: str, columns: list[str] | None = None
) -> DataFrame:
    """Parse a vendor library once and materialize it in the shared directory.

    Returns ``columns`` (all by default) as strings, with null for empty and missing fields. Every
    non-empty line after a header is a record. Raises ValueError if the files have different
    headers; see ``operators.deliveries``.
    """
    lines = _read_lines(spark, [path]).withColumn("_file", xxhash64("_file"))
    return _parse_records(lines, columns).drop(*_SORT_KEY)


def read_vendor_head(spark: SparkSession, path: str, n_records: int) -> DataFrame:
    """Read the first ``n_records`` by file name and then line, numbered from 1 as ``record_no``.

    Only as many leading files, and leading splits of the last one, are parsed as needed.
    """
    paths = sorted(map(unquote, spark.read.text(path).inputFiles()))
    n_bytes = n_records * _RECORD_BYTES
    while True:
        lines, is_full_scan = _read_first_lines(spark, paths, n_bytes)
        records = _parse_records(lines)
        if is_full_scan or records.count() >= n_records:
            numbered = number_rows(
                records, _SORT_KEY, "record_no", 1, task_count(records)
            )
            return numbered.where(col("record_no") <= n_records).drop(*_SORT_KEY)
        n_bytes *= 4


def write_vendor_file(records: DataFrame, path: str) -> None:
    """Write bzip2 TSV part files, each with a header, preserving row order."""
    files.require_replaceable(records.sparkSession, path)
    quoted_names = ("`{}`".format(name.replace("`", "``")) for name in records.columns)
    sanitized = records.select(
        [sanitize_vendor_field(col(name).cast("string")) for name in quoted_names]
    )
    writer = sanitized.toDF(*records.columns).write.options(**_UNQUOTED_TSV_OPTIONS)
    writer.csv(path, mode="overwrite", compression="bzip2")


def _read_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    metadata_columns = ("_metadata.file_path", "_metadata.file_block_start")
    return (
        spark.read.text(paths)
        .select(*metadata_columns, "value")
        .toDF(*_SPLIT_KEY, "line")
    )


def _read_first_lines(
    spark: SparkSession, paths: list[str], n_bytes: int
) -> tuple[DataFrame, bool]:
    """Return the lines in at least the first ``n_bytes``, and whether they cover all the input."""
    for n_full_files, path in enumerate(paths):
        file_size = files.size(spark, path)
        if file_size > n_bytes:
            head_lines = _take_first_splits(
                _read_lines(spark, [path]), n_bytes / file_size
            )
            return (
                _read_lines(spark, paths[:n_full_files]).union(head_lines)
                if n_full_files
                else head_lines
            ), False
        n_bytes -= file_size
    return _read_lines(spark, paths), True


def _take_first_splits(lines: DataFrame, fraction: float) -> DataFrame:
    """Keep the leading ``fraction`` of one file's input splits.

    Uses RDD partition pruning, because a filter would still launch a task for every text split.
    """
    spark, rdd = lines.sparkSession, lines._jdf.rdd()
    n_splits = rdd.getNumPartitions()
    partition_mask = spark._jvm.PythonUtils.toSeq(
        [i < fraction * n_splits for i in range(n_splits)]
    )
    pruned_rdd = spark._jvm.org.apache.spark.rdd.PartitionPruningRDD.create(
        rdd, partition_mask
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(pruned_rdd, lines._jdf.schema()), spark
    )


def _parse_records(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    lines = lines.where(col("line") != "")
    header_row = lines.where(col("_offset") == 0).first()
    if header_row is None:
        raise ValueError("the library has no header")
    positions = _resolve_column_positions(header_row.line, columns)
    tokenized = lines.select(
        *_SPLIT_KEY,
        monotonically_increasing_id().alias("_place"),
        (col("line") == header_row.line).alias("_like_header"),
        split("line", "\t", max(positions.values()) + 2).alias("_fields"),
    )
    fields = (
        empty_to_null(get("_fields", position)).alias(name)
        for name, position in positions.items()
    )
    parsed = materialize(tokenized.select("*", *fields).drop("_fields"))

    first_line = F.min(struct("_place", "_like_header")).alias("top")
    file_headers = parsed.where(col("_offset") == 0).groupBy("_file").agg(first_line)
    header_matches = dict(file_headers.select("top.*").collect())
    if not all(header_matches.values()):
        raise ValueError("the headers of the library's files disagree")
    return parsed.where(f"_place NOT IN ({', '.join(map(str, header_matches))})").drop(
        "_like_header"
    )


def _resolve_column_positions(header: str, columns: list[str] | None) -> dict[str, int]:
    """Map each requested column to its position in the header, matching case-insensitively.

    Blank and duplicate header names are suffixed with their position.
    """
    positions: dict[str, int] = {}
    for position, name in enumerate(header.split("\t")):
        is_new = name and name.lower() not in map(str.lower, positions)
        positions[name if is_new else f"{name}_{position}"] = position
    if columns is None:
        return positions
    lowercase_positions = {
        name.lower(): position for name, position in positions.items()
    }
    if missing := [name for name in columns if name.lower() not in lowercase_positions]:
        raise ValueError(f"the library lacks {missing}; it has {list(positions)}")
    return {name: lowercase_positions[name.lower()] for name in columns}
