"""Parse raw vendor file lines: ``delivery_id``, ``line_no``, ``line`` and ``received_at``.

Each file declares its columns in line 1, so every line is parsed using its own file's header.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    least,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    when,
    zeroifnull,
)

from molspark.functions.keys import empty_to_null
from molspark.operators.catalog import get_next_key
from molspark.operators.joins import lookup_join, drop_existing_keys
from molspark.operators.ordering import number_rows
from molspark.runtime import MaterializedFrame

LINE_KEY = ["delivery_id", "line_no"]


def is_header() -> Column:
    return col("line_no") == 1


def read_headers(lines: DataFrame) -> DataFrame:
    """Return each delivery's header, column count, and id and smiles column positions.

    Positions are 1-based, with 0 for a missing column.
    """
    column_names = split(translate("header", ascii_uppercase, ascii_lowercase), "\t")
    headers = (
        lines.where(is_header())
        .select("delivery_id", _strip_trailing_cr().alias("header"))
        .distinct()
    )
    return headers.select(
        "*",
        size(column_names).alias("width"),
        array_position(column_names, "id").cast("int").alias("id_at"),
        array_position(column_names, "smiles").cast("int").alias("smiles_at"),
    )


def apply_headers(
    lines: DataFrame, headers: DataFrame | MaterializedFrame
) -> DataFrame:
    """Add ``status`` to each data line, and extract ``id`` and ``smiles`` where it is 'ok'.

    The other statuses are 'no_header', 'repeated_header' and 'bad_width'. ``header_seen``
    distinguishes an invalid header from one that has not arrived.
    """
    fields = col("fields")
    status = (
        when(zeroifnull(least("id_at", "smiles_at")) == 0, "no_header")
        .when(col("text") == col("header"), "repeated_header")
        .when(size(fields) != col("width"), "bad_width")
        .otherwise("ok")
    )

    def extract_field(name: str) -> Column:
        value = empty_to_null(get(fields, col(f"{name}_at") - 1))
        return when(col("status") == "ok", value).alias(name)

    return (
        lookup_join(lines.where(~is_header()), headers, ["delivery_id"], "left")
        .withColumn("text", _strip_trailing_cr())
        .withColumn("fields", split("text", "\t"))
        .withColumns({"status": status, "header_seen": col("header").isNotNull()})
        .select(
            *lines.columns,
            "status",
            extract_field("id"),
            extract_field("smiles"),
            "header_seen",
        )
    )


def parse_deliveries(lines: DataFrame) -> DataFrame:
    """Deduplicate and parse the lines of complete deliveries."""
    return apply_headers(lines.distinct(), read_headers(lines)).drop("header_seen")


def find_new_compounds(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the earliest record per new id, with sequential keys after the catalog's maximum."""
    arrival = struct("received_at", "delivery_id", "line_no", "smiles")
    earliest_records = (
        parsed.where((col("status") == "ok") & col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(arrival).alias("first"))
        .select("id", "first.*")
    )
    new_records = drop_existing_keys(earliest_records, catalog, ["id"])
    order_by = ["received_at", "delivery_id", "id"]
    numbered = number_rows(new_records, order_by, "db_index", get_next_key(catalog))
    return numbered.select("db_index", "id", "smiles", "delivery_id")


def _strip_trailing_cr() -> Column:
    return regexp_replace("line", r"\r\z", "")
