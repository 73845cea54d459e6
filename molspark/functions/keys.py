"""Column functions for catalog keys and string normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, nullif, replace, trim, when

ColumnOrName = Column | str

# Default number of keys per load chunk or index shard.
KEYS_PER_BLOCK = 100_000


def as_column(column: ColumnOrName) -> Column:
    return col(column) if isinstance(column, str) else column


def empty_to_null(text: ColumnOrName) -> Column:
    return nullif(as_column(text), lit(""))


def has_text(text: ColumnOrName) -> Column:
    """Return whether the string is non-null and non-empty. The result is never null."""
    return as_column(text).isNotNull() & (as_column(text) != "")


def sanitize_vendor_field(value: ColumnOrName) -> Column:
    """Replace tabs and line breaks with spaces, and empty strings with null, for vendor files."""
    text = empty_to_null(value)
    for separator in "\t\r\n":
        text = replace(text, lit(separator), lit(" "))
    return text


def parse_key(text: ColumnOrName) -> Column:
    """Parse optionally signed, space-padded ASCII digits as a bigint. Return null if invalid."""
    text = as_column(text)
    return when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), trim(text).try_cast("bigint"))


def floor_divide(dividend: ColumnOrName, divisor: int) -> Column:
    """Compute integer floor division. Unlike ``/``, this is exact for every bigint."""
    dividend = as_column(dividend)
    return call_function("div", dividend, lit(divisor)) - (dividend % divisor < 0).cast(
        "bigint"
    )


def block_id_for_key(key: ColumnOrName, block_size: int = KEYS_PER_BLOCK) -> Column:
    """Return the chunk or shard ID for a key. Keys 0 to ``block_size - 1`` map to block 1."""
    if block_size < 1:
        raise ValueError(
            f"a chunk or shard must hold at least one key, not {block_size}"
        )
    return floor_divide(key, block_size) + 1
