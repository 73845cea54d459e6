"""Document keys and helpers for adding result columns to a DataFrame with an arbitrary schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from molspark.operators.joins import lookup_join, sparse_left_join
from molspark.runtime import MaterializedFrame, stage, unique_column_name

# Composite key that identifies a document in intermediate tables. It is non-null and sortable.
DOCUMENT_KEY_COLUMNS = ("doc", "content")
DOCUMENT_KEY_SCHEMA = "doc bigint, content bigint"
_MAX_DOC_ID = 2**63 - 1


def document_key() -> list[Column]:
    """Build the ``DOCUMENT_KEY_COLUMNS`` expressions from ``doc_id`` and ``text``."""
    return [
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID)).alias("doc"),
        content_key(),
    ]


def content_key() -> Column:
    return xxhash64(text_or_empty()).alias("content")


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name), lit(""))


class Annotator:
    """Annotates a DataFrame using uniquely named temporary columns, dropped from the output."""

    def __init__(self, rows: DataFrame):
        self._rows = rows
        self._working: list[str] = []

    def compute(self, expr: Column) -> Column:
        """Add a temporary column and return a reference to it."""
        return col(self._add(expr))

    def look_up(
        self,
        keys: Sequence[Column],
        table: DataFrame | MaterializedFrame,
        sparse: bool = False,
    ) -> list[Column]:
        """Left join a lookup table and return its value columns, which are null if unmatched.

        The leading columns of ``table`` must form a unique join key. Set ``sparse`` when many rows
        have no match, to avoid shuffling their text.
        """
        table = stage(table)
        key_names = [self._add(key) for key in keys]
        value_names = [self._reserve() for _ in table.frame.columns[len(keys) :]]
        lookup = table.renamed(*key_names, *value_names)
        if sparse:
            self._rows = sparse_left_join(self._rows, lookup, key_names)
        else:
            self._rows = lookup_join(self._rows, lookup, key_names, "left")
        return [col(name) for name in value_names]

    def where(self, condition: Column, **result_columns: Column) -> DataFrame:
        """Filter by ``condition``, add any result columns and drop the temporary columns."""
        return (
            self._rows.where(condition).withColumns(result_columns).drop(*self._working)
        )

    def finish(self, **result_columns: Column) -> DataFrame:
        """Add the result columns and drop the temporary columns."""
        return self._rows.withColumns(result_columns).drop(*self._working)

    def _add(self, expr: Column) -> str:
        name = self._reserve()
        self._rows = self._rows.withColumn(name, expr)
        return name

    def _reserve(self) -> str:
        self._working.append(
            unique_column_name(self._rows, f"_working{len(self._working)}")
        )
        return self._working[-1]
