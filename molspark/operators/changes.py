"""Process the vendor's change feed, ordered by ``changed_at`` as rows can be late or duplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    lit,
    struct,
    unix_micros,
    when,
)

from molspark.functions.keys import floor_divide, has_text
from molspark.operators.catalog import get_next_key
from molspark.operators.joins import selective_join
from molspark.operators.ordering import number_rows
from molspark.runtime import materialize, stage

OPERATIONS = ("add", "amend", "withdraw")
_DAY_MICROS = 24 * 60 * 60 * 1_000_000


def rejection_reason() -> Column:
    """Return the reason a change fails validation, or null if it is valid."""
    return (
        when(~has_text("id"), "no_id")
        .when(col("changed_at").isNull(), "no_time")
        .when(~_is_known_operation(), "unknown_op")
    )


def rejected_changes(changes: DataFrame) -> DataFrame:
    return changes.withColumn("reason", rejection_reason()).where(
        col("reason").isNotNull()
    )


def get_latest_state(changes: DataFrame) -> DataFrame:
    """Return the latest valid change per id, breaking ties by highest ``change_id``.

    Supports streaming input. ``n_changes`` includes duplicates, so deduplicate first if needed.
    """
    change = struct("changed_at", "change_id", "op", "smiles")
    is_available = col("latest.op") != "withdraw"
    return (
        changes.where(rejection_reason().isNull())
        .groupBy("id")
        .agg(F.max(change).alias("latest"), count("*").alias("n_changes"))
        .select(
            "id",
            "latest.change_id",
            "latest.changed_at",
            is_available.alias("available"),
            when(is_available, col("latest.smiles")).alias("smiles"),
            "n_changes",
        )
    )


def get_withdrawn_keys(compounds: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the keys of all compounds whose latest change is a withdrawal."""
    withdrawn_ids = get_latest_state(changes).where(~col("available")).select("id")
    return selective_join(
        compounds.select("db_index", "id"), withdrawn_ids, ["id"]
    ).select("db_index")


def plan_merge(compounds: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the affected rows with their merge ``action``: 'inserted', 'updated' or 'deleted'.

    Existing keys are preserved. New ids get sequential keys after the current maximum, in
    lexicographic order.
    """
    latest_state = stage(get_latest_state(changes).select("id", "available", "smiles"))
    current = compounds.select("db_index", "id", col("smiles").alias("old_smiles"))
    matched = materialize(selective_join(current, latest_state, ["id"]))
    action = when(~col("available"), "deleted").when(
        ~col("smiles").eqNullSafe(col("old_smiles")), "updated"
    )
    changed = matched.withColumn("action", action).where(col("action").isNotNull())

    unmatched = latest_state.frame.where("available").join(
        matched.select("id").distinct(), "id", "anti"
    )
    inserted = number_rows(unmatched, ["id"], "db_index", get_next_key(compounds))
    columns = ["db_index", "id", "smiles"]
    return changed.select(*columns, "action").union(
        inserted.select(*columns, lit("inserted"))
    )


def count_by_day(changes: DataFrame) -> DataFrame:
    """Count changes per UTC day by operation, plus those over a day late. Supports streaming."""
    changed_micros = unix_micros("changed_at")
    received_micros = unix_micros("received_at")
    day = date_from_unix_date(floor_divide(changed_micros, _DAY_MICROS).cast("int"))
    return (
        changes.where(col("changed_at").isNotNull())
        .groupBy(day.alias("change_day"))
        .agg(
            *(count_if(col("op") == op).alias(f"n_{op}") for op in OPERATIONS),
            count_if(~_is_known_operation()).alias("n_other"),
            count_if(received_micros - changed_micros > _DAY_MICROS).alias("n_late"),
        )
    )


def _is_known_operation() -> Column:
    return col("op").isNotNull() & col("op").isin(*OPERATIONS)
