"""Streaming jobs over the vendor's change feed. Changes are deduplicated by ``change_id``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from molspark.operators.changes import count_by_day, get_latest_state, rejected_changes
from molspark.streaming.base import (
    Flow,
    StreamJob,
    append_once,
    upsert_once,
    deduplicate_stream,
)


class CompoundState(StreamJob):
    """Maintains the latest ``state`` per id; a late, older change never overwrites a newer one."""

    streamed_table = "compound_changes"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.state = self._table("state", "id")
        self.rejects = self._table("rejects")

    def flows(self, source: DataFrame) -> list[Flow]:
        latest_state = get_latest_state(deduplicate_stream(source, ["change_id"]))
        return [
            Flow("state", latest_state, partial(upsert_once, self.state), "update"),
            Flow(
                "rejects", rejected_changes(source), partial(append_once, self.rejects)
            ),
        ]


class DailyChanges(StreamJob):
    """Maintains change counts by event date in ``days``, including late-arriving changes."""

    streamed_table = "compound_changes"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = self._table("days", "change_day")

    def flows(self, source: DataFrame) -> list[Flow]:
        changes = deduplicate_stream(source.drop("id", "smiles"), ["change_id"])
        return [
            Flow(
                "days", count_by_day(changes), partial(upsert_once, self.days), "update"
            )
        ]
