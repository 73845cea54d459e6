"""Test that each streaming job matches its batch equivalent after recovering from a failure.

The input arrives in three micro-batches, and the job is interrupted partway through the second.
"""

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from molspark.operators.catalog import get_invalid_key_rows
from molspark.operators.changes import rejected_changes
from molspark.plans import sql
from molspark.sources.tables import read_table, stream_table
from molspark.streaming.changes import CompoundState, DailyChanges
from molspark.streaming.intake import DeliveryIntake, FingerprintLoad
from molspark.streaming.searches import SearchRequests, SimilarityAlerts, StandingTopK
from tests import plain_chemistry as plain
from tests import plain_search
from tests.support import assert_same_rows, stopping_at, to_tuples

STATEMENTS = sql.load_statements()


@pytest.fixture
def read(spark, awkward):
    return lambda table_name: read_table(spark, awkward.folder, table_name)


@pytest.fixture
def expected(awkward):
    return lambda query_name: to_tuples(awkward.sql(STATEMENTS[query_name]))


@pytest.fixture
def replay(spark, awkward, tmp_path):
    def run_replay(
        job_cls, table_name: str, stop_at: str, *job_args, rows: pa.Table | None = None
    ):
        def run_job():
            job = job_cls(spark, tmp_path / "job", *job_args)
            return job.catch_up(stream_table(spark, str(tmp_path), table_name))

        rows = awkward.arrow(table_name) if rows is None else rows
        (tmp_path / f"{table_name}.parquet").mkdir()
        batch_size = len(rows) // 3 + 1
        for i in range(3):
            pq.write_table(
                rows.slice(i * batch_size, batch_size),
                tmp_path / f"{table_name}.parquet" / f"{i}.parquet",
            )
            if i == 1:
                with stopping_at(stop_at), pytest.raises(
                    StreamingQueryException, match="Stopped"
                ):
                    run_job()
            else:
                job = run_job()
        return job

    return run_replay


@pytest.mark.parametrize("stop_at", ["records", "quarantine"])
def test_delivery_ingestion_handles_late_headers(replay, awkward, expected, stop_at):
    lines = awkward.arrow("delivery_lines")
    is_header = pc.field("line_no") == 1
    headers = lines.filter(is_header)
    data_lines = lines.filter(~is_header)
    mid = len(data_lines) // 2
    reordered = pa.concat_tables(
        [headers[:2], data_lines[:mid], headers[2:], data_lines[mid:]]
    )
    job = replay(DeliveryIntake, "delivery_lines", stop_at, rows=reordered)
    assert_same_rows(job.tally.read(), expected("stream_delivery_intake"))
    valid_df = job.records.read().selectExpr(
        "delivery_id", "line_no", "'ok'", "id", "smiles"
    )
    invalid_df = job.quarantine.read().selectExpr(
        "delivery_id", "line_no", "status", "NULL", "NULL"
    )
    assert_same_rows(
        to_tuples(valid_df) + to_tuples(invalid_df), expected("parse_delivery_files")
    )


def test_fingerprint_load(replay, read, expected, tmp_path):
    job = replay(FingerprintLoad, "catalog_rows", "fingerprints")
    expected_rows = [
        (*row[:3], plain.fingerprint(row[2]), row[3])
        for row in expected("assign_chunks")
    ]
    assert_same_rows(job.fingerprints.read(), expected_rows)
    assert_same_rows(job.rejects.read(), get_invalid_key_rows(read("catalog_rows")))
    assert not list(tmp_path.glob("job/checkpoints/*/state"))


def test_search_requests(replay, read, expected):
    static_dfs = read("fingerprint_store"), read("search_queries")
    job = replay(SearchRequests, "search_requests", "rejects", *static_dfs)
    assert_same_rows(job.answers.read(), expected("stream_search_requests"))
    answered_ids_df = job.answers.read().select("request_id").distinct()
    processed_ids_df = answered_ids_df.union(job.rejects.read().select("request_id"))
    assert_same_rows(
        processed_ids_df, read("search_requests").select("request_id").distinct()
    )


def test_standing_top_k(replay, read, expected):
    job = replay(StandingTopK, "fingerprint_store", "hits", read("search_queries"))
    assert_same_rows(job.hits.read(), expected("stream_standing_top_k"))
    assert job.hits.version == 3


def test_similarity_alerts(replay, awkward, read):
    job = replay(SimilarityAlerts, "compound_changes", "alerts", read("search_queries"))
    expected_alerts = plain_search.alerts(
        awkward.rows("compound_changes"), awkward.rows("search_queries")
    )
    assert_same_rows(job.alerts.read(), expected_alerts)


def test_compound_state_with_compaction(replay, read, expected, monkeypatch):
    monkeypatch.setattr("molspark.streaming.base.BATCHES_PER_COMPACTION", 2)
    job = replay(CompoundState, "compound_changes", "state")
    assert_same_rows(job.state.read(), expected("stream_compound_state"))
    assert_same_rows(job.rejects.read(), rejected_changes(read("compound_changes")))
    assert job.state.n_folders == job.rejects.n_folders == 1


def test_daily_changes_with_rocksdb_state_store(spark, replay, expected, tmp_path):
    job = replay(DailyChanges, "compound_changes", "days")
    assert_same_rows(job.days.read(), expected("stream_daily_changes"))
    assert "RocksDB" in (tmp_path / "job/checkpoints/days/offsets/0").read_text()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
