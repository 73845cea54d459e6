"""Tests for reading and writing text files, stored tables and database tables."""

import bz2
import csv
import gzip
from random import Random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from molspark.jobs import catalog
from molspark.sources import database, files, text_files, vendor_files
from molspark.sources.stored_table import StoredTable
from molspark.sources.tables import read_table
from tests.support import assert_same_rows, frame, settings, stage_metrics, to_tuples

# Synthetic adversarial input that exercises quoting, delimiter and encoding edge cases.
CHARACTERS = " \"\\,;#'\t\r\n\ufeff\x00\x1f\x85\u2028aβ𝐌"
KEY_VALUE_SCHEMA = "key bigint, value string"


def make_adversarial_strings(n: int) -> list[str]:
    rng = Random(0)
    return ["".join(rng.choices(CHARACTERS, k=rng.randrange(6))) for _ in range(n)]


def test_vendor_file_round_trip(spark, tmp_path):
    texts = make_adversarial_strings(1500)
    rows = [(a, b, str(n)) for n, (a, b) in enumerate(zip(texts, reversed(texts)))]
    vendor_files.write_vendor_file(
        frame(spark, rows, "id string, smiles string, n string"), str(tmp_path)
    )
    sanitized = [
        tuple(text.translate({9: 32, 10: 32, 13: 32}) for text in row) for row in rows
    ]
    actual_df = vendor_files.read_vendor_file(spark, str(tmp_path))
    assert_same_rows(actual_df, [[text or None for text in row] for row in sanitized])
    parts = [
        bz2.decompress(part.read_bytes()).decode()
        for part in sorted(tmp_path.glob("*.bz2"))
    ]
    assert [line for part in parts for line in part.split("\n")[1:-1]] == list(
        map("\t".join, sanitized)
    )


def test_subset_and_catalog_preserve_blank_and_header_like_records(spark, tmp_path):
    library, subset, output = (
        str(tmp_path / name) for name in ("library", "subset", "catalog")
    )
    (tmp_path / "library").mkdir()
    for name, body in (("a", "M1\tC\n\t\n \t  \n"), ("b", "id\tsmiles\n\n\t\nM2")):
        (tmp_path / "library" / f"{name}.tsv").write_text(f"id\tsmiles\n{body}")
    records = [
        ("M1", "C"),
        (None, None),
        (" ", "  "),
        ("id", "smiles"),
        (None, None),
        ("M2", None),
    ]
    catalog.subset_vendor_file(spark, library, subset)
    head = vendor_files.read_vendor_head(spark, subset, 10)
    assert_same_rows(head, [(*record, n) for n, record in enumerate(records, start=1)])
    catalog.prepare_catalog(spark, subset, output)
    expected = enumerate(sorted(records, key=lambda record: record[0] or ""))
    assert_same_rows(
        text_files.read_catalog(spark, output), [(str(n), *r) for n, r in expected]
    )


def test_rejects_vendor_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.tsv").write_text("id\tsmiles\nM1\tC\n")
    (tmp_path / "b.tsv").write_text("smiles\tid\nC\tM2\n")
    with pytest.raises(ValueError, match="disagree"):
        vendor_files.read_vendor_file(spark, str(tmp_path))


def test_catalog_round_trip_with_spark_and_stdlib_csv_readers(spark, tmp_path):
    texts = make_adversarial_strings(1500)
    rows = list(zip(texts, texts[1:], texts[2:]))
    text_files.write_catalog(frame(spark, rows, "catalog_rows"), str(tmp_path))
    actual_df = text_files.read_catalog(spark, str(tmp_path))
    assert_same_rows(actual_df, [[text or None for text in row] for row in rows])
    stdlib_rows = []
    for part in sorted(tmp_path.glob("*.gz")):
        with gzip.open(part, "rt", encoding="utf-8", newline="") as csv_file:
            stdlib_rows += list(csv.reader(csv_file))[1:]
    assert to_tuples(stdlib_rows) == rows


def test_rejects_catalog_with_mismatched_header(spark, tmp_path):
    (tmp_path / "catalog.csv").write_text("id,db_index,smiles\nM1,0,C\n")
    with pytest.raises(Exception, match="header does not conform"):
        text_files.read_catalog(spark, str(tmp_path)).collect()


def test_read_vendor_head_across_multiple_splits(spark, tmp_path):
    rng = Random(0)
    ids = [rng.randbytes(20).hex() for _ in range(12_000)]
    content = "id\tsmiles\n" + "".join(f"{name}\tC\n" for name in ids)
    (tmp_path / "library.bz2").write_bytes(
        bz2.compress(content.encode(), compresslevel=1)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "40000"}):
        head = vendor_files.read_vendor_head(spark, str(tmp_path), 9000)
        assert_same_rows(head.select("record_no", "id"), enumerate(ids[:9000], start=1))
        with stage_metrics(spark) as stages:
            head = vendor_files.read_vendor_head(spark, str(tmp_path), 500)
    assert_same_rows(head.select("record_no", "id"), enumerate(ids[:500], start=1))
    assert 500 < max(stage.read for stage in stages) < len(ids) / 3


def test_read_vendor_head_opens_only_leading_files(spark, tmp_path):
    for number in range(9):
        (tmp_path / f"part {number}.tsv").write_text(
            f"id\tsmiles\nA{number}\tC\nB{number}\tC\n"
        )
    (tmp_path / "part 9.tsv").write_text("x\ny\n")
    head = vendor_files.read_vendor_head(spark, str(tmp_path), 3)
    assert_same_rows(head.select("record_no", "id"), [(1, "A0"), (2, "B0"), (3, "A1")])


def test_stored_table_upsert_append_compact_and_replace(spark, tmp_path):
    def assert_table_equals(expected):
        assert_same_rows(StoredTable(spark, tmp_path).read(), expected.items())

    table = StoredTable(spark, tmp_path, ["key"])
    is_deleted = col("value") == "gone"
    table.upsert(
        frame(spark, [(1, "a"), (2, "b"), (9, "gone")], KEY_VALUE_SCHEMA),
        delete=is_deleted,
    )
    table.upsert(
        frame(spark, [(1, "gone"), (2, "c"), (3, None)], KEY_VALUE_SCHEMA),
        {"note": 1},
        is_deleted,
    )
    assert_table_equals({2: "c", 3: None})
    table.append(frame(spark, [(1, "back")], KEY_VALUE_SCHEMA))
    table.upsert(frame(spark, [(3, "d")], KEY_VALUE_SCHEMA))
    assert_table_equals({1: "back", 2: "c", 3: "d"})
    table.compact()
    assert_table_equals({1: "back", 2: "c", 3: "d"})
    assert (table.n_folders, table.properties, table.version) == (1, {"note": 1}, 5)
    table.replace(frame(spark, [], KEY_VALUE_SCHEMA))
    assert_table_equals({})


def test_failed_or_conflicting_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    stale_table = StoredTable(spark, tmp_path)
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.replace(spark.range(0, 8, 1, 4).selectExpr("7 div (id - 7) AS id"))
    with pytest.raises(FileExistsError):
        stale_table.append(spark.range(5))
    assert_same_rows(StoredTable(spark, tmp_path).read(), spark.range(3))


def test_rejects_overlapping_input_and_output_paths(spark):
    files.require_disjoint_paths(spark, "/data/library", "/data/library-subset")
    for target in ("/data", "file:/data/library/", "/data/library/subset"):
        with pytest.raises(ValueError, match="overlaps"):
            files.require_disjoint_paths(spark, "/data/library", target)


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes = tmp_path / "notes.txt"
    notes.write_text("keep me")
    for target in (tmp_path, notes):
        with pytest.raises(ValueError, match="will not be replaced"):
            text_files.write_csv(spark.range(1), str(target))
    assert notes.read_text() == "keep me"


def test_database_table_overwrites_enforces_unique_keys_and_partitions_reads(
    spark, awkward
):
    store = read_table(spark, awkward.folder, "fingerprint_store")
    store = store.union(
        frame(spark, [(2**63 - 1, "LONG", "C" * 100_000, None)], "fingerprint_store")
    )
    table = database.DatabaseTable(spark, "trial", batch_rows=16, page_rows=40)
    table.recreate(frame(spark, [(-77, "OLD", "C", None)], "fingerprint_store"))
    table.recreate(store)
    assert_same_rows(table.read(), store)
    assert_same_rows(table.read(after_key=99_999), store.where("db_index > 99999"))
    sizes = [
        size
        for _, size in to_tuples(table.read().groupBy(spark_partition_id()).count())
    ]
    assert len(sizes) > 4 and max(sizes) <= 45
    with pytest.raises(Exception, match="duplicate key"):
        table.append(store.where("db_index = 0"))
    with pytest.raises(ValueError, match="table name"):
        database.DatabaseTable(spark, "two words")
    assert table.exists and not database.DatabaseTable(spark, "nowhere").exists


@pytest.mark.parametrize("most_listed", [0, 1000])
def test_database_fetch_reads_only_requested_keys(
    spark, awkward, monkeypatch, most_listed
):
    monkeypatch.setattr(database, "MAX_LISTED_KEYS", most_listed)
    store = read_table(spark, awkward.folder, "fingerprint_store")
    table = database.DatabaseTable(spark, "fetched")
    table.recreate(store)
    with stage_metrics(spark) as stages:
        fetched_df = table.fetch(
            frame(spark, zip([0, 0, -3, 6_700_000_001, -1, None]), "db_index bigint")
        )
    assert_same_rows(fetched_df, store.where("db_index IN (0, -3, 6700000001)"))
    assert max(stage.read for stage in stages) <= 4
