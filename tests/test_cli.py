"""End-to-end CLI tests, from vendor file ingestion to hit verification."""

import bz2
import csv
import gzip

import pytest

from molspark.cli import main
from molspark.sources.signature_index import SignatureIndex
from tests.awkward_tables import ANALOGS, HOT_STRUCTURE
from tests.support import Stopped, assert_same_rows, stopping_at


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        main([str(arg) for arg in args], spark)
        return capsys.readouterr().out

    return run_cli


def test_pipeline_from_vendor_file_to_verified_hits(run, tmp_path):
    library, subset, catalog, table, index, hits = (
        tmp_path / name
        for name in ("library.bz2", "subset", "catalog", "table", "index", "hits")
    )
    records = [
        (f"M{number}", smiles) for number, smiles in enumerate(["C1CC", *ANALOGS])
    ]
    lines = [
        "SMILES\tmol. weight\tID",
        *(f"{smiles}\t1.5\t{name}" for name, smiles in records),
    ]
    library.write_bytes(bz2.compress("\r\n".join(lines).encode()))

    run("subset", library, subset, "--records", 50)
    run("prepare", library, catalog)
    run("prepare", subset, catalog, "--single-file")
    (catalog_file,) = catalog.glob("*.gz")
    expected = [
        f"{key},{name},{smiles}"
        for key, (name, smiles) in enumerate(sorted(records[:50]))
    ]
    assert gzip.decompress(catalog_file.read_bytes()).decode().split() == [
        "db_index,id,smiles",
        *expected,
    ]
    assert "|1       |49      |M9 " in run("inspect", catalog)

    assert "n_loaded=20" in run(
        "load", catalog, table, "--chunk-size", 10, "--chunks", 2
    )
    run("index", table, index, "--shard-size", 4, "--bits", 256)
    assert "n_loaded=30" in run("load", catalog, table, "--resume")
    assert "|256|     13|             49|" in run(
        "index", table, index, "--bits", 256, "--resume"
    )
    run("repair", table, index)
    run("rebalance", index)
    run("publish", table, "from_command_line")

    search_output = run(
        "search", table, HOT_STRUCTURE, "-k", 5, "--index", index, "--export", hits
    )
    assert search_output == run("search", table, HOT_STRUCTURE, "-k", 5)
    run("load", catalog, "db:loaded", "--chunk-size", 10, "--wave", 3)
    run(
        "index", "db:loaded", tmp_path / "from database", "--shard-size", 4, "--wave", 7
    )
    assert search_output == run(
        "search",
        "db:loaded",
        HOT_STRUCTURE,
        "-k",
        5,
        "--index",
        tmp_path / "from database",
    )
    (export_file,) = hits.glob("*.csv")
    header, *rows = csv.reader(export_file.read_text().splitlines())
    assert (header, rows[0]) == (
        ["ID", "SMILES", "Score"],
        ["M1", HOT_STRUCTURE, "1.0"],
    )
    assert rows == sorted(rows, key=lambda row: -float(row[2])) and len(rows) == 5
    verified = [
        line.split("|") for line in run("verify", hits, HOT_STRUCTURE).splitlines()[3:8]
    ]
    for cells, row in zip(verified, rows, strict=True):
        assert float(cells[4]) == float(cells[5]) == float(row[2])


def test_run_command_writes_plan_output(spark, run, awkward, tmp_path):
    run("run", "stage_counts", awkward.folder, "--output", tmp_path / "counts")
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 4


def test_append_and_update_keep_index_in_sync(spark, run, awkward, tmp_path):
    table = tmp_path / "load" / "fingerprints"
    index = tmp_path / "index"
    run("stream", "load", awkward.folder, tmp_path / "load")
    run("index", table, index, "--bits", 64)
    deliveries_path = f"{awkward.folder}/delivery_lines.parquet"
    assert "added 0" not in run("append", deliveries_path, table, "--index", index)
    update_args = ("update", f"{awkward.folder}/compound_changes.parquet", table, index)
    with stopping_at("signatures"), pytest.raises(Stopped):
        run(*update_args)
    run(*update_args)
    run("index", table, tmp_path / "fresh", "--bits", 64)
    updated, rebuilt = (
        SignatureIndex(spark, path) for path in (index, tmp_path / "fresh")
    )
    assert_same_rows(updated.signatures(), rebuilt.signatures())


def test_invalid_input_exits_with_error_message(run, tmp_path, capsys):
    library = tmp_path / "library.tsv"
    library.write_text("smiles\tname\nC\tmethane\n")
    for args, message in (
        (("prepare", library, tmp_path / "catalog"), "lacks ['id']"),
        (("subset", library, tmp_path), "overlaps the input"),
        (("stats", tmp_path / "nowhere"), "no table"),
    ):
        with pytest.raises(SystemExit):
            run(*args)
        assert message in capsys.readouterr().err
    assert library.exists()
