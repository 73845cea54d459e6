"""Prepare, load, index and search compound libraries.

For load, index and search, a table is a folder or, written as db:NAME, a table of the database that
the setting spark.molspark.jdbc.url names.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from molspark import plans
from molspark.functions.keys import KEYS_PER_BLOCK
from molspark.jobs import catalog, index, load, search, upkeep
from molspark.operators.audits import describe_index
from molspark.operators.catalog import take_first_chunks
from molspark.operators.search import DEFAULT_K
from molspark.runtime import build_session, materialize
from molspark.sources import files, text_files
from molspark.sources.database import BATCH_ROWS, DatabaseTable
from molspark.sources.fingerprint_table import FingerprintTable
from molspark.sources.signature_index import IndexSettings, SignatureIndex
from molspark.sources.stored_table import read_any_table
from molspark.streaming.changes import CompoundState, DailyChanges
from molspark.streaming.intake import DeliveryIntake, FingerprintLoad, IndexBuild
from molspark.streaming.searches import SearchRequests, SimilarityAlerts, StandingTopK

STREAM_JOBS = {
    "deliveries": DeliveryIntake,
    "load": FingerprintLoad,
    "index": IndexBuild,
    "requests": SearchRequests,
    "top-k": StandingTopK,
    "alerts": SimilarityAlerts,
    "state": CompoundState,
    "daily": DailyChanges,
}
_DATABASE_PREFIX = "db:"

Plan = Callable[[SparkSession, str], DataFrame]
Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(spark or build_session(), arguments)
    except (ValueError, FileNotFoundError) as refusal:
        parser.exit(2, f"{parser.prog}: {refusal}\n")


def discover_plans() -> dict[str, Plan]:
    """The public functions of the modules in ``molspark.plans``, by name."""
    modules = pkgutil.iter_modules(plans.__path__, f"{plans.__name__}.")
    names = [module.name for module in modules if not module.ispkg]
    return {
        name: function
        for module in map(importlib.import_module, names)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _subset(spark: SparkSession, given: Arguments) -> None:
    """Copy the first records of a vendor file to a smaller one."""
    catalog.subset_vendor_file(spark, given.source, given.target, given.records)


def _prepare(spark: SparkSession, given: Arguments) -> None:
    """Convert a vendor file to a numbered catalog."""
    catalog.prepare_catalog(spark, given.library, given.catalog, given.single_file)


def _inspect(spark: SparkSession, given: Arguments) -> None:
    """Show a catalog's shape and last rows."""
    catalog.inspect_catalog(spark, given.catalog).show(truncate=False)


def _load(spark: SparkSession, given: Arguments) -> None:
    """Fingerprint a catalog into a table."""
    rows = text_files.read_catalog(spark, given.catalog)
    table = _resolve_database_table(spark, given.table) or FingerprintTable(
        spark, given.table
    )
    chunk_size = table.chunk_size if given.resume and table.exists else given.chunk_size
    if given.chunks is not None:
        rows = take_first_chunks(rows, given.chunks, chunk_size)
    print(load.load_fingerprints(rows, table, chunk_size, given.wave, given.resume))


def _index(spark: SparkSession, given: Arguments) -> None:
    """Build the search index of a fingerprint table."""
    compounds = _resolve_database_table(spark, given.table) or read_any_table(
        spark, given.table
    )
    settings = IndexSettings(
        given.seed, signature_bits=given.bits, shard_size=given.shard_size
    )
    if given.resume:
        index.resume_index(
            SignatureIndex(spark, given.index, settings), compounds, given.wave
        )
    else:
        index.build_index(compounds, given.index, settings, given.wave)
    _stats(spark, given)


def _repair(spark: SparkSession, given: Arguments) -> None:
    """Make an index hold exactly the usable compounds of a table."""
    index.repair_index(
        SignatureIndex(spark, given.index), read_any_table(spark, given.table)
    )


def _update(spark: SparkSession, given: Arguments) -> None:
    """Apply a Parquet table of vendor changes to a fingerprint table and its index."""
    table = FingerprintTable(spark, given.table)
    changes = read_any_table(spark, given.changes)
    upkeep.apply_changes(changes, table, SignatureIndex(spark, given.index))


def _append(spark: SparkSession, given: Arguments) -> None:
    """Add the new compounds in a Parquet table of delivery lines to a table, and to its index."""
    table = FingerprintTable(spark, given.table)
    lines = read_any_table(spark, given.lines)
    stored = SignatureIndex(spark, given.index) if given.index else None
    print(f"added {upkeep.ingest_deliveries(lines, table, stored)} compounds")


def _rebalance(spark: SparkSession, given: Arguments) -> None:
    """Repack an index into full shards."""
    index.rebalance_index(SignatureIndex(spark, given.index))


def _stats(spark: SparkSession, given: Arguments) -> None:
    """Show the first shards of an index and its totals."""
    stored = SignatureIndex(spark, given.index)
    shards = describe_index(
        stored.signatures(), "shard", stored.settings.signature_bits
    )
    shards.orderBy("shard").show()


def _search(spark: SparkSession, given: Arguments) -> None:
    """Find the compounds most like a structure: through an index if given, else exactly."""
    stored = SignatureIndex(spark, given.index) if given.index else None
    compounds = _resolve_database_table(spark, given.table) or read_any_table(
        spark, given.table
    )
    hits = search.find_similar(
        compounds, given.smiles, given.k, stored, given.per_shard
    )
    hits = materialize(hits)
    if given.export:
        for source in filter(
            None, (isinstance(compounds, DataFrame) and given.table, given.index)
        ):
            files.require_disjoint_paths(spark, source, given.export)
        text_files.write_hits(hits, given.export)
    text_files.select_export_columns(hits.orderBy("rank")).show(given.k, truncate=False)


def _verify(spark: SparkSession, given: Arguments) -> None:
    """Score exported hits afresh from their structures."""
    search.verify_export(spark, given.hits, given.smiles).orderBy("rank").show(
        truncate=False
    )


def _publish(spark: SparkSession, given: Arguments) -> None:
    """Copy a fingerprint table to the database that spark.molspark.jdbc.url names."""
    table = DatabaseTable(spark, given.name, batch_rows=given.batch_size)
    table.recreate(read_any_table(spark, given.table))


def _run(spark: SparkSession, given: Arguments) -> None:
    """Run a named plan over a data folder."""
    if given.output:
        files.require_disjoint_paths(spark, given.data, given.output)
    result = discover_plans()[given.plan](spark, given.data)
    if given.output:
        result.write.parquet(given.output)
    else:
        result.show()


def _stream(spark: SparkSession, given: Arguments) -> None:
    """Run a streaming job on a table of a data folder, carrying on where it last stopped."""
    job_type = STREAM_JOBS[given.job]
    if given.every:
        job, source = job_type.over(spark, given.data, given.folder)
        job.start(source, processingTime=given.every)
        spark.streams.awaitAnyTermination()
    else:
        job_type.run_once(spark, given.data, given.folder)


def _resolve_database_table(spark: SparkSession, table: str) -> DatabaseTable | None:
    name = table.removeprefix(_DATABASE_PREFIX)
    return None if name == table else DatabaseTable(spark, name)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="molspark", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler: Callable, *paths: str) -> Callable:
        added = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        added.set_defaults(command=handler)
        for name in paths:
            added.add_argument(name)
        return added.add_argument

    defaults = IndexSettings()
    option = command(_subset, "source", "target")
    option("--records", type=int, default=catalog.SUBSET_RECORDS)
    option = command(_prepare, "library", "catalog")
    option(
        "--single-file", action="store_true", help="write one gzip file, in one task"
    )
    command(_inspect, "catalog")
    option = command(_load, "catalog", "table")
    option("--chunk-size", type=int, default=KEYS_PER_BLOCK)
    option("--chunks", type=int, help="stop after this many chunks")
    option(
        "--wave", type=int, help="chunks between saves; by default enough for all cores"
    )
    option("--resume", action="store_true", help="keep the table and add what it lacks")
    option = command(_index, "table", "index")
    option("--shard-size", type=int, default=defaults.shard_size)
    option("--bits", type=int, default=defaults.signature_bits, help="signature width")
    option("--seed", type=int, default=defaults.seed)
    option(
        "--wave", type=int, help="shards between saves; by default enough for all cores"
    )
    option("--resume", action="store_true", help="continue after the last indexed key")
    command(_repair, "table", "index")
    command(_update, "changes", "table", "index")
    option = command(_append, "lines", "table")
    option("--index")
    command(_rebalance, "index")
    command(_stats, "index")
    option = command(_search, "table", "smiles")
    option("-k", type=int, default=DEFAULT_K, help="number of hits")
    option("--index")
    option("--per-shard", type=int, help="candidates from each shard; by default k")
    option("--export", help="folder for a CSV file of the hits")
    command(_verify, "hits", "smiles")
    option = command(_publish, "table", "name")
    option("--batch-size", type=int, default=BATCH_ROWS)
    option = command(_run)
    option(
        "plan",
        choices=sorted(discover_plans()),
        metavar="plan",
        help="one of: %(choices)s",
    )
    option("data")
    option("--output", help="new folder for the result as Parquet")
    option = command(_stream)
    option("job", choices=STREAM_JOBS)
    option("data")
    option("folder", help="the job's own folder, for its checkpoints and tables")
    option(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    return parser
