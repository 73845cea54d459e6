"""Plans for validating and analyzing the library's molecular structures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from molspark.functions.fingerprints import positions_text
from molspark.functions.structures import morgan_fingerprint, register_sql_functions
from molspark.jobs.structures import (
    quarantine_invalid_structures,
    partition_by_heavy_atom_count,
)
from molspark.operators import structures
from molspark.operators.standard_spelling import standardize
from molspark.operators.substructures import find_substructures
from molspark.runtime import ensure_parallelism, work_folder
from molspark.sources.tables import read_table, write_table

# Query fragments for substructure_search, keyed by name.
FRAGMENTS = {
    "sulfonyl_piperazine": "O=S(=O)N1CCNCC1",
    "phenyl_urea": "NC(=O)Nc1ccccc1",
    "quinoline": "c1ccc2ncccc2c1",
}


def validate_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's parse status and quarantine the invalid structures."""
    library = read_table(spark, data_dir, "vendor_library")
    rejects = quarantine_invalid_structures(
        ensure_parallelism(library), work_folder(spark, "validate_structures")
    )
    statuses = library.select("line_no").join(rejects, "line_no", "left")
    return statuses.select("line_no", "status").fillna({"status": "ok"})


def extract_atoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the library's atoms, with the properties used to compute fingerprints."""
    atoms = structures.atom_table(_read_records(spark, data_dir))
    return write_table(atoms, work_folder(spark, "extract_atoms"))


def extract_bonds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the library's bonds and their types, using the atom indices from ``extract_atoms``."""
    bonds = structures.bond_table(_read_records(spark, data_dir))
    return write_table(bonds, work_folder(spark, "extract_bonds"))


def morgan_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the set bits of every record's fingerprint; null for an invalid structure."""
    bits = positions_text(morgan_fingerprint("smiles")).alias("bits")
    return _read_records(spark, data_dir).select("line_no", bits)


def fingerprint_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use Spark SQL to recompute stored fingerprints that came from another toolkit."""
    register_sql_functions(spark)
    return spark.sql(
        "SELECT db_index, lower(hex(generate_fingerprint(smiles))) AS fingerprint_hex FROM {store}",
        store=ensure_parallelism(read_table(spark, data_dir, "fingerprint_store")),
    )


def split_by_heavy_atoms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the library partitioned by heavy-atom count, so that reads can prune by size range."""
    library = ensure_parallelism(read_table(spark, data_dir, "vendor_library"))
    partitioned = partition_by_heavy_atom_count(
        library, work_folder(spark, "split_by_heavy_atoms")
    )
    return partitioned.select("line_no", "id", "heavy_atoms")


def substructure_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every record that contains one of ``FRAGMENTS``, regardless of overall similarity."""
    matches = find_substructures(_read_records(spark, data_dir, "id"), FRAGMENTS)
    return matches.select("pattern", "line_no", "id")


def same_molecule_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the records that represent the same molecule, even if their SMILES differ."""
    return structures.group_same_molecules(_read_records(spark, data_dir))


def standardize_structures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write standardized SMILES, identical for a molecule's aromatic and Kekulé forms."""
    standardized = standardize(_read_records(spark, data_dir))
    return write_table(standardized, work_folder(spark, "standardize_structures"))


def scaffold_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and series per scaffold, to show which scaffolds dominate."""
    return structures.group_scaffolds(_read_records(spark, data_dir, "series"))


def bit_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the atom environments that hash to each bit, to check whether 1024 bits suffice."""
    return structures.count_collisions(_read_records(spark, data_dir))


def _read_records(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    library = read_table(spark, data_dir, "vendor_library")
    return ensure_parallelism(library.select("line_no", "smiles", *columns))
