"""Structure operators for a library, which is a table with ``smiles`` and a unique integer key."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from molspark.functions.batches import Batches, prevent_filter_pushdown, map_batches
from molspark.functions.fingerprints import (
    FINGERPRINT_BITS,
    OWN_KIND,
    with_fingerprint_kind,
)
from molspark.functions.structures import (
    MORGAN_RADIUS,
    environment_codes,
    exact_form,
    graph_keys,
    morgan_fingerprint,
)
from molspark.kernels.identity import (
    MOLECULE_EQUIVALENCE,
    SCAFFOLD_EQUIVALENCE,
    GraphEquivalence,
)
from molspark.kernels.molecules import ELEMENTS, STATUSES, Molecules
from molspark.kernels.smiles import parse_smiles_in_slices
from molspark.operators.joins import lookup_join, selective_join, with_group_totals
from molspark.operators.ordering import argmax_key
from molspark.runtime import materialize, ensure_parallelism, stage

# Returns the input row index of each output row, and the output columns.
_Extractor = Callable[[Molecules], tuple[np.ndarray, list]]


def with_fingerprints(
    records: DataFrame, smiles_column: str = "smiles", name: str = "fingerprints"
) -> DataFrame:
    """Add a fingerprint column computed from SMILES; downstream filters do not recompute it."""
    fingerprinted = records.withColumn(
        name, prevent_filter_pushdown(morgan_fingerprint(smiles_column))
    )
    return with_fingerprint_kind(fingerprinted, OWN_KIND, name)


def atom_table(records: DataFrame, key: str = "line_no") -> DataFrame:
    """Return one row per explicit atom of each valid structure, indexed from 0."""

    def extract_atoms(batch: Molecules) -> tuple[np.ndarray, list]:
        atom_index = np.arange(batch.n_atoms) - batch.first_atom[batch.row]
        properties = [batch.heavy_degree, batch.n_h, batch.charge, batch.isotope]
        return batch.row, [
            atom_index,
            pa.array(ELEMENTS).take(batch.element),
            *properties,
            batch.in_ring,
        ]

    columns = (
        "atom int, element string, heavy_degree int, n_h int, charge int, isotope int, "
        "in_ring boolean"
    )
    return extract_table(records, key, extract_atoms, columns)


def bond_table(records: DataFrame, key: str = "line_no") -> DataFrame:
    """Return one row per bond of each valid structure. Types are 1 to 3, or 4 for aromatic."""

    def extract_bonds(batch: Molecules) -> tuple[np.ndarray, list]:
        row = batch.row[batch.atom_a]
        endpoints = [
            atom - batch.first_atom[row] for atom in (batch.atom_a, batch.atom_b)
        ]
        return row, [*endpoints, batch.bond_type, batch.bond_in_ring]

    columns = "atom_a int, atom_b int, bond_type int, in_ring boolean"
    return extract_table(records, key, extract_bonds, columns)


def structure_table(records: DataFrame, key: str = "line_no") -> DataFrame:
    """Return one row per record with its parse status and its atom, bond and ring atom counts."""

    def extract_summary(batch: Molecules) -> tuple[np.ndarray, list]:
        row_indices = (batch.row, batch.row[batch.atom_a], batch.row[batch.in_ring])
        counts = [np.bincount(rows, minlength=batch.n_rows) for rows in row_indices]
        return np.arange(batch.n_rows), [pa.array(STATUSES).take(batch.status), *counts]

    columns = "status string, n_atoms int, n_bonds int, n_in_ring int"
    return extract_table(records, key, extract_summary, columns)


def with_identity(records: DataFrame, equivalence: GraphEquivalence) -> DataFrame:
    """Add ``form`` (equal iff graphs are isomorphic) and ``n_atoms``; drop rows without atoms.

    A first pass computes a cheap form for every row. Grouping by invariant then finds the few forms
    that may still be the same graph, and only those go through exhaustive canonicalization.
    """
    keyed = records.withColumn(
        "graph", prevent_filter_pushdown(graph_keys("smiles", equivalence))
    )
    keyed = materialize(
        keyed.where(col("graph.n_atoms") > 0).select(*records.columns, "graph.*")
    )
    ambiguous = stage(
        keyed.groupBy("invariant")
        .agg((F.min("form") != F.max("form")).alias("several_forms"))
        .where("several_forms")
    )
    if ambiguous.n_rows:
        representatives = (
            selective_join(keyed, ambiguous, ["invariant"])
            .groupBy("form")
            .agg(F.min("smiles").alias("smiles"))
        )
        exact_forms = ensure_parallelism(representatives).select(
            "form", exact_form("smiles", equivalence).alias("exact")
        )
        keyed = lookup_join(keyed, exact_forms, ["form"], "left")
        keyed = keyed.withColumn("form", coalesce("exact", "form"))
    return keyed.select(*records.columns, "form", "n_atoms")


def group_same_molecules(library: DataFrame) -> DataFrame:
    """Return the first line and the size of each valid record's group of identical molecules."""
    records = with_identity(library.select("line_no", "smiles"), MOLECULE_EQUIVALENCE)
    records = records.select("line_no", "form")
    grouped = with_group_totals(
        records, "form", "line_no", first="first_line", size="group_size"
    )
    return grouped.select("line_no", "first_line", "group_size")


def group_scaffolds(library: DataFrame) -> DataFrame:
    """Return one row per scaffold (Bemis and Murcko, 1996), with its record and series counts."""
    return (
        with_identity(
            library.select("line_no", "series", "smiles"), SCAFFOLD_EQUIVALENCE
        )
        .groupBy("form", "n_atoms")
        .agg(
            F.min("line_no").alias("first_line"),
            count("*").alias("n_rows"),
            count_distinct("series").alias("n_series"),
        )
        .select("first_line", "n_atoms", "n_rows", "n_series")
    )


def count_collisions(
    records: DataFrame, radius: int = MORGAN_RADIUS, n_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Return the distinct environment count, row count and most frequent code for each bit."""

    def count_codes(batches: Batches) -> Batches:
        for batch in batches:
            code = batch["codes"].flatten().to_numpy()
            row = batch["codes"].value_parent_indices().to_numpy().astype(np.int64)
            # Deduplicate on (row, bit), so a row with several codes on one bit is counted once.
            _, first_indices = np.unique(
                row * n_bits + code % n_bits, return_index=True
            )
            codes, inverse, n_rows = np.unique(
                code, return_inverse=True, return_counts=True
            )
            n_credited = np.bincount(inverse[first_indices], minlength=len(codes))
            yield pa.record_batch(
                [codes, n_rows, n_credited], ["code", "n_rows", "n_credited"]
            )

    codes = records.select(environment_codes("smiles", radius).alias("codes"))
    return (
        map_batches(codes, count_codes, "code bigint, n_rows bigint, n_credited bigint")
        .groupBy("code")
        .agg(
            F.sum("n_rows").alias("code_rows"), F.sum("n_credited").alias("n_credited")
        )
        .groupBy((col("code") % n_bits).cast("int").alias("bit_no"))
        .agg(
            count("*").alias("n_codes"),
            F.sum("n_credited").alias("n_rows"),
            argmax_key("code", "code_rows").alias("top_code"),
            F.max("code_rows").alias("top_rows"),
        )
    )


def extract_table(
    records: DataFrame, key: str, extractor: _Extractor, columns: str
) -> DataFrame:
    """Apply ``extractor`` to the parsed structures and return the key and the given ``columns``."""
    schema = StructType([records.schema[key], *StructType.fromDDL(columns)])
    arrow_schema = to_arrow_schema(schema)

    def extract(batches: Batches) -> Batches:
        for batch in batches:
            for row_offset, molecules in parse_smiles_in_slices(batch["smiles"]):
                row, values = extractor(molecules)
                output = pa.record_batch(
                    [batch[key].take(row_offset + row), *values], schema.names
                )
                yield output.cast(arrow_schema)

    return map_batches(records.select(key, "smiles"), extract, schema)
