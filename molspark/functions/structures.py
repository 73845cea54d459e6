"""Column functions for SMILES strings. Invalid structures return null and never fail the job."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_max,
    coalesce,
    length,
    lit,
    regexp_replace,
    split,
    substring_index,
    transform,
)

from molspark.functions.batches import make_batch_udf
from molspark.functions.fingerprints import FINGERPRINT_BITS
from molspark.functions.keys import ColumnOrName
from molspark.kernels import bits, morgan
from molspark.kernels.arrays import to_list_array, unique_pairs
from molspark.kernels.identity import GraphEquivalence
from molspark.kernels.molecules import ELEMENTS, OK, STATUSES, Molecules
from molspark.kernels.smiles import parse_smiles_in_slices, parse_smiles

MORGAN_RADIUS = 2
N_ATOM_FEATURES = 384


def extract_structure_text(smiles: ColumnOrName) -> Column:
    """Strip names and extensions by truncating at the first space, tab or line break."""
    for separator in " \t\r\n":
        smiles = substring_index(smiles, separator, 1)
    return smiles


def structure_status(smiles: ColumnOrName) -> Column:
    """Return 'ok', 'empty' (also for null), 'syntax' or 'valence' (overbonded unbracketed atom)."""
    udf = _make_structure_udf(
        "structure_status", _get_status_labels, "string", valid_only=False
    )
    return coalesce(udf(smiles), lit("empty"))


def heavy_atom_count(smiles: ColumnOrName) -> Column:
    """Count non-hydrogen atoms in the largest dot-separated fragment of a valid structure."""
    no_hydrogen = regexp_replace(
        extract_structure_text(smiles), r"\[\d*H(?![a-z])[^\]]*\]", ""
    )
    no_brackets = regexp_replace(no_hydrogen, r"\[[^\]]*\]", "C")
    atom_chars = regexp_replace(no_brackets, r"[^BCNOPSFIbcnops.]+", "")
    return array_max(
        transform(split(atom_chars, r"\."), lambda fragment: length(fragment))
    )


def morgan_fingerprint(
    smiles: ColumnOrName, radius: int = MORGAN_RADIUS, n_bits: int = FINGERPRINT_BITS
) -> Column:
    """Compute the binary Morgan fingerprint. Each atom environment sets bit ``code % n_bits``."""
    return _make_fingerprint_udf(radius, n_bits)(smiles)


def register_sql_functions(
    spark: SparkSession, radius: int = MORGAN_RADIUS, n_bits: int = FINGERPRINT_BITS
) -> None:
    """Make ``generate_fingerprint(smiles)``, from text to binary, callable from SQL."""
    spark.udf.register("generate_fingerprint", _make_fingerprint_udf(radius, n_bits))


def environment_codes(smiles: ColumnOrName, radius: int = MORGAN_RADIUS) -> Column:
    """Return the fingerprint's distinct 32-bit atom environment codes in ascending order."""

    def compute_codes(molecules: Molecules) -> pa.Array:
        row_indices, codes = unique_pairs(*morgan.circular_codes(molecules, radius))
        return to_list_array(row_indices, codes, molecules.n_rows)

    return _make_structure_udf("environment_codes", compute_codes, "array<bigint>")(
        smiles
    )


def atom_features(smiles: ColumnOrName) -> Column:
    """Return two feature IDs below ``N_ATOM_FEATURES`` per atom: element and hashed environment."""

    def compute_features(molecules: Molecules) -> pa.Array:
        codes = morgan.expand_atom_codes(molecules, morgan.atom_codes(molecules), 1)
        environment_ids = len(ELEMENTS) + codes % (N_ATOM_FEATURES - len(ELEMENTS))
        features = np.stack([molecules.element, environment_ids], axis=1).astype(
            np.int16
        )
        return to_list_array(
            np.repeat(molecules.row, 2), features.ravel(), molecules.n_rows
        )

    return _make_structure_udf("atom_features", compute_features, "array<smallint>")(
        smiles
    )


def bonded_atoms(smiles: ColumnOrName) -> Column:
    """Return a structure's adjacency list as an array with one struct per atom.

    Each struct contains ``element`` (an index into ``ELEMENTS``), ``neighbours`` (the indices of
    adjacent atoms) and the corresponding ``bond_types``.
    """

    def build_adjacency_lists(molecules: Molecules) -> pa.Array:
        _, atom, neighbour, bond = molecules.adjacency
        local_indices = neighbour - molecules.first_atom[molecules.row[atom]]
        bond_fields = (
            values.astype(np.int32)
            for values in (local_indices, molecules.bond_type[bond])
        )
        columns = [
            molecules.element,
            *(to_list_array(atom, field, molecules.n_atoms) for field in bond_fields),
        ]
        atom_structs = pa.StructArray.from_arrays(
            columns, ["element", "neighbours", "bond_types"]
        )
        return to_list_array(molecules.row, atom_structs, molecules.n_rows)

    schema = (
        "array<struct<element: int, neighbours: array<int>, bond_types: array<int>>>"
    )
    return _make_structure_udf("bonded_atoms", build_adjacency_lists, schema)(smiles)


def graph_keys(smiles: ColumnOrName, equivalence: GraphEquivalence) -> Column:
    """Return the invariant, quick form and atom count of a molecular graph, which may be empty.

    See ``molspark.kernels.identity`` for the guarantees of the two keys.
    """

    def compute_keys(molecules: Molecules) -> pa.Array:
        graphs = equivalence.graphs_of(molecules)
        invariants, forms = equivalence.quick_keys(graphs)
        n_atoms = np.diff(graphs.first_atom).astype(np.int32)
        columns = [invariants, pa.array(forms, pa.binary()), n_atoms]
        return pa.StructArray.from_arrays(columns, ["invariant", "form", "n_atoms"])

    schema = "struct<invariant: bigint, form: binary, n_atoms: int>"
    return _make_structure_udf("graph_keys", compute_keys, schema)(smiles)


def exact_form(smiles: ColumnOrName, equivalence: GraphEquivalence) -> Column:
    """Compute the canonical form of a valid structure. Expensive, so use it on few rows."""

    def canonicalize(column: pa.Array) -> pa.Array:
        graphs = (
            equivalence.graphs_of(read_valid(text)) for text in column.to_pylist()
        )
        return pa.array(map(equivalence.exact_form, graphs), pa.binary())

    return make_batch_udf("exact_form", canonicalize, "binary")(smiles)


def read_valid(smiles: str) -> Molecules:
    """Parse a single SMILES query or pattern, raising ``ValueError`` if it is invalid."""
    molecule = parse_smiles(pa.array([smiles], pa.string()))
    if molecule.status[0] != OK:
        raise ValueError(
            f"not a valid structure ({STATUSES[molecule.status[0]]}): {smiles!r}"
        )
    return molecule


def compute_query_fingerprint(smiles: str) -> bytes:
    """Compute the fingerprint of a single SMILES query, raising ``ValueError`` if it is invalid."""
    return _compute_fingerprints(read_valid(smiles), MORGAN_RADIUS, FINGERPRINT_BITS)[
        0
    ].as_py()


def _make_structure_udf(
    name: str,
    kernel: Callable[[Molecules], pa.Array],
    return_type: str,
    valid_only: bool = True,
) -> Callable[..., Column]:
    """Wrap a kernel in a UDF that deduplicates SMILES within each batch to avoid repeated work."""

    def apply_kernel(smiles: pa.Array) -> pa.Array:
        encoded = smiles.dictionary_encode()
        # Sort by length to group long SMILES: a slice takes as many steps as its longest chain.
        length_order = np.argsort(pc.binary_length(encoded.dictionary).to_numpy())
        results, invalid_masks = [], []
        for _, molecules in parse_smiles_in_slices(
            encoded.dictionary.take(length_order)
        ):
            results.append(kernel(molecules))
            invalid_masks.append((molecules.status != OK) & valid_only)
        result_indices = np.argsort(length_order)[encoded.indices.to_numpy()]
        null_mask = np.concatenate(invalid_masks)[result_indices]
        return pa.concat_arrays(results).take(pa.array(result_indices, mask=null_mask))

    return make_batch_udf(name, apply_kernel, return_type)


def _make_fingerprint_udf(radius: int, n_bits: int) -> Callable[..., Column]:
    if radius < 0 or n_bits < 1:
        raise ValueError(f"no fingerprint has radius {radius} and {n_bits} bits")
    kernel = partial(_compute_fingerprints, radius=radius, n_bits=n_bits)
    return _make_structure_udf("morgan_fingerprint", kernel, "binary")


def _get_status_labels(molecules: Molecules) -> pa.Array:
    return pa.array(STATUSES).take(molecules.status)


def _compute_fingerprints(molecules: Molecules, radius: int, n_bits: int) -> pa.Array:
    row_indices, codes = morgan.circular_codes(molecules, radius)
    bit_matrix = np.zeros((molecules.n_rows, n_bits), bool)
    bit_matrix[row_indices, codes % n_bits] = True
    return bits.as_binary(bits.pack(bit_matrix))
