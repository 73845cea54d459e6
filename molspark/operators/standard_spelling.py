"""Standardize each molecule to one SMILES, whether its rings are aromatic or kekulized.

Both notations have the same atoms, hydrogens and connectivity, and differ only in ring bond types.
Records are therefore grouped with those types ignored, which works for rings of any size. One
SMILES per group is then rewritten atom by atom, preserving its branches and ring closure numbers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    every,
    inline,
    isnull,
    length,
    lit,
    lower,
    overlay,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    some,
    sort_array,
    struct,
    substring,
    when,
)

from molspark.functions.structures import extract_structure_text
from molspark.kernels.arrays import union_components
from molspark.kernels.identity import RING_BOND_AGNOSTIC_EQUIVALENCE
from molspark.kernels.molecules import AROMATIC, BOND_ORDER, DOUBLE, ELEMENTS, Molecules
from molspark.operators.joins import lookup_join, selective_join
from molspark.operators.structures import extract_table, with_identity
from molspark.runtime import materialize, ensure_parallelism, stage

# Valence electron counts of the elements that can be written as aromatic.
VALENCE_ELECTRONS = {"B": 3, "C": 4, "N": 5, "O": 6, "P": 5, "S": 6, "As": 5, "Se": 6}

_VALENCE_ELECTRON_LOOKUP = np.array(
    [VALENCE_ELECTRONS.get(symbol, -100) for symbol in ELEMENTS]
)
# An atom with its leading bond and branch symbols and its trailing ring closures and parentheses.
_ATOM_TOKEN = r"([(.=#:]*)(\[[^\]]*\]|Cl|Br|[A-Za-z])((?:[=#:]?[%\d])*+\)*)"
# Stereo markers and single bond symbols. A minus inside brackets is a charge and is preserved.
_IGNORED_MARKS_PATTERN = r"@+(?:(?:TH|AL|SP|TB|OH)\d+)?|[/\\]|-(?![-\d:]*\])"


def standardize(library: DataFrame) -> DataFrame:
    """Map each valid record to its group's ``first_line``, ``group_size`` and ``standard_smiles``.

    The standard SMILES is the group's shortest (ties broken by code point), without stereo markers
    and with aromatic rings in lower case. Its fingerprint is independent of vendor ring notation.
    """
    records = with_identity(
        library.select("line_no", "smiles"), RING_BOND_AGNOSTIC_EQUIVALENCE
    )
    cleaned_smiles = regexp_replace(
        extract_structure_text("smiles"), _IGNORED_MARKS_PATTERN, ""
    )
    molecules = materialize(
        records.groupBy("form").agg(
            F.min("line_no").alias("first_line"),
            count("*").alias("group_size"),
            F.min(struct(length(cleaned_smiles), cleaned_smiles.alias("text")))[
                "text"
            ].alias("smiles"),
        )
    )
    molecules = lookup_join(
        molecules, _aromatize_smiles(molecules), ["first_line"], "left"
    )
    standard_smiles = coalesce("respelled", "smiles").alias("standard_smiles")
    molecules = molecules.select("form", "first_line", "group_size", standard_smiles)
    return lookup_join(records.select("form", "line_no"), molecules, ["form"]).drop(
        "form"
    )


def find_aromatic_atoms(records: DataFrame, key: str) -> DataFrame:
    """Return the atoms of aromatic ring systems that are not yet in aromatic notation.

    A conjugated system is aromatic if it has 4n + 2 pi electrons (Hückel's rule), or if it
    consists of fused rings whose atoms contribute one electron each, as in pyrene.
    """
    columns = "system long, atom long, n_h long, n_links long, electrons long, double_bond long"
    ring_atoms = extract_table(records, key, _find_conjugated_atoms, columns)
    # An electron in a double bond to an atom outside the system does not count towards it.
    electrons = col("electrons") - (col("double_bond") < 0).cast("int")
    is_fused = (F.max("n_links") > 2) & every(electrons == 1)
    systems = ring_atoms.groupBy(key, "system").agg(
        (is_fused | (F.sum(electrons) % 4 == 2) & some(electrons == 1)).alias(
            "aromatic"
        ),
        collect_list(struct("atom", "n_h", "double_bond")).alias("atoms"),
    )
    atoms = systems.where("aromatic").select(key, inline("atoms"))
    return atoms.groupBy(key, "atom", "n_h").agg(
        F.max("double_bond").alias("double_bond")
    )


def _aromatize_smiles(molecules: DataFrame) -> DataFrame:
    """Return the rewritten SMILES of each molecule with atoms to convert to aromatic notation."""
    atoms = stage(find_aromatic_atoms(ensure_parallelism(molecules), "first_line"))
    tokens = posexplode(regexp_extract_all("smiles", lit(_ATOM_TOKEN), 0))
    rewritten = (
        selective_join(molecules, atoms, ["first_line"], "left_semi")
        .select("first_line", tokens.alias("atom", "token"))
        .join(atoms.frame, ["first_line", "atom"], "left")
        .withColumn(
            "token",
            when(isnull("n_h"), col("token")).otherwise(_lowercase_aromatic_atoms()),
        )
    )
    sorted_tokens = sort_array(collect_list(struct("atom", "token")))["token"]
    return rewritten.groupBy("first_line").agg(
        array_join(sorted_tokens, "").alias("respelled")
    )


def _lowercase_aromatic_atoms() -> Column:
    """Lowercase an atom, adding brackets if the bare symbol implies wrong hydrogens or valence."""
    is_endocyclic = col("double_bond") > 0
    is_exocyclic = col("double_bond") < 0
    token = when(is_endocyclic, replace("token", lit("="))).otherwise(col("token"))
    prefix, atom, suffix = (
        regexp_extract(token, _ATOM_TOKEN, group) for group in (1, 2, 3)
    )
    symbol_pos = regexp_instr(atom, lit("[A-Za-z]"))
    lowercased = overlay(atom, lower(substring(atom, symbol_pos, lit(1))), symbol_pos)
    aromatic_atom = (
        when(atom.startswith("["), lowercased)
        .when((lowercased == "c") & is_exocyclic, "[c]")
        .when(
            (lowercased != "c") & (col("n_h") > 0),
            concat(lit("["), lowercased, lit("H]")),
        )
        .otherwise(lowercased)
    )
    return concat(prefix, aromatic_atom, suffix)


def _find_conjugated_atoms(batch: Molecules) -> tuple[np.ndarray, list]:
    """Return the atoms of fully conjugated ring systems whose bonds are not already all aromatic.

    Systems are built in three passes: from atoms that contribute one electron, then adding lone
    pairs and ions, and finally adding exocyclic groups like C=O. ``double_bond`` is 1 for a double
    bond within the system and -1 for one to an atom outside it.
    """
    degree = np.diff(batch.adjacency.offsets) + batch.n_h
    # A two-coordinate atom keeps a lone pair in the plane of the ring.
    electrons = (
        _VALENCE_ELECTRON_LOOKUP[batch.element]
        - batch.charge
        - degree
        - 2 * (degree == 2)
    )
    n_double = batch.sum_over_bonds(BOND_ORDER[batch.bond_type] - 1)
    is_planar = (
        batch.in_ring
        & (degree <= 3)
        & (n_double <= np.minimum(electrons, 1))
        & (electrons < 3)
    )
    has_exocyclic_double = (
        batch.sum_over_bonds(~batch.bond_in_ring & (batch.bond_type == DOUBLE)) > 0
    )

    tier_results = []
    for tier, is_eligible in enumerate(
        (~has_exocyclic_double & (electrons == 1), ~has_exocyclic_double, True)
    ):
        atoms = np.flatnonzero(is_planar & is_eligible)
        subgraph = batch.take_atoms(atoms)
        in_ring = subgraph.bond_in_ring
        system = union_components(
            np.arange(len(atoms)), subgraph.atom_a[in_ring], subgraph.atom_b[in_ring]
        )
        is_candidate = np.isin(
            system, system[subgraph.atom_a[in_ring & (subgraph.bond_type != AROMATIC)]]
        )
        n_endocyclic = subgraph.sum_over_bonds(in_ring & (subgraph.bond_type == DOUBLE))
        offset = batch.first_atom[subgraph.row]
        columns = [
            subgraph.row,
            3 * (atoms[system] - offset) + tier,
            atoms - offset,
            subgraph.n_h,
        ]
        columns += [
            subgraph.sum_over_bonds(in_ring),
            electrons[atoms],
            2 * n_endocyclic - n_double[atoms],
        ]
        tier_results.append(np.stack(columns)[:, is_candidate])
    row, *values = np.hstack(tier_results)
    return row, values
