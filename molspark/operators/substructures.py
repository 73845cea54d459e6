"""Substructure search as a chain of joins between partial matches and the bonds of their record.

Each join extends a match by one pattern bond. Records hold their own atom and bond tables, so these
are lateral joins: they run in a single code-generated pipeline without shuffling any bonds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_union,
    col,
    concat,
    explode,
    lit,
    octet_length,
    posexplode_outer,
    replace,
    sequence,
    size,
    when,
)

from molspark.functions.batches import prevent_filter_pushdown
from molspark.functions.structures import bonded_atoms, read_valid
from molspark.kernels.molecules import CARBON, DOUBLE, ELEMENTS, TRIPLE, Molecules

# A step traverses a bond from a source atom to a target atom, both indexed in match order.
# A source of -1 means there is no source, so any atom is a candidate.
_STEP_FIELDS = ("source", "target", "element", "bond_type")


def find_substructures(records: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return one row per record and matching ``pattern`` name, with all columns except ``smiles``.

    Patterns are SMILES. Elements and bond types must match; hydrogens, charges, isotopes and stereo
    markers are ignored. Input records must be distinct, which a unique key guarantees.
    """
    if not patterns:
        raise ValueError("there must be at least one pattern")
    fragments = list(map(read_valid, patterns.values()))
    plans = list(map(_plan_match_steps, fragments))
    passthrough_columns = records.drop("smiles").columns

    candidate_patterns = (
        when(_may_contain(fragment), i) for i, fragment in enumerate(fragments)
    )
    screened = records.withColumn(
        "_possible", prevent_filter_pushdown(array(*candidate_patterns))
    )
    matches = (
        screened.where(array_max("_possible").isNotNull())
        .withColumn("_atoms", prevent_filter_pushdown(bonded_atoms("smiles")))
        .select(*passthrough_columns, "_atoms", explode("_possible").alias("_pattern"))
        .where(col("_pattern").isNotNull() & col("_atoms").isNotNull())
        .withColumn("_matched", array().cast("array<int>"))
    )
    for step_index in range(max(map(len, plans))):
        steps = (
            plan[step_index] if step_index < len(plan) else [None] * len(_STEP_FIELDS)
            for plan in plans
        )
        fields = (
            lit(list(values)).cast("array<int>")[col("_pattern")]
            for values in zip(*steps)
        )
        matches = _extend_matches(matches, *fields)
    pattern_name = lit(list(patterns))[col("_pattern")].alias("pattern")
    return matches.select(*passthrough_columns, pattern_name).distinct()


def _extend_matches(
    matches: DataFrame,
    source: Column,
    target: Column,
    element: Column,
    bond_type: Column,
) -> DataFrame:
    """Return all one-step extensions of each partial match. Complete matches pass through."""
    atoms = col("_atoms")
    matched = col("_matched")
    candidate = col("_reached")
    source_atom = atoms[matched[source]]
    all_indices = sequence(lit(0), size(atoms) - 1)
    candidates = when(source >= 0, source_atom["neighbours"]).when(
        source < 0, all_indices
    )
    is_match = (
        (atoms[candidate]["element"] == element)
        & ((source < 0) | (source_atom["bond_types"][col("_nth")] == bond_type))
        & (array_position(concat(matched, array(candidate)), candidate) == target + 1)
    )
    return (
        matches.select("*", posexplode_outer(candidates).alias("_nth", "_reached"))
        .where(source.isNull() | is_match)
        .withColumn("_matched", array_union(matched, array(candidate)))
        .drop("_nth", "_reached")
    )


def _may_contain(fragment: Molecules) -> Column:
    """Prefilter on the SMILES string: require enough of each element letter and multiple bond."""
    symbols = [ELEMENTS[element][0] for element in fragment.element]
    symbols += [
        {DOUBLE: "=", TRIPLE: "#"}.get(bond_type) for bond_type in fragment.bond_type
    ]

    def count_symbol(symbol: str) -> Column:
        stripped = replace(replace("smiles", lit(symbol)), lit(symbol.lower()))
        return octet_length("smiles") - octet_length(stripped)

    return reduce(
        and_,
        (
            count_symbol(symbol) >= n
            for symbol, n in Counter(filter(None, symbols)).items()
        ),
    )


def _plan_match_steps(fragment: Molecules) -> list[tuple[int, int, int, int]]:
    """Order the match steps by selectivity: ring closures first, then heteroatoms."""
    elements, (_, atom, neighbour, bond) = fragment.element.tolist(), fragment.adjacency
    bonds = dict(
        zip(zip(atom.tolist(), neighbour.tolist()), fragment.bond_type[bond].tolist())
    )
    match_order, steps = {}, []

    def cost(edge: tuple[int | None, int]) -> tuple:
        return (
            edge[1] not in match_order,
            elements[edge[1]] == CARBON,
            -elements[edge[1]],
        )

    while bonds or len(match_order) < len(elements):
        start_edges = ((None, i) for i in range(len(elements)) if i not in match_order)
        a, b = min(
            [edge for edge in bonds if edge[0] in match_order] or start_edges, key=cost
        )
        bonds.pop((b, a), None)
        target = match_order.setdefault(b, len(match_order))
        steps.append(
            (match_order.get(a, -1), target, elements[b], bonds.pop((a, b), 0))
        )
    return steps
