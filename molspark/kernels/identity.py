"""Keys for testing molecular graph isomorphism, independent of how the SMILES is written.

Weisfeiler-Leman colour refinement recolours atoms by their neighbourhoods until no colour class
splits further. This produces two keys:

* the *invariant*, the sum of the colours. Isomorphic graphs have equal invariants.
* the *form*, a digest of the graph with its atoms in colour order, after ties are broken by
  individualizing one atom at a time. Equal forms imply isomorphic graphs.

Tied atoms are nearly always symmetric, so isomorphic graphs usually have equal forms too. The rare
exceptions appear as one invariant with several forms, and ``exact_form`` resolves them.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from hashlib import blake2b

import numpy as np

from molspark.kernels.arrays import (
    expand_runs,
    splitmix64,
    counts_to_offsets,
    run_starts,
    sum_runs,
)
from molspark.kernels.molecules import AROMATIC, Molecules

_BOND_FACTOR = splitmix64(np.arange(5)) | np.uint64(1)
_ROW_BITS = np.uint64(24)


@dataclass(frozen=True)
class GraphEquivalence:
    """An equivalence relation on molecules, defined by the graph used to compare them."""

    graphs_of: Callable[[Molecules], Molecules]

    def quick_keys(self, graphs: Molecules) -> tuple[np.ndarray, list[bytes]]:
        """Return the invariant and the form of every row."""
        colours = _refine_colours(graphs, splitmix64(graphs.atom_label))
        invariants = sum_runs(colours, graphs.first_atom).view(np.int64)
        return invariants, compute_graph_digests(
            _sort_atoms_by_colour(graphs, _break_ties(graphs, colours))
        )

    def exact_form(self, graph: Molecules) -> bytes:
        """Return the canonical form of a single graph by searching all tie-breaking choices.

        Branches that lead to the same coloured graph are symmetric, so only one is explored.
        """
        frontier = [_refine_colours(graph, splitmix64(graph.atom_label))]
        forms = []
        while frontier:
            branches = {}
            for colours in frontier:
                tied_atoms = _first_tied_class(graph, colours)
                if len(tied_atoms) == 0:
                    forms += compute_graph_digests(
                        _sort_atoms_by_colour(graph, colours)
                    )
                for atom in tied_atoms:
                    refined = _refine_colours(
                        graph, _individualize_atoms(colours, [atom])
                    )
                    discrete = _break_ties(graph, refined)
                    branches[
                        refined.sum(),
                        discrete.sum(),
                        *compute_graph_digests(_sort_atoms_by_colour(graph, discrete)),
                    ] = refined
            min_invariant = min((key[0] for key in branches), default=None)
            frontier = [
                colours for key, colours in branches.items() if key[0] == min_invariant
            ]
        return min(forms)


def whole_graphs(molecules: Molecules) -> Molecules:
    """Return the molecules with all bond types made explicit."""
    return replace(molecules, written_type=molecules.bond_type)


def with_rings_alike(molecules: Molecules) -> Molecules:
    """Normalize all ring bonds to one type. Hydrogen counts still distinguish the molecules."""
    bond_type = np.where(molecules.bond_in_ring, AROMATIC, molecules.bond_type)
    return replace(molecules, written_type=bond_type)


def scaffold_graphs(molecules: Molecules) -> Molecules:
    """Return the scaffolds (rings and linkers), with atoms labelled by element only."""
    offsets, _, neighbour, _ = molecules.adjacency
    degree = np.diff(offsets)
    in_scaffold = np.ones(molecules.n_atoms, bool)
    leaves = np.flatnonzero(degree < 2)
    while len(leaves):
        in_scaffold[leaves] = False
        adjacent = neighbour[expand_runs(offsets, leaves)[1]]
        np.subtract.at(degree, adjacent, 1)
        leaves = np.unique(adjacent[in_scaffold[adjacent] & (degree[adjacent] < 2)])
    zeros = np.zeros(molecules.n_atoms, np.int32)
    return replace(
        whole_graphs(molecules), n_h=zeros, charge=zeros, isotope=zeros
    ).keep_atoms(in_scaffold)


def compute_graph_digests(graphs: Molecules) -> list[bytes]:
    """Return a digest of each row's atom labels and bonds, using the current atom order."""
    span = graphs.atom_b - graphs.atom_a
    bonds = np.sort(graphs.atom_a << 33 | span << 3 | graphs.written_type)
    bond_row = graphs.row[bonds >> 33]
    # Encode bonds as negative values so they cannot collide with atom labels.
    bonds, labels = ~(bonds - (graphs.first_atom[bond_row] << 33)), graphs.atom_label
    atom_offsets = graphs.first_atom.tolist()
    bond_offsets = counts_to_offsets(
        np.bincount(bond_row, minlength=graphs.n_rows)
    ).tolist()
    return [
        blake2b(
            labels[a0:a1].tobytes() + bonds[b0:b1].tobytes(), digest_size=20
        ).digest()
        for a0, a1, b0, b1 in zip(
            atom_offsets, atom_offsets[1:], bond_offsets, bond_offsets[1:]
        )
    ]


MOLECULE_EQUIVALENCE = GraphEquivalence(whole_graphs)
RING_BOND_AGNOSTIC_EQUIVALENCE = GraphEquivalence(with_rings_alike)
SCAFFOLD_EQUIVALENCE = GraphEquivalence(scaffold_graphs)


def _sort_atoms_by_colour(graphs: Molecules, colours: np.ndarray) -> Molecules:
    return graphs.take_atoms(np.argsort(_sort_key(graphs, colours)))


def _sort_key(graphs: Molecules, colours: np.ndarray) -> np.ndarray:
    return (
        graphs.row.astype(np.uint64) << (np.uint64(64) - _ROW_BITS)
        | colours >> _ROW_BITS
    )


def _count_classes(graphs: Molecules, colours: np.ndarray) -> np.ndarray:
    is_class_start = run_starts(np.sort(_sort_key(graphs, colours)))
    return np.bincount(graphs.row[is_class_start], minlength=graphs.n_rows)


def _refine_colours(graphs: Molecules, colours: np.ndarray) -> np.ndarray:
    """Refine colours until stable. Each row converges independently of the rest of the batch."""
    colours = colours.copy()
    atoms = np.arange(graphs.n_atoms)
    atom_counts = np.diff(graphs.first_atom)
    n_classes = _count_classes(graphs, colours)
    while len(atoms):
        prev_colours = colours[atoms]
        bond_factor = _BOND_FACTOR[graphs.written_type]
        total = prev_colours.copy()
        np.add.at(total, graphs.atom_a, prev_colours[graphs.atom_b] * bond_factor)
        np.add.at(total, graphs.atom_b, prev_colours[graphs.atom_a] * bond_factor)
        colours[atoms] = new_colours = splitmix64(total)
        prev_n_classes = n_classes
        n_classes = _count_classes(graphs, new_colours)
        is_active = ((n_classes > prev_n_classes) & (n_classes < atom_counts))[
            graphs.row
        ]
        if not is_active.all():
            graphs = graphs.keep_atoms(is_active)
            atoms = atoms[is_active]
    return colours


def _first_tied_class(graphs: Molecules, colours: np.ndarray) -> np.ndarray:
    """Return, for each row, the atoms with the lowest colour shared by more than one atom."""
    keys = _sort_key(graphs, colours)
    sorted_keys = np.sort(keys)
    duplicates = np.flatnonzero(~run_starts(sorted_keys))
    first_duplicates = duplicates[run_starts(graphs.row[duplicates])]
    tied_key = np.full(graphs.n_rows, np.iinfo(np.uint64).max, np.uint64)
    tied_key[graphs.row[first_duplicates]] = sorted_keys[first_duplicates]
    return np.flatnonzero(keys == tied_key[graphs.row])


def _individualize_atoms(
    colours: np.ndarray, atoms: np.ndarray | list[int]
) -> np.ndarray:
    colours = colours.copy()
    colours[atoms] = splitmix64(~colours[atoms])
    return colours


def _break_ties(graphs: Molecules, colours: np.ndarray) -> np.ndarray:
    colours = colours.copy()
    atoms = np.arange(graphs.n_atoms)
    while len(tied_atoms := _first_tied_class(graphs, colours[atoms])):
        individualized = _individualize_atoms(
            colours[atoms], tied_atoms[run_starts(graphs.row[tied_atoms])]
        )
        has_tie = (np.bincount(graphs.row[tied_atoms], minlength=graphs.n_rows) > 0)[
            graphs.row
        ]
        graphs = graphs.keep_atoms(has_tie)
        atoms = atoms[has_tie]
        colours[atoms] = _refine_colours(graphs, individualized[has_tie])
    return colours
