"""Columnar representation of the atoms and bonds in a batch of molecules."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

import numpy as np

from molspark.kernels.arrays import counts_to_offsets

# The chemical elements in order of atomic number.
ELEMENTS = """
    H He Li Be B C N O F Ne Na Mg Al Si P S Cl Ar K Ca Sc Ti V Cr Mn Fe Co Ni Cu Zn Ga Ge As Se
    Br Kr Rb Sr Y Zr Nb Mo Tc Ru Rh Pd Ag Cd In Sn Sb Te I Xe Cs Ba La Ce Pr Nd Pm Sm Eu Gd Tb
    Dy Ho Er Tm Yb Lu Hf Ta W Re Os Ir Pt Au Hg Tl Pb Bi Po At Rn Fr Ra Ac Th Pa U Np Pu Am Cm
    Bk Cf Es Fm Md No Lr Rf Db Sg Bh Hs Mt Ds Rg Cn Nh Fl Mc Lv Ts Og
""".split()
HYDROGEN = ELEMENTS.index("H")
CARBON = ELEMENTS.index("C")

STATUSES = ("ok", "empty", "syntax", "valence")
OK, EMPTY, SYNTAX, VALENCE = range(4)

SINGLE, DOUBLE, TRIPLE, AROMATIC = 1, 2, 3, 4
# Valence contribution of each bond type; type 0 is an implicit bond (no bond symbol).
BOND_ORDER = np.array([1, 1, 2, 3, 1])

ATOM_COLUMNS = ("row", "element", "aromatic", "n_h", "charge", "isotope")


class Adjacency(NamedTuple):
    """CSR adjacency list with each bond stored in both directions, grouped by source atom."""

    offsets: np.ndarray
    atom: np.ndarray
    neighbour: np.ndarray
    bond: np.ndarray


@dataclass(frozen=True)
class Molecules:
    """A batch of molecules stored as one graph, with atoms indexed across the whole batch.

    ``status`` has one entry per input row and the ``ATOM_COLUMNS`` have one per atom, in input
    order. The remaining fields have one entry per bond, with ``atom_a < atom_b``.
    """

    status: np.ndarray
    row: np.ndarray
    element: np.ndarray
    aromatic: np.ndarray
    n_h: np.ndarray
    charge: np.ndarray
    isotope: np.ndarray
    atom_a: np.ndarray
    atom_b: np.ndarray
    written_type: np.ndarray

    @property
    def n_rows(self) -> int:
        return len(self.status)

    @property
    def n_atoms(self) -> int:
        return len(self.row)

    @cached_property
    def first_atom(self) -> np.ndarray:
        """The offset of each row's first atom, followed by the total atom count."""
        return counts_to_offsets(np.bincount(self.row, minlength=self.n_rows))

    @cached_property
    def atom_label(self) -> np.ndarray:
        """Element, hydrogen count, charge and isotope packed into one integer per atom."""
        low_bits = (self.charge & 0xFF) << 16 | self.n_h << 8 | self.element
        return self.isotope.astype(np.int64) << 24 | low_bits

    @cached_property
    def adjacency(self) -> Adjacency:
        endpoints = np.stack([self.atom_a, self.atom_b], axis=1).ravel()
        order = np.sort(endpoints << 32 | np.arange(len(endpoints))) & 0xFFFFFFFF
        offsets = counts_to_offsets(np.bincount(endpoints, minlength=self.n_atoms))
        return Adjacency(offsets, endpoints[order], endpoints[order ^ 1], order >> 1)

    @cached_property
    def bond_in_ring(self) -> np.ndarray:
        in_ring, unresolved = _mark_cycles(self.n_atoms, self.atom_a, self.atom_b)
        if len(unresolved):
            bfs_index = self._numbered_outwards(np.unique(self.row[unresolved]))
            a = bfs_index[self.atom_a]
            b = bfs_index[self.atom_b]
            in_ring, _ = _mark_cycles(self.n_atoms, np.minimum(a, b), np.maximum(a, b))
        return in_ring

    @cached_property
    def bond_type(self) -> np.ndarray:
        """The explicit type of each bond, or the inferred type if it has no symbol.

        Implicit ring bonds between aromatic atoms are aromatic; other implicit bonds are single.
        """
        aromatic = (
            self.aromatic[self.atom_a] & self.aromatic[self.atom_b] & self.bond_in_ring
        )
        implicit_type = np.where(aromatic, AROMATIC, SINGLE)
        return np.where(self.written_type > 0, self.written_type, implicit_type)

    @cached_property
    def in_ring(self) -> np.ndarray:
        return self.sum_over_bonds(self.bond_in_ring) > 0

    @cached_property
    def heavy_degree(self) -> np.ndarray:
        is_heavy = self.element[self.adjacency.neighbour] != HYDROGEN
        return np.bincount(self.adjacency.atom[is_heavy], minlength=self.n_atoms)

    def sum_over_bonds(self, values: np.ndarray) -> np.ndarray:
        """Sum per-bond integer values over each atom's incident bonds."""
        sum_a = np.bincount(self.atom_a, values, self.n_atoms)
        return (sum_a + np.bincount(self.atom_b, values, self.n_atoms)).astype(np.int64)

    def keep_atoms(self, mask: np.ndarray) -> Molecules:
        """Return the subgraph induced by the atoms selected in ``mask``, preserving all rows."""
        return self.take_atoms(np.flatnonzero(mask))

    def take_atoms(self, atoms: np.ndarray) -> Molecules:
        """Select and reindex ``atoms`` in the given order, which must preserve row order."""
        new_index = np.full(self.n_atoms, -1)
        new_index[atoms] = np.arange(len(atoms))
        a = new_index[self.atom_a]
        b = new_index[self.atom_b]
        bonds = np.flatnonzero((a >= 0) & (b >= 0))
        return replace(
            self,
            **{name: getattr(self, name)[atoms] for name in ATOM_COLUMNS},
            atom_a=np.minimum(a, b)[bonds],
            atom_b=np.maximum(a, b)[bonds],
            written_type=self.written_type[bonds],
        )

    def _numbered_outwards(self, rows: np.ndarray) -> np.ndarray:
        """Return new atom indices that put the atoms of the given rows in breadth-first order."""
        offsets, _, neighbour, _ = self.adjacency
        new_index = np.arange(self.n_atoms)
        for row in rows:
            atoms = range(self.first_atom[row], self.first_atom[row + 1])
            visited: dict[int, None] = {}
            for root in atoms:
                queue = [root]
                for atom in queue:
                    if atom not in visited:
                        visited[atom] = None
                        queue.extend(
                            neighbour[offsets[atom] : offsets[atom + 1]].tolist()
                        )
            new_index[list(visited)] = atoms
        return new_index


def _mark_cycles(
    n_atoms: int, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the bonds that lie on a cycle, and the indices of unresolved atoms.

    Build a spanning forest by linking each atom to one lower-indexed neighbour as its parent.
    For each non-tree bond, trace the cycle by moving the higher endpoint to its parent until both
    reach their lowest common ancestor. Endpoints in different trees have no common ancestor, which
    happens only when a ring closure spans a dot; the roots reached are reported as unresolved.
    """
    parent_bond = np.full(n_atoms, -1)
    parent_bond[high] = np.arange(len(high))
    in_ring = parent_bond[high] != np.arange(len(high))
    lower, higher = low[in_ring], high[in_ring]
    unresolved = np.zeros(n_atoms, bool)
    while len(higher):
        bond = parent_bond[higher]
        has_parent = bond >= 0
        unresolved[higher[~has_parent]] = True
        in_ring[bond[has_parent]] = True
        active = has_parent & (low[bond] != lower)
        parent = low[bond[active]]
        other_end = lower[active]
        lower = np.minimum(parent, other_end)
        higher = np.maximum(parent, other_end)
    return in_ring, np.flatnonzero(unresolved)
