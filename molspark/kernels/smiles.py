"""Vectorized parser that converts a column of SMILES strings into atom and bond columns.

Supports the OpenSMILES grammar except for ``*`` and ``$``. Stereo descriptors and atom classes are
accepted and ignored, aromaticity is taken as written, and a mass number that does not fit in
32 bits is a syntax error.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from molspark.kernels.arrays import flatten_bytes, run_starts
from molspark.kernels.molecules import (
    BOND_ORDER,
    CARBON,
    ELEMENTS,
    EMPTY,
    OK,
    SYNTAX,
    VALENCE,
    Molecules,
)

# Standard valences of the organic subset (elements that may be written without brackets).
VALENCES = {
    "B": (3,),
    "C": (4,),
    "N": (3, 5),
    "O": (2,),
    "P": (3, 5),
    "S": (2, 4, 6),
    "F": (1,),
    "Cl": (1,),
    "Br": (1,),
    "I": (1,),
}
# Bond type for each bond symbol.
BOND_SYMBOLS = {"-": 1, "/": 1, "\\": 1, "=": 2, "#": 3, ":": 4}
# Characters per slice: bounds memory on very long structures and keeps the arrays in cache.
SLICE_CHARACTERS = 1 << 17

_BRACKET_ATOM = (
    rf"\[(\d*)({'|'.join(ELEMENTS)}|se|as|[bcnops])"
    r"(?:@(?:@|TH[12]|AL[12]|SP[1-3]|TB(?:20|1\d|[1-9])|OH(?:30|[12]\d|[1-9]))?)?"
    r"(H\d?)?(\+\+|--|[+-]\d{0,2})?(?::\d+)?\]"
)
_ATOM = rf"(?:Cl|Br|[BCNOPSFIbcnops]|{_BRACKET_ATOM})(?:[-=#:/\\]?(?:\d|%\d\d))*"
# The full grammar, except for parenthesis and ring-closure matching, which is checked separately.
_TOKEN_SEQUENCE = rf"^{_ATOM}(?:\)*\(?[-=#:/\\.]?{_ATOM})*\)*$"

_TYPE_OF_SYMBOL = np.array(
    [BOND_SYMBOLS.get(chr(code), 0) for code in range(256)], np.int8
)
_OVER_ANY_VALENCE = 7
# Implicit hydrogen count by element and bond-order sum; -1 if the sum exceeds the maximum valence.
_VALENCE_GAP = np.array(
    [
        [
            min(
                (v - order_sum for v in VALENCES.get(symbol, ()) if v >= order_sum),
                default=-1,
            )
            for order_sum in range(_OVER_ANY_VALENCE + 1)
        ]
        for symbol in ELEMENTS
    ]
)
_IMPLICIT = -1


def parse_smiles_in_slices(smiles: pa.Array) -> Iterator[tuple[int, Molecules]]:
    """Parse a column in slices of bounded text length, yielding (start row, molecules) pairs."""
    _, offsets = flatten_bytes(smiles)
    starts = np.flatnonzero(run_starts(offsets[:-1] // SLICE_CHARACTERS)).tolist() or [
        0
    ]
    for start, stop in zip(starts, [*starts[1:], len(smiles)]):
        yield start, parse_smiles(smiles[start:stop])


def parse_smiles(smiles: pa.Array) -> Molecules:
    """Parse each value up to its first whitespace. Only rows with status 'ok' have atoms."""
    text = pc.replace_substring_regex(smiles.fill_null(""), r"(?s)[ \t\r\n].*", "")
    well_formed = pc.match_substring_regex(text, _TOKEN_SEQUENCE).to_numpy(
        zero_copy_only=False
    )
    well_formed &= _has_balanced_parentheses(text)
    status = np.where(well_formed, OK, SYNTAX)
    status[pc.binary_length(text).to_numpy() == 0] = EMPTY
    molecules = _fill_hydrogens(_build_graph(pc.if_else(well_formed, text, ""), status))
    return molecules.keep_atoms(molecules.status[molecules.row] == OK)


def count_implicit_hydrogens(molecules: Molecules) -> np.ndarray:
    """Return each atom's hydrogen count as if unbracketed; negative if its valence is exceeded."""
    order_sum = molecules.sum_over_bonds(BOND_ORDER[molecules.written_type])
    free_valence = _VALENCE_GAP[
        molecules.element, np.minimum(order_sum, _OVER_ANY_VALENCE)
    ]
    degree = molecules.sum_over_bonds(np.ones(len(molecules.atom_a)))
    carbon_n_h = np.where(order_sum > 3, -1, 3 - degree)
    aromatic_n_h = np.where(
        molecules.element == CARBON, carbon_n_h, np.minimum(free_valence, 0)
    )
    return np.where(molecules.aromatic, aromatic_n_h, free_valence)


def _has_balanced_parentheses(text: pa.Array) -> np.ndarray:
    chars, offsets = flatten_bytes(text)
    paren_pos = np.flatnonzero((chars == ord("(")) | (chars == ord(")")))
    depth = np.concatenate(
        [[0], np.cumsum(np.where(chars[paren_pos] == ord("("), 1, -1))]
    )
    paren_offsets = np.searchsorted(paren_pos, offsets)
    row = np.repeat(np.arange(len(text)), np.diff(paren_offsets))
    balanced = np.diff(depth[paren_offsets]) == 0
    balanced[row[depth[1:] < depth[paren_offsets[row]]]] = False
    return balanced


def _build_graph(text: pa.Array, status: np.ndarray) -> Molecules:
    """Build the graph from well-formed SMILES, flagging invalid ring closures and isotopes."""
    chars, offsets = flatten_bytes(text)
    opening = chars == ord("[")
    closing = chars == ord("]")
    bracketed = np.logical_xor.accumulate(opening | closing) | closing
    # Outside brackets every letter starts an atom, except the second letter of Cl and Br.
    is_letter = (chars >= ord("A")) & (chars != ord("\\")) & ~bracketed
    starts_atom = opening | (is_letter & (chars != ord("l")) & (chars != ord("r")))
    atoms_before = np.concatenate([[0], np.cumsum(starts_atom)])
    row = np.repeat(np.arange(len(text)), np.diff(atoms_before[offsets]))

    chain = _chain_bonds(chars, np.flatnonzero(starts_atom), atoms_before, row)
    closures, invalid_atoms = _ring_bonds(chars, bracketed, atoms_before, row)
    atom_a, atom_b, written_type = map(np.concatenate, zip(closures, chain))
    bond_keys = np.sort(atom_a << 32 | atom_b)
    dup_bond_atoms = bond_keys[~run_starts(bond_keys)] >> 32

    status = status.copy()
    status[
        row[np.concatenate([invalid_atoms, dup_bond_atoms, atom_a[atom_a == atom_b]])]
    ] = SYNTAX
    in_atom = bracketed | is_letter
    element, aromatic, *properties = _atom_columns(chars[in_atom], starts_atom[in_atom])
    status[row[properties[-1] < 0]] = SYNTAX
    return Molecules(
        status, row, element, aromatic > 0, *properties, atom_a, atom_b, written_type
    )


def _chain_bonds(
    chars: np.ndarray, atom_pos: np.ndarray, atoms_before: np.ndarray, row: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Bond each atom to the previous atom or, after a closed branch, to the branch point."""
    n_atoms = len(atom_pos)
    n_opens, n_closes = (
        np.bincount(atoms_before[:-1][chars == ord(paren)], minlength=n_atoms + 1)[
            :n_atoms
        ]
        for paren in "()"
    )
    atom = np.arange(n_atoms)
    depth = np.cumsum(n_opens - n_closes)
    depth_keys = np.sort(depth << 32 | atom)
    after_branch = np.flatnonzero(n_closes)
    search_keys = (depth[after_branch] - n_opens[after_branch]) << 32 | after_branch
    parent = atom - 1
    parent[after_branch] = (
        depth_keys[np.searchsorted(depth_keys, search_keys) - 1] & 0xFFFFFFFF
    )
    symbol = chars[atom_pos - 1]
    bonded = ~run_starts(row) & (symbol != ord("."))
    return parent[bonded], atom[bonded], _TYPE_OF_SYMBOL[symbol[bonded]]


def _ring_bonds(
    chars: np.ndarray, bracketed: np.ndarray, atoms_before: np.ndarray, row: np.ndarray
) -> tuple[tuple[np.ndarray, ...], np.ndarray]:
    """Return ring-closure bonds, and the atoms with unclosed rings or conflicting bond types."""
    percent_pos = np.flatnonzero(chars == ord("%"))
    starts_number = (chars >= ord("0")) & (chars <= ord("9")) & ~bracketed
    starts_number[percent_pos] = True
    starts_number[percent_pos + 1] = starts_number[percent_pos + 2] = False
    digits = chars - np.uint8(ord("0"))
    digits[percent_pos] = digits[percent_pos + 1] * 10 + digits[percent_pos + 2]

    # After a stable sort by (row, ring number), occurrences alternately open and close a ring.
    pos = np.flatnonzero(starts_number)
    ring_keys = row[atoms_before[pos] - 1] * 100 + digits[pos]
    order = np.argsort(ring_keys, kind="stable")
    pos, ring_keys = pos[order], ring_keys[order]
    atom = atoms_before[pos] - 1
    types = _TYPE_OF_SYMBOL[chars[pos - 1]]
    group = np.cumsum(run_starts(ring_keys))
    closed = np.bincount(group)[group] % 2 == 0
    (a, b), (type_a, type_b) = (
        atom[closed].reshape(-1, 2).T,
        types[closed].reshape(-1, 2).T,
    )
    conflict = (type_a > 0) & (type_b > 0) & (type_a != type_b)
    return (a, b, np.maximum(type_a, type_b)), np.concatenate(
        [atom[~closed], a[conflict]]
    )


def _atom_columns(chars: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return element, aromatic, n_h, charge and isotope, parsing each distinct token once."""
    offsets = np.append(np.flatnonzero(starts), len(chars))
    tokens = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(chars)
    ).dictionary_encode()
    lookup = np.array(
        [_parse_atom(token) for token in tokens.dictionary.to_pylist()], np.int32
    )
    return lookup.reshape(-1, 5).T.take(tokens.indices.to_numpy(), axis=1)


def _parse_atom(token: str) -> tuple[int, bool, int, int, int]:
    if not token.startswith("["):
        return ELEMENTS.index(token.capitalize()), token.islower(), _IMPLICIT, 0, 0
    mass, symbol, hydrogens, signs = re.fullmatch(_BRACKET_ATOM, token).groups("")
    n_h = int(hydrogens[1:] or len(hydrogens))
    charge = int(signs) if signs[-1:].isdigit() else signs.count("+") - signs.count("-")
    isotope = int(float(mass or 0)) if float(mass or 0) < 2**31 else -1
    return ELEMENTS.index(symbol.capitalize()), symbol.islower(), n_h, charge, isotope


def _fill_hydrogens(molecules: Molecules) -> Molecules:
    """Assign implicit hydrogens to unbracketed atoms and flag rows with valence errors."""
    n_h = np.where(
        molecules.n_h == _IMPLICIT, count_implicit_hydrogens(molecules), molecules.n_h
    )
    exceeds_valence = (
        np.bincount(molecules.row[n_h < 0], minlength=molecules.n_rows) > 0
    )
    status = np.where(
        exceeds_valence & (molecules.status == OK), VALENCE, molecules.status
    )
    return replace(molecules, status=status, n_h=n_h)
