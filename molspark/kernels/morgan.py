"""Circular atom environments (Rogers and Hahn, "Extended-Connectivity Fingerprints", 2010).

An environment's code is the first 32 bits of the MD5 digest of its serialized form. The same
environments recur throughout a compound library, so they are serialized only on a cache miss.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from hashlib import md5
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from molspark.kernels.arrays import (
    to_list_array,
    factorize_hashes,
    unique_pairs,
    expand_runs,
    splitmix64,
    counts_to_offsets,
    sum_runs,
)
from molspark.kernels.molecules import ELEMENTS, Molecules


class _CodeCache(threading.local):
    """A fixed-size, thread-local code cache, keyed by a cheap 64-bit hash of the environment."""

    def __init__(self, n_slots: int = 1 << 19):
        self._hash_and_code = np.zeros((n_slots, 2), np.int64)

    def look_up(
        self, hashes: np.ndarray, serialize: Callable[[np.ndarray], pa.Array]
    ) -> np.ndarray:
        """Return the code for each hash. ``serialize`` maps cache-miss indices to strings."""
        keys = hashes.view(np.int64)
        slots = keys & len(self._hash_and_code) - 1
        cached_keys, codes = self._hash_and_code.take(slots, axis=0).T.copy()
        misses = np.flatnonzero(cached_keys != keys)
        inverse, unique_idx = factorize_hashes(hashes[misses])
        new_idx = misses[unique_idx]
        codes[misses] = _hash_texts(serialize(new_idx))[inverse]
        self._hash_and_code[slots[new_idx]] = np.stack(
            [keys[new_idx], codes[new_idx]], axis=1
        )
        return codes


_code_cache = _CodeCache()


def circular_codes(molecules: Molecules, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the (row, code) pairs of each row's fingerprint, including duplicates.

    All radius-0 codes are kept. Larger environments are deduplicated by bond set, keeping the one
    with the lowest (radius, code).
    """
    codes = atom_codes(molecules)
    if radius == 0:
        return molecules.row, codes
    bonded = np.flatnonzero(np.diff(molecules.adjacency.offsets))
    expanded_codes, sort_keys = codes, []
    for step in range(1, radius + 1):
        expanded_codes = expand_atom_codes(molecules, expanded_codes, step)
        sort_keys.append(step << 32 | expanded_codes[bonded])

    bond_set, unique_idx = factorize_hashes(
        _bond_set_hashes(molecules, radius).take(bonded, axis=1).ravel()
    )
    min_keys = np.full(len(unique_idx), np.iinfo(np.int64).max)
    np.minimum.at(min_keys, bond_set, np.concatenate(sort_keys))
    row = np.tile(molecules.row[bonded], radius)[unique_idx]
    return np.concatenate([molecules.row, row]), np.concatenate(
        [codes, min_keys & 0xFFFFFFFF]
    )


def atom_codes(molecules: Molecules) -> np.ndarray:
    """Hash '0,element,heavy_degree,n_h,charge,isotope,in_ring' for every atom."""
    in_ring = molecules.in_ring.astype(np.int64)
    invariants = [
        molecules.heavy_degree,
        molecules.n_h,
        molecules.charge,
        molecules.isotope,
        in_ring,
    ]

    def serialize(atoms: np.ndarray) -> pa.Array:
        symbols = pa.array(ELEMENTS).take(molecules.element[atoms])
        fields = [_to_decimal_strings(column[atoms]) for column in invariants]
        return pc.binary_join_element_wise("0", symbols, *fields, ",")

    topology = (molecules.heavy_degree << 1 | in_ring).astype(np.uint64)
    return _code_cache.look_up(
        splitmix64(splitmix64(molecules.atom_label) + topology), serialize
    )


def expand_atom_codes(molecules: Molecules, codes: np.ndarray, step: int) -> np.ndarray:
    """Hash 'step,atom_code,type:code,...' for every atom, with neighbours sorted numerically."""
    offsets, _, neighbour, bond = molecules.adjacency
    edge_keys = molecules.bond_type[bond].astype(np.int64) << 32 | codes[neighbour]

    def serialize(atoms: np.ndarray) -> pa.Array:
        group, position = expand_runs(offsets, atoms)
        sorted_keys = np.sort(group << 35 | edge_keys[position])
        types = _to_decimal_strings(sorted_keys >> 32 & 7)
        neighbour_codes = _to_decimal_strings(sorted_keys & 0xFFFFFFFF)
        pairs = to_list_array(
            group, pc.binary_join_element_wise(types, neighbour_codes, ":"), len(atoms)
        )
        atom_text = _to_decimal_strings(codes[atoms])
        neighbour_text = pc.binary_join(pairs, ",")
        return pc.binary_join_element_wise(str(step), atom_text, neighbour_text, ",")

    return _code_cache.look_up(
        splitmix64(step << 35 | codes) + sum_runs(splitmix64(edge_keys), offsets),
        serialize,
    )


def _bond_set_hashes(molecules: Molecules, radius: int) -> np.ndarray:
    """Hash the set of bonds in each atom's environment at each step.

    A set starts as the atom's incident bonds; each later step takes the union of its neighbours'
    sets. Molecules with up to 64 bonds store each set as a 64-bit bitset.
    """
    offsets, atom, neighbour, bond = molecules.adjacency
    bond_bits = np.empty(len(molecules.atom_a), np.uint64)
    bond_bits[bond[atom < neighbour]] = 1 << (
        np.arange(len(bond_bits), dtype=np.uint64) & 63
    )
    bitsets = np.zeros((radius, molecules.n_atoms), np.uint64)
    bitsets[0] = sum_runs(bond_bits[bond], offsets)
    bonded = np.flatnonzero(np.diff(offsets))
    for previous, current in pairwise(bitsets):
        current[bonded] = np.bitwise_or.reduceat(previous[neighbour], offsets[bonded])
    hashes = (
        splitmix64(bitsets)
        + splitmix64(splitmix64(np.arange(molecules.n_rows)))[molecules.row]
    )

    is_large = (np.diff(offsets[molecules.first_atom]) > 2 * 64)[molecules.row]
    if is_large.any():
        hashes[:, is_large] = list(
            _sparse_bond_set_hashes(molecules.keep_atoms(is_large), radius)
        )
    return hashes


def _sparse_bond_set_hashes(molecules: Molecules, radius: int) -> Iterator[np.ndarray]:
    """Yield bond-set hashes per step for molecules of any size, using sorted bond indices."""
    offsets, atom, neighbour, bonds = molecules.adjacency
    for step in range(radius):
        if step:
            edge, position = expand_runs(offsets, neighbour)
            central_atom, bonds = unique_pairs(atom[edge], bonds[position])
            offsets = counts_to_offsets(
                np.bincount(central_atom, minlength=molecules.n_atoms)
            )
        yield sum_runs(splitmix64(bonds), offsets)


def _to_decimal_strings(numbers: np.ndarray) -> pa.Array:
    return pa.array(numbers).cast(pa.string())


def _hash_texts(texts: pa.Array) -> np.ndarray:
    encoded = texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    digests = b"".join([md5(text, usedforsecurity=False).digest() for text in encoded])
    return np.frombuffer(digests, ">u4")[::4].astype(np.int64)
