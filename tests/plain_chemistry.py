"""Unoptimized, per-molecule reference implementations of the chemical structure rules."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import cache
from hashlib import md5

from molspark.kernels.molecules import ELEMENTS

TOKEN_PATTERN = re.compile(r"\[[^\[\]]*\]|Cl|Br|%[0-9][0-9]|.", re.DOTALL)
BRACKET_ATOM_PATTERN = re.compile(
    r"\[([0-9]+)?([A-Z][a-z]?|se|as|[bcnops])(@[A-Z][A-Z][0-9]+|@@|@)?"
    r"(H[0-9]?)?(\+\+|--|[+-][0-9]?[0-9]?)?(:[0-9]+)?\]"
)
CHIRAL_CLASSES = {"TH": 2, "AL": 2, "SP": 3, "TB": 20, "OH": 30}
CHIRAL_TAGS = {None, "@", "@@"} | {
    f"@{name}{number}"
    for name, max_number in CHIRAL_CLASSES.items()
    for number in range(1, max_number + 1)
}
BOND_TYPES = {"-": 1, "/": 1, "\\": 1, "=": 2, "#": 3, ":": 4}
VALENCES = {"B": [3], "C": [4], "N": [3, 5], "O": [2], "P": [3, 5], "S": [2, 4, 6]}
VALENCES.update({halogen: [1] for halogen in ("F", "Cl", "Br", "I")})


class SmilesSyntaxError(Exception):
    pass


@dataclass
class Atom:
    element: str
    aromatic: bool
    n_h: int | None = None
    charge: int = 0
    isotope: int = 0
    bonds: dict[int, int] = field(default_factory=dict)
    ring_neighbours: set[int] = field(default_factory=set)


def require(condition) -> None:
    if not condition:
        raise SmilesSyntaxError


def parse_atom(token: str) -> Atom:
    if token in VALENCES or token in list("bcnops"):
        return Atom(token.capitalize(), token.islower())
    match = BRACKET_ATOM_PATTERN.fullmatch(token)
    require(match)
    isotope, symbol, chiral_tag, hydrogens, charge, _ = match.groups()
    require(symbol.capitalize() in ELEMENTS and chiral_tag in CHIRAL_TAGS)
    shorthand_charges = {None: 0, "+": 1, "++": 2, "-": -1, "--": -2}
    return Atom(
        symbol.capitalize(),
        symbol.islower(),
        0 if hydrogens is None else int(hydrogens[1:] or 1),
        shorthand_charges[charge] if charge in shorthand_charges else int(charge),
        int(isotope or 0),
    )


def parse_graph(text: str) -> list[Atom]:
    atoms: list[Atom] = []
    branch_stack, open_rings = [], {}
    current_atom = None
    pending_bond = 0
    state = "start"
    state_before_bond = None

    def add_bond(a, b, bond_type):
        require(a != b and b not in atoms[a].bonds)
        atoms[a].bonds[b] = atoms[b].bonds[a] = bond_type

    for token in TOKEN_PATTERN.findall(text):
        if token in BOND_TYPES:
            require(state in ("atom", "(", ")"))
            pending_bond = BOND_TYPES[token]
            state_before_bond = state
            state = "bond"
        elif token == ".":
            require(state in ("atom", "(", ")"))
            current_atom, state = None, "."
        elif token == "(":
            require(state in ("atom", ")"))
            branch_stack.append(current_atom)
            state = "("
        elif token == ")":
            require(state in ("atom", ")") and branch_stack)
            current_atom, state = branch_stack.pop(), ")"
        elif re.fullmatch("[0-9]|%[0-9][0-9]", token):
            require(
                state == "atom" or (state == "bond" and state_before_bond == "atom")
            )
            ring_number = int(token.lstrip("%"))
            if ring_number in open_rings:
                opening_atom, opening_bond = open_rings.pop(ring_number)
                require(
                    not pending_bond or not opening_bond or pending_bond == opening_bond
                )
                add_bond(opening_atom, current_atom, pending_bond or opening_bond)
            else:
                open_rings[ring_number] = (current_atom, pending_bond)
            pending_bond, state = 0, "atom"
        else:
            atoms.append(parse_atom(token))
            if current_atom is not None:
                add_bond(current_atom, len(atoms) - 1, pending_bond)
            current_atom = len(atoms) - 1
            pending_bond = 0
            state = "atom"
    require(state in ("atom", ")") and not branch_stack and not open_rings)
    return atoms


def is_ring_bond(atoms: list[Atom], a: int, b: int) -> bool:
    """Return whether atom b is reachable from atom a without using the bond between them."""
    queue = [neighbour for neighbour in atoms[a].bonds if neighbour != b]
    visited = {a, *queue}
    for atom in queue:
        if atom == b:
            return True
        unvisited = atoms[atom].bonds.keys() - visited
        visited |= unvisited
        queue.extend(unvisited)
    return False


@cache
def read(smiles: str | None) -> tuple[str, list[Atom]]:
    text = re.split(r"[ \t\r\n]", smiles or "")[0]
    if not text:
        return "empty", []
    try:
        atoms = parse_graph(text)
    except SmilesSyntaxError:
        return "syntax", []
    for atom in atoms:
        if atom.n_h is None:
            explicit_valence = sum(
                {2: 2, 3: 3}.get(bond_type, 1) for bond_type in atom.bonds.values()
            )
            is_aromatic_carbon = atom.aromatic and atom.element == "C"
            if explicit_valence > (
                3 if is_aromatic_carbon else VALENCES[atom.element][-1]
            ):
                return "valence", []
            if atom.aromatic:
                atom.n_h = 3 - len(atom.bonds) if is_aromatic_carbon else 0
            else:
                atom.n_h = (
                    min(v for v in VALENCES[atom.element] if v >= explicit_valence)
                    - explicit_valence
                )
    for a, b in list_bonds(atoms):
        in_ring = is_ring_bond(atoms, b, a)
        if in_ring:
            atoms[a].ring_neighbours.add(b)
            atoms[b].ring_neighbours.add(a)
        if not atoms[a].bonds[b]:
            is_aromatic = in_ring and atoms[a].aromatic and atoms[b].aromatic
            atoms[a].bonds[b] = atoms[b].bonds[a] = 4 if is_aromatic else 1
    return "ok", atoms


def status(smiles: str | None) -> str:
    return read(smiles)[0]


def list_bonds(atoms: list[Atom]) -> list[tuple[int, int]]:
    return [(a, b) for a, atom in enumerate(atoms) for b in sorted(atom.bonds) if a < b]


def atom_rows(smiles: str | None) -> list[tuple]:
    atoms = read(smiles)[1]
    return [
        (
            index,
            atom.element,
            sum(atoms[neighbour].element != "H" for neighbour in atom.bonds),
            atom.n_h,
            atom.charge,
            atom.isotope,
            bool(atom.ring_neighbours),
        )
        for index, atom in enumerate(atoms)
    ]


def bond_rows(smiles: str | None) -> list[tuple]:
    atoms = read(smiles)[1]
    return [
        (a, b, atoms[a].bonds[b], b in atoms[a].ring_neighbours)
        for a, b in list_bonds(atoms)
    ]


def heavy_atoms(smiles: str) -> int:
    def count_heavy_atoms(fragment: str) -> int:
        tokens = [
            token
            for token in TOKEN_PATTERN.findall(fragment)
            if token.isalpha() or token[0] == "["
        ]
        return sum(parse_atom(token).element != "H" for token in tokens)

    return max(map(count_heavy_atoms, smiles.split()[0].split(".")))


def hash_fields(*fields) -> int:
    return int(md5(",".join(map(str, fields)).encode()).hexdigest()[:8], 16)


@cache
def morgan_codes(smiles: str | None, radius: int = 2) -> frozenset[int] | None:
    parse_status, atoms = read(smiles)
    if parse_status != "ok":
        return None
    codes = {
        row[0]: hash_fields(0, *row[1:-1], int(row[-1])) for row in atom_rows(smiles)
    }
    initial_codes = set(codes.values())
    min_by_environment = {}
    environments = {index: frozenset() for index in codes}
    bonds_by_atom = {
        index: atom.bonds for index, atom in enumerate(atoms) if atom.bonds
    }
    for step in range(1, radius + 1):
        prev_codes, prev_environments = dict(codes), dict(environments)
        for index, bonds in bonds_by_atom.items():
            pairs = sorted(
                (bond_type, prev_codes[neighbour])
                for neighbour, bond_type in bonds.items()
            )
            codes[index] = hash_fields(
                step, prev_codes[index], *(f"{t}:{c}" for t, c in pairs)
            )
            incident_bonds = frozenset(
                frozenset((index, neighbour)) for neighbour in bonds
            )
            environments[index] = incident_bonds.union(
                *(prev_environments[neighbour] for neighbour in bonds)
            )
            current_min = min_by_environment.get(
                environments[index], (step, codes[index])
            )
            min_by_environment[environments[index]] = min(
                current_min, (step, codes[index])
            )
    return frozenset(initial_codes | {code for _, code in min_by_environment.values()})


def morgan_bits(
    smiles: str | None, radius: int = 2, n_bits: int = 1024
) -> list[int] | None:
    codes = morgan_codes(smiles, radius)
    return None if codes is None else sorted({code % n_bits for code in codes})


def bits_text(smiles: str | None) -> str | None:
    bits = morgan_bits(smiles)
    return None if bits is None else ",".join(map(str, bits))


@cache
def fingerprint(smiles: str | None) -> bytes | None:
    bits = morgan_bits(smiles)
    return (
        None if bits is None else sum(1 << bit for bit in bits).to_bytes(128, "little")
    )


Graph = dict[int, tuple[object, dict[int, int]]]


def molecule_graph(smiles: str | None) -> Graph:
    return {
        index: ((atom.element, atom.n_h, atom.charge, atom.isotope), atom.bonds)
        for index, atom in enumerate(read(smiles)[1])
    }


def element_graph(smiles: str | None) -> Graph:
    return {
        index: (atom.element, atom.bonds) for index, atom in enumerate(read(smiles)[1])
    }


def scaffold_graph(smiles: str | None) -> Graph:
    graph = {
        atom: (label, dict(bonds))
        for atom, (label, bonds) in element_graph(smiles).items()
    }
    while terminal_atoms := [
        atom for atom, (_, bonds) in graph.items() if len(bonds) < 2
    ]:
        for atom in terminal_atoms:
            for neighbour in graph.pop(atom)[1]:
                del graph[neighbour][1][atom]
    return graph


def has_substructure_match(pattern: Graph, graph: Graph) -> bool:
    """Return whether the pattern maps onto distinct atoms with matching labels and bond types."""
    pattern_atoms = list(pattern)
    stack: list[dict[int, int]] = [{}]
    while stack:
        mapping = stack.pop()
        if len(mapping) == len(pattern_atoms):
            return True
        atom = pattern_atoms[len(mapping)]
        label, bonds = pattern[atom]
        required_bonds = {
            mapping[other]: bond_type
            for other, bond_type in bonds.items()
            if other in mapping
        }
        candidates = graph[next(iter(required_bonds))][1] if required_bonds else graph
        for candidate in sorted(candidates.keys() - mapping.values(), reverse=True):
            if (
                graph[candidate][0] == label
                and required_bonds.items() <= graph[candidate][1].items()
            ):
                stack.append({**mapping, atom: candidate})
    return False


def group_by_isomorphism(graphs: dict[int, Graph]) -> list[list[int]]:
    """Group the keys of non-empty graphs by isomorphism, with keys sorted within each group."""
    buckets: dict[tuple, list[tuple[Graph, list[int]]]] = {}
    for key, graph in sorted(graphs.items()):
        if not graph:
            continue
        for _ in range(3):
            graph = {
                atom: (
                    hash((label, *sorted((t, graph[o][0]) for o, t in bonds.items()))),
                    bonds,
                )
                for atom, (label, bonds) in graph.items()
            }
        classes = buckets.setdefault(
            tuple(sorted(label for label, _ in graph.values())), []
        )
        members = next(
            (
                keys
                for exemplar, keys in classes
                if has_substructure_match(exemplar, graph)
            ),
            None,
        )
        if members is None:
            classes.append((graph, [key]))
        else:
            members.append(key)
    return [keys for classes in buckets.values() for _, keys in classes]
