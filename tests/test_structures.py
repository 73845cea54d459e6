"""Tests for SMILES parsing, fingerprinting, structure matching and standardization."""

from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import split

from molspark.functions.fingerprints import positions_text
from molspark.functions.structures import (
    compute_query_fingerprint,
    morgan_fingerprint,
    register_sql_functions,
)
from molspark.kernels import morgan
from molspark.kernels.identity import MOLECULE_EQUIVALENCE
from molspark.kernels.molecules import STATUSES
from molspark.kernels.smiles import parse_smiles_in_slices, parse_smiles
from molspark.operators.standard_spelling import standardize
from molspark.operators.structures import group_same_molecules
from molspark.operators.substructures import find_substructures
from molspark.plans.structures import standardize_structures
from tests import plain_chemistry as plain
from tests.awkward_tables import ANALOGS, UNUSUAL_STRUCTURES
from tests.support import assert_same_rows, frame, to_tuples, vector_of

TOKENS = [
    *"CCCCccNnOSF()()11223=#-:/.",
    "Cl",
    "%01",
    "%12",
    "[nH]",
    "[2H]",
    "[O-]",
    "[Fe]",
    "l",
    "]",
]
TEXTS = st.lists(st.sampled_from(TOKENS), max_size=12).map("".join)
# Graphs for testing atoms that color refinement cannot distinguish, even when they are not
# symmetry-equivalent: cuneane, cubane and disjoint unions of rings.
CAGES = [
    *("C12C3C1C4C5C2C3C45", "C12C3C4C1C5C2C3C45", "C12C3C4C5C1C2C5C34"),
    *("C1CC1.C1CCCCC1", "C1CCC1.C1CCCC1", "C1CC1.C1CC1.C1CC1", "C1CCCCCCCC1"),
]


def read(*smiles_list):
    return parse_smiles(pa.array(smiles_list, pa.string()))


def codes(smiles_list, radius=2):
    molecules = read(*smiles_list)
    row_indices, morgan_codes = morgan.circular_codes(molecules, radius)
    return [
        set(morgan_codes[row_indices == i].tolist()) or None
        for i in range(len(smiles_list))
    ]


def standardize_texts(spark, smiles_list):
    rows = to_tuples(
        standardize(
            frame(spark, enumerate(smiles_list), "line_no bigint, smiles string")
        )
    )
    return [row[-1] for row in sorted(rows)]


def randomize_smiles(smiles: str, rng: Random) -> str:
    """Return an equivalent SMILES with shuffled atoms and every bond written as a ring closure."""
    atoms = plain.read(smiles)[1]
    closures = [""] * len(atoms)
    for bond_index, (a, b) in enumerate(plain.list_bonds(atoms)):
        for atom_index in (a, b):
            closures[atom_index] += f"{' -=#:'[atoms[a].bonds[b]]}%{bond_index:02d}"
    fragments = [
        f"[{a.isotope}{a.element.lower() if a.aromatic else a.element}H{a.n_h}{a.charge:+d}]{suffix}"
        for a, suffix in zip(atoms, closures)
    ]
    return ".".join(rng.sample(fragments, len(fragments)))


@pytest.mark.parametrize(
    ("status", "texts"),
    [
        ("empty", [None, "", " C", "\tC"]),
        (
            "ok",
            [
                "C x",
                "[CH5+3:12]",
                "[C@TB20]",
                "[Fe++]",
                "C-1CC/1",
                "C0CC%00",
                "C(.C)",
                "[as]",
            ],
        ),
        (
            "syntax",
            [
                "C1CC",
                "C11",
                "C1C1",
                "C12CC12",
                "C=1CC#1",
                "C()",
                "(C)",
                "C)(C",
                "C((C))",
            ],
        ),
        ("syntax", ["C(C)1CC1", "C.", "C..C", "C=", "C%1"]),
        ("syntax", ["*", "C$C", "[Xq]", "[C", "[]", "CL", "Ν", "C[2147483648C]"]),
        (
            "valence",
            [
                "C(C)(C)(C)(C)C",
                "O=O=O",
                "FF(F)",
                "O=c1cccc1",
                "B(C)(C)(C)C",
                "o(C)(C)C",
            ],
        ),
    ],
)
def test_parse_status(status, texts):
    assert [STATUSES[code] for code in read(*texts).status] == [status] * len(texts)
    assert [STATUSES[read(text).status[0]] for text in texts] == [status] * len(texts)


@pytest.mark.parametrize(
    ("smiles", "positions"),
    [
        ("C", [762]),
        ("CC", [553, 997]),
        ("OCC", [26, 290, 553, 557, 770, 863]),
        ("CCO |&1:4|", [26, 290, 553, 557, 770, 863]),
        ("C1CC1", [288, 844, 934]),
        ("c1ccccc1", [353, 917, 988]),
        (
            "CCCC(=O)N",
            [40, 134, 154, 239, 300, 325, 375, 383, 395, 459, 553, 557, 829, 863],
        ),
    ],
)
def test_fingerprints_match_hand_computed_values(smiles, positions):
    assert compute_query_fingerprint(smiles) == vector_of(positions)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(TEXTS | TEXTS.map("C{}C".format), min_size=1, max_size=30),
    st.integers(0, 3),
)
def test_parse_status_and_morgan_codes_match_reference(texts, radius):
    assert [STATUSES[code] for code in read(*texts).status] == list(
        map(plain.status, texts)
    )
    assert codes(texts, radius) == [plain.morgan_codes(text, radius) for text in texts]


@pytest.mark.parametrize("n_atoms", [63, 64, 65, 66, 200])
def test_morgan_codes_across_bond_bitset_word_boundary(n_atoms):
    smiles_list = [
        "N" + "C" * (n_atoms - 1),
        "O1" + "C" * (n_atoms - 1) + "1",
        "C1CC1" * (n_atoms // 4),
    ]
    assert codes(smiles_list, 3) == [
        plain.morgan_codes(smiles, 3) for smiles in smiles_list
    ]


def test_parses_long_and_deeply_nested_smiles():
    nested = "C(" * 100_000 + "N" + ")" * 100_000
    ring = "C1" + "C" * 20_000 + "1"
    slices = list(parse_smiles_in_slices(pa.array([nested, "CC", ring])))
    assert len(slices) > 1
    assert sum(molecules.n_atoms for _, molecules in slices) == 120_004
    assert sum(molecules.in_ring.sum() for _, molecules in slices) == 20_001
    assert compute_query_fingerprint(nested) == plain.fingerprint("CCCCCCCCN")


def test_fingerprint_canonical_form_and_standardized_smiles_ignore_atom_order(spark):
    rng, all_variants = Random(0), []
    for smiles in ANALOGS[::9] + UNUSUAL_STRUCTURES[:-1]:
        variants = [smiles, *(randomize_smiles(smiles, rng) for _ in range(3))]
        assert codes(variants) == [plain.morgan_codes(smiles)] * 4
        graphs = (MOLECULE_EQUIVALENCE.graphs_of(read(variant)) for variant in variants)
        assert len(set(map(MOLECULE_EQUIVALENCE.exact_form, graphs))) == 1
        all_variants += variants
    assert all(
        len(set(group)) == 1
        for group in zip(*[iter(standardize_texts(spark, all_variants))] * 4)
    )


def test_groups_cages_by_isomorphism_when_color_refinement_is_ambiguous(spark):
    rng = Random(0)
    rows = list(
        enumerate(randomize_smiles(cage, rng) for cage in CAGES for _ in range(6))
    )
    expected_groups = plain.group_by_isomorphism(
        {n: plain.molecule_graph(smiles) for n, smiles in rows}
    )
    groups_df = group_same_molecules(
        frame(spark, rows, "line_no bigint, smiles string")
    )
    assert_same_rows(
        groups_df,
        [(n, group[0], len(group)) for group in expected_groups for n in group],
    )


EQUIVALENT_RING_SMILES = [
    ("c1ccccc1", "C1=CC=CC=C1", "C=1C=CC=CC=1", "C-1=C-C=C/C=C-1"),
    ("Cc1ccccc1F", "CC1=CC=CC=C1F", "CC1=C(F)C=CC=C1"),
    ("c1ccc2[nH]ccc2c1", "C1=CC2=CC=CC=C2N1", "c1ccc2NC=Cc2c1"),
    ("c1ccc2ccccc2c1", "C1=CC=C2C=CC=CC2=C1", "C1=CC2=C(C=C1)C=CC=C2"),
    ("c1cc2cccccc2c1", "C1=CC2=CC=CC=CC2=C1"),
    ("Cn1ccnc1.c1ccsc1", "S1C=CC=C1.CN1C=CN=C1"),
    ("[O-][n+]1ccccc1", "[O-][N+]1=CC=CC=C1"),
    ("[cH-]1cccc1", "[CH-]1C=CC=C1"),
    ("c1cc[se][13cH]1", "C1=CC=[13CH][Se]1"),
    ("c1ccccc1-c1ccccc1", "c1ccccc1C1=CC=CC=C1"),
    ("O=[c]1cccc[nH]1", "O=C1C=CC=CN1"),
    ("c1" + "c" * 13 + "1", "C1" + "=CC" * 6 + "=C1"),
    ("c1" + "c" * 201 + "1", "C1" + "=CC" * 100 + "=C1"),
    ("c1cc2ccc3cccc4ccc(c1)c2c34", "C1=CC2=C3C(=C1)C=CC4=CC=CC(=C43)C=C2"),
    ("O=C1C=CC(=O)c2ccccc12", "O=C1C=CC(=O)C2=CC=CC=C12", "O=C1C=CC(=O)C2=C1C=CC=C2"),
    ("c1ccc2Sc3ccccc3Nc2c1", "C1=CC=C2SC3=CC=CC=C3NC2=C1"),
    (
        "c1cc2cc3ccc(cc4ccc(cc5ccc(cc1n2)[nH]5)n4)[nH]3",
        "C1=CC2=CC3=CC=C(N3)C=C4C=CC(=N4)C=C5C=CC(=CC1=N2)N5",
    ),
]


def test_kekule_and_aromatic_forms_standardize_to_same_smiles(spark):
    standardized = iter(
        standardize_texts(
            spark,
            [smiles for variants in EQUIVALENT_RING_SMILES for smiles in variants],
        )
    )
    for variants in EQUIVALENT_RING_SMILES:
        (smiles,) = {next(standardized) for _ in variants}
        assert plain.fingerprint(smiles) == plain.fingerprint(variants[0])


@pytest.mark.parametrize("which", [1, -1])
def test_perceives_aromaticity_without_aromatic_record(spark, which):
    standardized = standardize_texts(
        spark, [variants[which] for variants in EQUIVALENT_RING_SMILES]
    )
    for smiles, variants in zip(standardized, EQUIVALENT_RING_SMILES, strict=True):
        assert plain.fingerprint(smiles) == plain.fingerprint(variants[0]), smiles


def test_standardize_leaves_non_aromatic_structures_unchanged(spark):
    closure_atoms = [f"C%{ring_number:02d}" for ring_number in range(100)]
    smiles_list = [
        "C1=CC=C1",
        "C1=CCC=C1",
        "C1=CC=CC=CC=C1",
        "O=C1C=CC(=O)C=C1",
        "O=S1(=O)C=CC=C1",
    ]
    smiles_list += [
        "N1NN1",
        "[Cl-].[O-2]",
        "".join(closure_atoms + ["O"] + closure_atoms[::-1]),
    ]
    assert standardize_texts(spark, smiles_list) == smiles_list


def test_standardized_smiles_round_trip(spark, tables):
    smiles_by_line = {row.line_no: row.smiles for row in tables.rows("vendor_library")}
    result = to_tuples(standardize_structures(spark, tables.folder))
    assert sorted(row[0] for row in result) == sorted(
        n for n in smiles_by_line if plain.read(smiles_by_line[n])[1]
    )
    lines_by_smiles = {}
    for line_no, _, _, smiles in sorted(result):
        lines_by_smiles.setdefault(smiles, []).append(line_no)
        original_graph, standardized_graph = (
            {
                atom: (label, dict.fromkeys(bonds, 1))
                for atom, (label, bonds) in graph.items()
            }
            for graph in map(plain.molecule_graph, (smiles_by_line[line_no], smiles))
        )
        assert plain.group_by_isomorphism(
            {0: original_graph, 1: standardized_graph}
        ) == [[0, 1]]
    assert all(
        (first_line, size) == (lines_by_smiles[smiles][0], len(lines_by_smiles[smiles]))
        for _, first_line, size, smiles in result
    )
    assert not lines_by_smiles or standardize_texts(spark, lines_by_smiles) == list(
        lines_by_smiles
    )


def test_substructure_search_matches_backtracking_reference(spark):
    patterns = [
        "C",
        "C1CC1",
        "Cl.O",
        "C(C)(C)N",
        "c1ccsc1",
        "C1CCC2CCCCC2C1",
        "C=CC=O",
        "[Hg]",
    ]
    rows = list(enumerate(ANALOGS + UNUSUAL_STRUCTURES + CAGES + [None, "C1"]))
    records_df = frame(spark, rows, "line_no bigint, smiles string")
    matches_df = find_substructures(records_df, dict(zip(patterns, patterns)))
    expected = [
        (line_no, pattern)
        for line_no, smiles in rows
        for pattern in patterns
        if plain.has_substructure_match(
            plain.element_graph(pattern), plain.element_graph(smiles)
        )
    ]
    assert_same_rows(matches_df, expected)


@pytest.mark.parametrize(("radius", "n_bits"), [(0, 100), (3, 2048)])
def test_fingerprint_radius_and_bit_length_are_configurable(spark, radius, n_bits):
    smiles_list = [*ANALOGS[:5], "C1", None]
    df = frame(spark, zip(smiles_list), "smiles string")
    positions = split(positions_text(morgan_fingerprint("smiles", radius, n_bits)), ",")
    expected = [
        (smiles, plain.morgan_bits(smiles, radius, n_bits)) for smiles in smiles_list
    ]
    assert_same_rows(df.select("smiles", positions.cast("array<int>")), expected)


def test_fingerprinting_from_sql(spark):
    register_sql_functions(spark)
    select_exprs = ", ".join(
        f"generate_fingerprint({arg})" for arg in ("'C'", "'C1'", "''", "NULL")
    )
    assert to_tuples(spark.sql(f"SELECT {select_exprs}")) == [
        (vector_of([762]), None, None, None)
    ]


def test_invalid_parameters_raise_value_error(spark):
    with pytest.raises(ValueError, match="syntax"):
        find_substructures(frame(spark, [], "smiles string"), {"open ring": "C1CC"})
    with pytest.raises(ValueError, match="radius"):
        morgan_fingerprint("smiles", radius=-1)
