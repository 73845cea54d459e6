"""A small synthetic dataset that covers as many edge cases as the table schemas allow.

Each large table is skewed: about a third of its rows share one id, structure, query or export.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from itertools import product
from random import Random

from tests.plain_chemistry import fingerprint

NAN, INF = float("nan"), float("inf")
START = datetime(2025, 3, 1, tzinfo=UTC)

HOT_ID = "HOT-1"
HOT_STRUCTURE = "Cc1cnc2c(cccc2c1)S(=O)(=O)N1CCN(CC1)C(=O)Nc1ccc(F)cc1"
ANALOGS = [
    f"{group}{head}{core}C(=O)Nc1ccc({tail})cc1"
    for group, head, core, tail in product(
        ["C", "CC", "Cl"],
        ["c1cnc2c(cccc2c1)S(=O)(=O)", "c1ccc(s1)/C=C\\C(=O)"],
        ["N1CCN(CC1)", "N1CCCN(CC1)", "N[C@@H](C)CN"],
        ["F", "Cl", "C", "OC"],
    )
]
UNUSUAL_STRUCTURES = [
    *(
        "C",
        "O",
        "CCO",
        "OCC",
        "C(O)C",
        "CCO.Cl",
        "Cl.OCC",
        "[H][H]",
        "[2H]O[2H]",
        "[Hg]",
    ),
    *("C1CCCCC1", "C1CCCCCC1", "C%10CCCCC%10", "C1CCCCC%01", "C1=CC=CC=C1", "c1ccccc1"),
    *(
        "C1CC1.C1CCCCC1",
        "C1CCCCC1.C1CC1",
        "C1CCCCCCCC1",
        "C1CCC2CCCCC2C1",
        "C1CCC(C1)C1CCCC1",
    ),
    *("C1.C1", "C12.C1C2", "C(.Cl)C", "c1ccccc1c1ccccc1", "[Na+].[O-]C(=O)c1cc[nH]c1"),
    *("CCO |&1:4,9|", "CCO\tethanol", "CCO\r\n", "C(" * 150 + "N" + ")" * 150),
]
INVALID_STRUCTURES = [
    None,
    "",
    " CCO",
    "C1CC",
    "C(C",
    "C(C)(C)(C)(C)C",
    "n/a",
    '"CCO"',
    "#C",
    "ΝC",
]
UNUSUAL_IDS = [
    *(None, "", " ", "M10", "M2", "m2", " M2", "M2 ", "UNASSIGNED", "id", "#M3"),
    *('M4,"b"', "M5\\", "M6\tx", "M7\nx", "M8\rx", "M9\r\nx", "Ｍ1", "𝐌1", "M1-β"),
]
CORRUPT_VECTORS = [
    b"",
    b"\x01",
    bytes(127),
    bytes(129),
    bytes(128),
    bytes(128),
    b"\xff" * 128,
]
BAD_KEYS = [
    None,
    "",
    "  ",
    "7.0",
    "1,234",
    "1.20E+05",
    "9" * 21,
    "db_index",
    "7\n",
    "\t7",
    "٧",
    "+",
]


def build(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    choice = rng.choice

    def random_timestamp(days: int = 6) -> datetime:
        return START + timedelta(hours=6 * rng.randrange(4 * days))

    def skewed_choice(hot_value, other_values):
        return hot_value if rng.random() < 1 / 3 else choice(other_values)

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 10)
        return rng.sample(rows, len(rows))

    structures = ANALOGS + UNUSUAL_STRUCTURES + INVALID_STRUCTURES
    records = [(f"M{100 + i}", smiles) for i, smiles in enumerate(structures)]
    records += [(compound_id, choice(structures)) for compound_id in UNUSUAL_IDS * 2]
    records += [(HOT_ID, HOT_STRUCTURE)] * 50 + [
        (HOT_ID, choice(structures)) for _ in range(15)
    ]
    records += [(f"H{i}", HOT_STRUCTURE) for i in range(15)]
    ids = [compound_id for compound_id, _ in records] + [f"NEW{i}" for i in range(25)]

    library = [
        (
            3 * i + 2,
            smiles,
            compound_id,
            skewed_choice("RX-1", ["RX-2", "RX-3", "rx-2", "", None, f"RX-{i}0"]),
            choice([300.5, 420.0, 500.0, 500.1, 0.0, None, NAN, INF]),
            choice([1.5, -0.5, 3.25, 5.0, 5.1, 25.0, None, NAN, -INF]),
            choice([None, None, 'a "remark"\twith\nbreaks']),
        )
        for i, (compound_id, smiles) in enumerate(with_duplicates(records[5:]))
    ]

    shuffled = rng.sample(records, len(records))
    keys = [0, -3, 99_999, 100_000, 6_700_000_001, *rng.sample(range(1, 99_999), 120)]
    keys += rng.sample(range(100_001, 400_000), len(records) - len(keys))
    store = [
        (key, compound_id, smiles, fingerprint(smiles))
        for key, (compound_id, smiles) in zip(keys, shuffled)
    ]
    store += [
        (500_000 + n, f"D{n}", "CCN", vector)
        for n, vector in enumerate(CORRUPT_VECTORS)
    ]
    store.append((800_000, "ALONE", "C1CC", None))
    keys = [row[0] for row in store]

    key_formats = ["{}", "{}", " {} ", "{:+08d}"]
    catalog = [
        (choice(key_formats).format(key), compound_id, smiles)
        for key, compound_id, smiles, _ in store[3:]
    ]
    catalog += [
        (str(key), *choice(records)) for key in [*keys[:30], *range(450_000, 450_010)]
    ]
    catalog += [("7", *choice(records[:3])) for _ in range(80)] + [
        ("8", None, ""),
        ("8", "", None),
    ]
    catalog += [(key, *choice(records)) for key in BAD_KEYS] + [(None, None, None)]

    query_smiles = [
        HOT_STRUCTURE,
        HOT_STRUCTURE,
        *rng.sample(ANALOGS, 5),
        "OCC |x|",
        "C1CC",
        None,
    ]
    queries = [
        (501 + n, [71, 72, None][n % 3], s, fingerprint(s))
        for n, s in enumerate(query_smiles)
    ]
    queries += [(520, 72, "", bytes(128)), (521, 73, "CCN", bytes(64))]
    query_ids = [row[0] for row in queries] + [999]

    operations = ["add", "amend", "amend", "withdraw", "ADD", "merge", None]
    changes = [
        (
            n,
            choice(ids),
            choice(operations),
            choice(structures),
            choice([random_timestamp()] * 9 + [None]),
            random_timestamp(9),
        )
        for n in range(200)
    ]
    changes.append(
        (
            200,
            "M100",
            "amend",
            structures[0],
            random_timestamp() + timedelta(days=7),
            random_timestamp(),
        )
    )
    changes.append(
        (
            201,
            "OLD",
            "add",
            "C",
            datetime(1969, 12, 31, 12, tzinfo=UTC),
            random_timestamp(),
        )
    )
    scores = [0.25, 0.5, 0.5, 0.9, 1.0, 0.0, 1.5, -0.1, None, NAN]
    assay_outcomes = [True, False, False, None]
    exported_queries = [*query_smiles, ""]
    return {
        "vendor_library": library,
        "fingerprint_store": store,
        "catalog_rows": with_duplicates(catalog),
        "search_queries": queries,
        "compound_changes": with_duplicates(changes),
        "delivery_lines": with_duplicates(_make_delivery_lines(rng, ids, structures)),
        "index_entries": with_duplicates(
            [
                (key, skewed_choice(1, [2, 3]))
                for key in [*keys[5:], 450]
                if key < 350_000 and key % 5
            ]
            + [(key, 4) for key in keys[:1] + keys[5:15]]
        ),
        "search_requests": with_duplicates(
            [
                (
                    n,
                    skewed_choice(501, [*query_ids, None]),
                    choice([1, 5, 20, None, 0, -5, 1500]),
                    random_timestamp(),
                )
                for n in range(40)
            ]
        ),
        "candidate_labels": with_duplicates(
            [
                (skewed_choice(501, query_ids), choice([1, 2]), choice([*keys, -1, 42]))
                for _ in range(400)
            ]
        ),
        "exported_hits": with_duplicates(
            [
                (
                    skewed_choice(1, range(2, 9)),
                    choice(exported_queries),
                    choice(ids),
                    choice(structures),
                    choice(scores),
                )
                for _ in range(120)
            ]
            + [(9, HOT_STRUCTURE, *choice(records), 0.5) for _ in range(30)]
        ),
        "assay_results": with_duplicates(
            [
                (
                    n,
                    skewed_choice(71, [71, 72, 74]),
                    choice([*keys, None, 42]),
                    choice(assay_outcomes),
                    random_timestamp(),
                )
                for n in range(500)
            ]
            + [(500, 75, keys[10], True, START)]
        ),
    }


def _make_delivery_lines(rng: Random, ids: list, structures: list) -> list[tuple]:
    headers = [
        *("smiles\tid", "SMILES\tID\tMW\r", "mw\tid\tsmiles\tid", "id\tsmiles"),
        *("smiles\tname", "smiles\t id", "smıles\tİd", None, "id\tsmiles"),
    ]
    rows = []
    for delivery_id, (header, n_lines) in enumerate(
        zip(headers, [70, 30, 30, 30, 5, 5, 5, 5, 0])
    ):
        columns = (header or "id\tsmiles").rstrip("\r").lower().split("\t")
        received_at = START + timedelta(days=delivery_id % 3)
        if header is not None:
            rows.append((delivery_id, 1, header, received_at))
        for line_no in range(2, n_lines + 2):
            values = {"id": ids, "smiles": structures}
            line = "\t".join(
                rng.choice(values.get(column, ["1.5"])) or "" for column in columns
            )
            line = rng.choice(
                [line] * 8 + [line + "\r", line + "\r\r", line + "\t", "", header or ""]
            )
            rows.append(
                (
                    delivery_id,
                    line_no,
                    line,
                    received_at - timedelta(minutes=line_no % 2),
                )
            )
    return rows
