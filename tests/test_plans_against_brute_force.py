"""Compare exact plans that cannot be expressed in SQL with brute-force Python references."""

from collections import Counter, defaultdict

import pytest

from molspark.plans import search, sql, steps, streams, structures, upkeep
from tests import plain_chemistry as plain
from tests import plain_search
from tests.support import assert_same_rows, score, to_tuples

STATEMENTS = sql.load_statements()


def valid_records(tables):
    return [
        row for row in tables.rows("vendor_library") if plain.status(row.smiles) == "ok"
    ]


def valid_queries(tables):
    vectors = {
        q.query_id: plain.fingerprint(q.query_smiles)
        for q in tables.rows("search_queries")
    }
    return {query_id: vector for query_id, vector in vectors.items() if vector}


def hex_fingerprint(smiles):
    return plain.fingerprint(smiles) and plain.fingerprint(smiles).hex()


def test_validate_structures(spark, tables):
    expected = [
        (row.line_no, plain.status(row.smiles)) for row in tables.rows("vendor_library")
    ]
    assert_same_rows(structures.validate_structures(spark, tables.folder), expected)


@pytest.mark.parametrize(
    ("plan", "parts"),
    [
        (structures.extract_atoms, plain.atom_rows),
        (structures.extract_bonds, plain.bond_rows),
    ],
)
def test_atom_and_bond_tables(spark, tables, plan, parts):
    expected = [
        (row.line_no, *part)
        for row in valid_records(tables)
        for part in parts(row.smiles)
    ]
    assert_same_rows(plan(spark, tables.folder), expected)


def test_extract_structures(spark, tables):
    def get_counts(smiles):
        atoms = plain.atom_rows(smiles)
        return len(atoms), len(plain.bond_rows(smiles)), sum(atom[-1] for atom in atoms)

    rows = tables.rows("vendor_library")
    expected = [
        (row.line_no, plain.status(row.smiles), *get_counts(row.smiles)) for row in rows
    ]
    assert_same_rows(steps.extract_structures(spark, tables.folder), expected)


@pytest.mark.parametrize(
    ("plan", "table", "key", "encode"),
    [
        (structures.morgan_fingerprints, "vendor_library", "line_no", plain.bits_text),
        (structures.fingerprint_sql, "fingerprint_store", "db_index", hex_fingerprint),
        (steps.fingerprint_column, "compound_changes", "change_id", hex_fingerprint),
    ],
)
def test_fingerprints(spark, tables, plan, table, key, encode):
    expected = [(getattr(row, key), encode(row.smiles)) for row in tables.rows(table)]
    assert_same_rows(plan(spark, tables.folder), expected)


def test_split_by_heavy_atoms(spark, tables):
    expected = [
        (row.line_no, row.id, plain.heavy_atoms(row.smiles))
        for row in valid_records(tables)
    ]
    assert_same_rows(structures.split_by_heavy_atoms(spark, tables.folder), expected)


def test_substructure_search(spark, tables):
    expected = [
        (name, row.line_no, row.id)
        for row in valid_records(tables)
        for name, pattern in structures.FRAGMENTS.items()
        if plain.has_substructure_match(
            plain.element_graph(pattern), plain.element_graph(row.smiles)
        )
    ]
    assert_same_rows(structures.substructure_search(spark, tables.folder), expected)


def test_same_molecule_groups(spark, tables):
    graphs = {
        row.line_no: plain.molecule_graph(row.smiles) for row in valid_records(tables)
    }
    groups = plain.group_by_isomorphism(graphs)
    expected = [(line, lines[0], len(lines)) for lines in groups for line in lines]
    assert_same_rows(structures.same_molecule_groups(spark, tables.folder), expected)


def test_scaffold_groups(spark, tables):
    graphs = {
        row.line_no: plain.scaffold_graph(row.smiles) for row in valid_records(tables)
    }
    series = {row.line_no: row.series for row in valid_records(tables)}
    expected = [
        (
            lines[0],
            len(graphs[lines[0]]),
            len(lines),
            len({series[n] for n in lines} - {None}),
        )
        for lines in plain.group_by_isomorphism(graphs)
    ]
    assert_same_rows(structures.scaffold_groups(spark, tables.folder), expected)


def test_bit_collisions(spark, tables):
    code_counts_by_bit = defaultdict(Counter)
    row_counts_by_bit = Counter()
    for row in valid_records(tables):
        row_counts_by_bit.update(plain.morgan_bits(row.smiles))
        for code in plain.morgan_codes(row.smiles):
            code_counts_by_bit[code % 1024][code] += 1
    expected = [
        (
            bit,
            len(codes),
            row_counts_by_bit[bit],
            *min(codes.items(), key=lambda c: (-c[1], c[0])),
        )
        for bit, codes in code_counts_by_bit.items()
    ]
    assert_same_rows(structures.bit_collisions(spark, tables.folder), expected)


def test_search_through_database(spark, tables):
    catalog = to_tuples(tables.sql(STATEMENTS["assign_chunks"]))
    expected = [
        (query.query_id, *hit)
        for query in tables.rows("search_queries")
        if plain.fingerprint(query.query_smiles)
        for hit in plain_search.search_shards(catalog, query.query_smiles)
    ]
    assert_same_rows(search.search_through_database(spark, tables.folder), expected)


def test_reencoding_impact(spark, tables):
    reencoded = {
        row.db_index: plain.fingerprint(row.smiles)
        for row in tables.rows("fingerprint_store")
    }
    keys = [key for key in tables.compounds if reencoded[key]]
    reencoded_queries = valid_queries(tables)
    expected = []
    for query_id in reencoded_queries.keys() & tables.queries.keys():
        old = {
            key: score(tables.compounds[key], tables.queries[query_id]) for key in keys
        }
        new = {key: score(reencoded[key], reencoded_queries[query_id]) for key in keys}
        old_ranks, new_ranks = (
            dict(zip(sorted(keys, key=scores.get, reverse=True), range(1, 21)))
            for scores in (old, new)
        )
        for key in old_ranks | new_ranks:
            expected.append(
                (
                    query_id,
                    key,
                    old_ranks.get(key),
                    new_ranks.get(key),
                    old[key],
                    new[key],
                )
            )
    assert_same_rows(search.reencoding_impact(spark, tables.folder), expected)


def test_append_table(spark, tables):
    existing_keys = {row.db_index for row in tables.rows("fingerprint_store")}
    loadable = to_tuples(tables.sql(STATEMENTS["assign_chunks"]))
    expected = [
        (*row, plain.bits_text(row[2]))
        for row in loadable
        if row[0] not in existing_keys
    ]
    assert_same_rows(steps.append_table(spark, tables.folder), expected)


def test_apply_changes(spark, tables):
    expected = []
    for key, name, smiles, action in to_tuples(
        tables.sql(STATEMENTS["merge_compound_changes"])
    ):
        bits = plain.bits_text(smiles)
        signature = plain_search.signature(smiles)
        expected.append(
            (key, name, smiles, action, bits, bits and key // 100_000 + 1, signature)
        )
    assert_same_rows(upkeep.apply_changes(spark, tables.folder), expected)


def test_ingest_deliveries(spark, tables):
    existing = [
        (row.db_index, row.id, row.smiles, None)
        for row in tables.rows("fingerprint_store")
    ]
    expected = []
    for row in existing + to_tuples(tables.sql(STATEMENTS["append_deliveries"])):
        bits = plain.bits_text(row[2])
        expected.append(
            (*row, bits, 1 if bits else None, plain_search.signature(row[2]))
        )
    assert_same_rows(upkeep.ingest_deliveries(spark, tables.folder), expected)


def test_exact_search_by_smiles(spark, tables):
    records, expected = valid_records(tables), []
    for query_id, query in valid_queries(tables).items():
        scored = sorted(
            (-score(plain.fingerprint(r.smiles), query), r.line_no, r) for r in records
        )
        for rank, (neg_score, line_no, row) in enumerate(scored[:20], start=1):
            expected.append((query_id, rank, line_no, row.id, row.smiles, -neg_score))
    assert_same_rows(search.exact_search_by_smiles(spark, tables.folder), expected)


def test_stream_fingerprint_load(spark, tables):
    loaded = to_tuples(tables.sql(STATEMENTS["assign_chunks"]))
    expected = [
        (key, name, smiles, plain.bits_text(smiles)) for key, name, smiles, _ in loaded
    ]
    assert_same_rows(streams.stream_fingerprint_load(spark, tables.folder), expected)


def test_stream_similarity_alerts(spark, tables):
    expected = plain_search.alerts(
        tables.rows("compound_changes"), tables.rows("search_queries")
    )
    assert_same_rows(streams.stream_similarity_alerts(spark, tables.folder), expected)
