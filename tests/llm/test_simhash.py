import random
from itertools import combinations, product

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from molspark.llm import pigeonhole
from molspark.llm.simhash import drop_near_duplicates, near_duplicate_groups
from molspark.runtime import stage
from tests.llm.corpus import (
    documents,
    lower_ascii,
    make_edge_case_documents,
    make_prose,
    split_words,
)
from tests.support import assert_same_rows, frame, to_tuples


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_simhash(text):
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return to_signed_int64(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def test_grouping_and_deduplication_match_brute_force(spark, limits):
    edited_rows = [
        (n, make_prose(n % 4, 600).replace(" ", f" edit{n} ", n % 3)) for n in range(80)
    ]
    rows = (
        edited_rows + [(100, make_prose(0, 600).upper())] + make_edge_case_documents()
    )
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2:
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    assert any(len({fingerprints[n] for n in group}) > 2 for group in groups)
    representatives = [
        min(group, key=lambda n: (rows[n][0] is None, rows[n][0], n))
        for group in groups
    ]

    docs_df = documents(spark, rows)
    expected = [
        (row[0], fingerprints[n], rows[representatives[n]][0], len(groups[n]))
        for n, row in enumerate(rows)
    ]
    assert_same_rows(near_duplicate_groups(docs_df), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [rows[n] for n in set(representatives)],
    )


@pytest.mark.parametrize(
    ("max_distance", "n_partitions"), [(0, 1), (2, 1), (2, 2), (2, 3), (5, 4)]
)
def test_hamming_join_finds_all_pairs_in_dense_clusters(
    spark, monkeypatch, max_distance, n_partitions
):
    monkeypatch.setattr(pigeonhole, "SLICE_ENTRIES", 16)
    rng = random.Random(3)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(3))]
    flippable_bits = [range(9), range(64), range(50, 64), range(0, 64, 5), range(64)]
    fingerprints = {
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 4)))
        )
        for centre, bits in list(zip(centres, flippable_bits)) * 90
    }
    staged = stage(
        frame(spark, [(value,) for value in fingerprints], "fingerprint bigint")
    )
    actual = set(
        to_tuples(pigeonhole.find_hamming_pairs(staged, max_distance, n_partitions))
    )
    assert actual == {
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if hamming_distance(*pair) <= max_distance
    }


def test_threshold_allocation_minimizes_cost():
    costs = np.random.default_rng(4).exponential(size=(3, 5, 50)).cumsum(axis=1)
    for row, thresholds in enumerate(pigeonhole.allocate_thresholds(costs).T):
        valid_allocations = (
            units for units in product(range(5), repeat=3) if sum(units) == 4
        )
        assert tuple(thresholds + 1) == min(
            valid_allocations, key=lambda units: costs[range(3), units, row].sum()
        )


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(5).integers(2, size=(2000, 64)).astype(float)
    bits[:, [17, 40, 63]] = bits[:, [2]]
    partitions = pigeonhole.group_correlated_bits(bits.T @ bits, len(bits), 3)
    assert sorted(np.concatenate(partitions)) == list(range(64))
    assert any({2, 17, 40, 63} <= set(partition) for partition in partitions)


def test_partition_count_decreases_for_large_corpora():
    assert [
        pigeonhole.choose_partition_count(n, 2) for n in (0, 10**6, 10**10)
    ] == [3, 3, 2]


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
