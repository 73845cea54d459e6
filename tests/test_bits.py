"""Tests for similarity scores, signatures, key parsing and block IDs."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from molspark.functions import fingerprints
from molspark.functions.keys import block_id_for_key, parse_key
from molspark.functions.signatures import signature
from molspark.kernels import bits
from tests.support import assert_same_rows, frame, score, to_tuples, vector_of

VECTORS = st.sets(st.integers(0, 12) | st.integers(120, 135) | st.just(1023)).map(
    vector_of
)


def test_rounded_ratio_matches_python_round_for_all_scores():
    union, intersection = np.tril_indices(1025)
    expected = [
        round(i / max(u, 1), 4) for i, u in zip(intersection.tolist(), union.tolist())
    ]
    assert bits.rounded_ratio(intersection, union).tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(VECTORS, min_size=1), VECTORS, st.sampled_from([0, 0.3333, 0.5, 0.6667, 1])
)
def test_sketch_prefilter_has_no_false_negatives(library, query, threshold):
    rows, scores = bits.BitVectors(pa.array(library)).at_least(query, threshold)
    expected = [
        (n, score(v, query))
        for n, v in enumerate(library)
        if score(v, query) >= threshold
    ]
    assert list(zip(rows, scores)) == expected


def test_pairwise_functions_return_null_for_null_or_corrupt_input(spark):
    sparse = vector_of([1023])
    dense = vector_of([1023, *range(31)])
    zeros = bytes(128)
    pairs = [
        (sparse, dense),
        (zeros, zeros),
        (sparse, None),
        (sparse, sparse[:64]),
        (b"", b""),
    ]
    functions = (fingerprints.tanimoto, fingerprints.similarity, fingerprints.hamming)
    result = frame(spark, pairs, "a binary, b binary").select(
        [f("a", "b") for f in functions]
    )
    assert to_tuples(result) == [
        (0.0312, 1 / 32, 31),
        (0.0, 0.0, 0),
        *[(None, None, None)] * 3,
    ]


def test_signature_counts_do_not_overflow_and_short_signatures_are_prefixes(spark):
    rng = Random(0)
    positions = [[n] for n in range(1024)] + [
        rng.sample(range(1024), n) for n in (0, 255, 256, 700)
    ]
    df = frame(spark, zip(map(vector_of, positions)), "v binary")
    result = to_tuples(df.select(signature("v"), signature("v", signature_bits=64)))
    unpacked = bits.unpack(
        bits.as_matrix(pa.array([full for full, _ in result]))
    ).astype(int)
    signs = 2 * unpacked[:1024] - 1
    assert signs[0, :8].tolist() == [1, 1, -1, 1, -1, 1, 1, 1]
    assert np.array_equal(
        unpacked, [signs[on_bits].sum(axis=0) > 0 for on_bits in positions]
    )
    assert all(full[:8] == short for full, short in result)


def test_parse_key_accepts_only_64_bit_integers(spark):
    valid = {
        "7": 7,
        " +007 ": 7,
        "-0": 0,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = dict.fromkeys(
        [None, "", "7.0", "7L", "1e3", "0x7", "- 7", "7\n", "\t7", "７", str(2**63)]
    )
    df = frame(spark, zip(valid | invalid), "text string")
    assert_same_rows(df.select("text", parse_key("text")), (valid | invalid).items())


def test_block_ids_use_floor_division_and_are_exact_for_large_keys(spark):
    keys = [-(2**63), -100_001, -100_000, -1, 0, 99_999, 100_000, 10**18 - 1, 2**63 - 1]
    block_ids = frame(spark, zip(keys), "key bigint").select(block_id_for_key("key"))
    assert to_tuples(block_ids) == [(key // 100_000 + 1,) for key in keys]
    with pytest.raises(ValueError):
        block_id_for_key("key", 0)
