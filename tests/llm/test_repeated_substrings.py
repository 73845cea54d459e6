import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from molspark.llm.repeated_substrings import remove_repeated_substrings
from molspark.llm.suffix_sort import sort_suffixes
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    make_prose,
)
from tests.support import assert_same_rows, to_tuples


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"\xff", b"a", b"ab" * 15, b"c" * 70]),
        min_size=1,
        max_size=25,
    ),
    st.integers(1, 60),
    st.integers(5, 500),
)
def test_suffix_sort_matches_bytewise_order(chunks, depth, bucket_size):
    raw = b"".join(chunks).ljust(depth)
    starts = np.arange(len(raw) - depth + 1)
    order, differs = sort_suffixes(raw, starts, starts % bucket_size == 0, depth)
    keys = [(start // bucket_size, raw[start : start + depth]) for start in starts]
    assert order.tolist() == sorted(starts, key=keys.__getitem__)
    assert differs.tolist() == [True] + [
        keys[a] != keys[b] for a, b in zip(order, order[1:])
    ]


def remove_repeats_brute_force(rows, length):
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        raw = (row[1] or "").encode()
        removal_mask = bytearray(len(raw))
        for start in range(len(raw) - length + 1):
            if raw[start : start + length] in seen:
                removal_mask[start : start + length] = b"1" * length
            seen.add(raw[start : start + length])
        kept_bytes = bytes(
            byte for byte, is_removed in zip(raw, removal_mask) if not is_removed
        )
        results[row] = (
            [match.span() for match in re.finditer(b"1+", removal_mask)],
            kept_bytes,
        )
    return [(row[0], *results[row]) for row in rows]


def assert_matches_brute_force(spark, rows, length):
    result_df = remove_repeated_substrings(documents(spark, rows), length)
    assert_extra_columns_preserved(result_df)
    actual = [
        (doc_id, [(span["start"], span["end"]) for span in spans], kept_bytes)
        for doc_id, spans, kept_bytes in to_tuples(
            result_df.select("doc_id", "removed_spans", "kept_bytes")
        )
    ]
    assert_same_rows(actual, remove_repeats_brute_force(rows, length))


def test_shared_passages_duplicates_and_periodic_text(spark, limits):
    passage = make_prose(1, 70)
    letters = "".join(random.Random(1).choices("abcdefgh", k=100))
    texts = [
        *(
            f"{make_prose(n, 30)} {passage[: 40 + 9 * n]} {make_prose(100 + n, 30)}"
            for n in range(2, 40)
        ),
        *[make_prose(50, 300)] * 3,
        make_prose(50, 300).replace("ka", "KA", 3),
        *(letters, f"<{letters[:99]}>", f"({letters})", letters + letters),
        *("ab" * 50, "cd" * 51, "Der " * 400, "é" * 70 + "è", "z" * 100, "y" * 101),
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 100)


def test_edge_case_documents(spark):
    long_duplicate = (9100, make_prose(9007, 90_000).replace("\n", " ", 1))
    duplicates = [
        long_duplicate,
        (9101, make_prose(9009)),
        *[(9102, make_prose(9011))] * 2,
    ]
    assert_matches_brute_force(spark, [*make_edge_case_documents(), *duplicates], 100)


@pytest.mark.parametrize("length", [1, 13])
def test_two_letter_alphabet(spark, length):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(60)]
    assert_matches_brute_force(spark, rows, length)


def test_empty_table(spark):
    assert_matches_brute_force(spark, [], 100)
