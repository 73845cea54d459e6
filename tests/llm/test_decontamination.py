import math
import random
import re

import duckdb
import pytest

from molspark.llm import plans
from molspark.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    lower_ascii,
    make_edge_case_documents,
    make_prose,
)
from tests.support import assert_same_rows, assert_same_table, to_tuples

ITEM_SCHEMA = "item_id bigint, text string"


def split_normalized_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_hits(text, items, window_words, is_match):
    words = split_normalized_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in (
        (item_id, split_normalized_words(item)) for item_id, item in items
    ):
        size, vocabulary = min(len(item), window_words), set(item)
        candidate_starts = {
            n - k
            for n, word in enumerate(words)
            if word in vocabulary
            for k in range(size)
        }
        starts = [
            start for start in candidate_starts if 0 <= start <= len(words) - size
        ]
        for window in (
            item[offset : offset + size] for offset in range(len(item) - size + 1)
        ):
            for start in starts:
                if is_match(words[start : start + size], window):
                    hit_positions.update(range(start, start + size))
                    matched_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        len(hit_positions),
        sorted(matched_ids - {None}),
        bool(hit_positions),
    )


def assert_matches_brute_force(spark, rows, items, is_match=list.__eq__, **options):
    result_df = find_contamination(
        documents(spark, rows), documents(spark, items, ITEM_SCHEMA), **options
    )
    assert_extra_columns_preserved(result_df)
    columns = ["doc_id", "n_words", "hit_spans", "n_hit", "item_ids", "contaminated"]
    actual = [
        (
            doc_id,
            n_words,
            [position for span in spans for position in range(*span.values())],
            *rest,
        )
        for doc_id, n_words, spans, *rest in to_tuples(result_df.select(columns))
    ]
    window_words = options.get("window_words", 10)
    assert_same_rows(
        actual,
        [(n, *reference_hits(text, items, window_words, is_match)) for n, text in rows],
    )


def test_exact_window_matches(spark, limits):
    question = " ".join(f"Q{n}é" for n in range(25))
    items = [
        (1, question),
        (10, question[20:]),
        (2, "Short, item!"),
        (3, "ONE"),
        (4, None),
        (5, "?!"),
    ]
    items += [
        (None, "nameless item"),
        (2, "Short, item!"),
        (6, "w " * 12),
        (7, "a b c d e f g"),
    ]
    words = question.split()
    texts = [
        *(
            f"{make_prose(n, 9)} {', '.join(words[n : 2 * n]).lower()} {make_prose(n, 9)}"
            for n in range(14)
        ),
        *(
            question,
            question.upper(),
            "short\nITEM short item",
            "a nameless item",
            "w " * 40,
        ),
        *(
            "w " * 9,
            "a b c d e f",
            "x a b c d e f g",
            " ".join(words[:5]),
            " ".join(words[5:10]),
        ),
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *make_edge_case_documents()], items
    )


@pytest.mark.parametrize("share", [0.5, 0.8])
def test_prefix_filter_has_no_false_negatives_for_partial_containment(spark, share):
    rng = random.Random(1)

    def random_texts(count, max_words):
        word_lists = (
            rng.choices("abcd", k=rng.randint(0, max_words)) for _ in range(count)
        )
        return list(enumerate(map(" ".join, word_lists)))

    def meets_min_containment(candidate, window):
        starts = range(max(len(window) - 1, 1))
        n_shared = sum(candidate[n : n + 2] == window[n : n + 2] for n in starts)
        return n_shared >= math.ceil(share * len(starts))

    items = [item for item in random_texts(14, 9) if len(item[1]) > 6]
    options = {"window_words": 6, "shingle_words": 2, "min_containment": share}
    assert_matches_brute_force(
        spark, random_texts(60, 30), items, meets_min_containment, **options
    )


def test_empty_tables(spark):
    docs_df = documents(spark, make_edge_case_documents())
    items_df = documents(spark, [(1, "one")], ITEM_SCHEMA)
    assert drop_contaminated(documents(spark, []), items_df).count() == 0
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == len(
        make_edge_case_documents()
    )


def test_plan_matches_reference_sql(spark, medium):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, medium.arrow(name))
        expected = connection.sql(plans.BENCHMARK_OVERLAP_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(plans.benchmark_overlap(spark, medium.folder), expected)
