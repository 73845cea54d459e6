import math
import random
import re
from collections import Counter, defaultdict

from molspark.llm.line_templates import drop_recurring_lines, remove_recurring_lines
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    make_prose,
    split_words,
)
from tests.support import assert_same_rows


def reference_template(line):
    tokens = split_words(line)
    has_digit = [bool(re.search("[0-9]", token)) for token in tokens]
    return tuple(
        "<*>" if masked and not all(has_digit) else token
        for token, masked in zip(tokens, has_digit)
    )


def reference_removal(rows, min_documents):
    patterns = {
        reference_template(line)
        for _, text in rows
        for line in (text or "").split("\n")
    } - {()}
    fields_by_pattern = {
        pattern: [(len(pattern), pattern[:2], *entry) for entry in enumerate(pattern)]
        for pattern in patterns
    }
    field_counts = Counter(
        field for fields in fields_by_pattern.values() for field in fields
    )
    templates = {}
    for pattern, fields in fields_by_pattern.items():
        baseline_count = sorted(map(field_counts.get, fields), reverse=True)[
            math.ceil(7 * len(pattern) / 10) - 1
        ]
        templates[pattern] = tuple(
            "<*>" if 2 * field_counts[field] <= baseline_count else field[-1]
            for field in fields
        )

    def get_line_templates(text):
        return [
            templates.get(reference_template(line)) for line in (text or "").split("\n")
        ]

    docs_by_template = defaultdict(set)
    for doc_id, text in rows:
        for template in filter(None, get_line_templates(text)):
            docs_by_template[template].add(
                (math.inf if doc_id is None else doc_id, text)
            )
    for doc_id, text in rows:
        dropped_lines = [
            line_index
            for line_index, template in enumerate(get_line_templates(text))
            if len({text for _, text in docs_by_template[template]}) >= min_documents
            and min(docs_by_template[template])[1] != text
        ]
        cleaned_text = text and "\n".join(
            line for n, line in enumerate(text.split("\n")) if n not in dropped_lines
        )
        yield doc_id, cleaned_text, dropped_lines


def test_matches_reference_implementation(spark, limits):
    rng = random.Random(0)

    def random_line():
        tokens = rng.choices(
            ["a", "a", "a", "a", "b", "é", "n7", "42"], k=rng.randint(0, 7)
        )
        return rng.choice(["", " "]) + rng.choice([" ", "\t", "  ", " \r"]).join(tokens)

    rows = [
        (n, "\n".join(random_line() for _ in range(4))) for n in range(200)
    ] + make_edge_case_documents()
    cleaned_df = remove_recurring_lines(documents(spark, rows), min_documents=4)
    assert_extra_columns_preserved(cleaned_df)
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "dropped_lines"), reference_removal(rows, 4)
    )


def test_generalises_variable_fields_and_preserves_prose(spark):
    # The names are fictional.
    names = ["Ada", "Bo", "Cy", "Di", "Ed", "Flo", "Gus", "Hal"]
    rows = [
        (n, f"Posted by {name} in the forum today\n{make_prose(n)}\n\nPage {n} of 8")
        for n, name in enumerate(names)
    ]
    duplicates = [(n, make_prose(100)) for n in range(100, 120)]
    docs_df = documents(
        spark, [*rows, *duplicates, (200, "Page 9 of 9\n "), (201, None)]
    )
    cleaned_df = drop_recurring_lines(docs_df, keep_first=False)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [
        *((n, make_prose(n) + "\n") for n in range(8)),
        *duplicates,
        (201, None),
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text"), expected)


def test_duplicate_documents_remain_identical(spark):
    rows = [(n, f"{make_prose(n % 6)}\nAll rights reserved.") for n in range(12)]
    cleaned_df = remove_recurring_lines(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(
        cleaned_df, [(n, make_prose(n % 6) if n % 6 else text) for n, text in rows]
    )


def test_empty_table(spark):
    assert remove_recurring_lines(documents(spark, [])).count() == 0
