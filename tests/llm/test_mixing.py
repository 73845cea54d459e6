from collections import Counter
from fractions import Fraction

import pytest

from molspark.llm.mixing import mix_sources, plan_mix, assign_round_robin_weights
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    make_prose,
    split_words,
)
from tests.support import assert_same_rows, frame

SCHEMA = "doc_id bigint, text string, source string"
SOURCES = ["hot"] * 6 + ["", "Zed", "a", "b", "é", "😀", "￿", None]
ROWS = [
    *((n, make_prose(n, 5 + n % 90), SOURCES[n % len(SOURCES)]) for n in range(700)),
    *((n, text, "b") for n, text in make_edge_case_documents()),
    (800, None, "wordless"),
]


def reference_targets(sizes, budget_share, max_epochs):
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[rank % 3] for rank, name in enumerate(sources)}
    capped = {}
    while len(capped) < len(sources):
        remaining_budget = Fraction(budget_share) * sum(sizes.values()) - sum(
            capped.values()
        )
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining_budget * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        caps = {name: max_epochs * sizes[name] for name in uncapped}
        if not (
            over_cap := {name: cap for name, cap in caps.items() if targets[name] > cap}
        ):
            return capped | targets
        capped |= over_cap
    return capped


@pytest.mark.parametrize("budget_share", [0.2, 1.5, 3])
def test_targets_and_samples(spark, budget_share):
    docs_df = documents(spark, ROWS, SCHEMA)
    plan_df = plan_mix(
        docs_df,
        assign_round_robin_weights(docs_df, (5, 2, 1)),
        budget_share,
        max_epochs=2,
    )
    assert_extra_columns_preserved(plan_df, ["size", "target", "copies"])
    sizes, rows = Counter(), plan_df.collect()
    for _, text, source in ROWS:
        sizes[source] += len(split_words(text))
    assert len(rows) == len(ROWS)
    for source, target in reference_targets(sizes, budget_share, 2).items():
        source_rows = [row for row in rows if row.source == source]
        for row in source_rows:
            assert (row.size, row.source_size) == (
                len(split_words(row.text)),
                sizes[source],
            )
            assert row.target == pytest.approx(float(target)) and 0 <= row.copies <= 2
        copies = [row.copies for row in source_rows if row.size] or [0]
        assert max(copies) - min(copies) <= 1
        shortfall = float(target) - sum(row.size * row.copies for row in source_rows)
        skipped_sizes = [row.size for row in source_rows if row.copies == min(copies)]
        assert -1e-6 <= shortfall <= max(skipped_sizes)
        assert source == "b" or shortfall <= 0.02 * sizes[source]


def test_meets_targets_despite_large_documents_and_duplicate_rows(spark):
    rows = [(n, "word " * (5 + n % 7), f"source {n % 12}") for n in range(480)]
    rows += [(1000 + n, "word " * 400, f"source {n}") for n in range(6)]
    rows += [(1000 + n, "word " * 10, f"source {n}") for n in range(6, 12)] * 40
    docs_df = documents(spark, rows, SCHEMA)
    sampled_words = Counter()
    for row in plan_mix(
        docs_df, assign_round_robin_weights(docs_df, [1]), budget_share=0.8
    ).collect():
        sampled_words[row.source, row.target] += row.size * row.copies
    assert len(sampled_words) == 12
    assert all(
        0.98 * target <= n_words <= target
        for (_, target), n_words in sampled_words.items()
    )


def test_mix_repeats_rows_as_planned_regardless_of_partitioning(spark, limits):
    docs_df = documents(spark, ROWS, SCHEMA)
    weights_df = assign_round_robin_weights(docs_df, (5, 2, 1))
    plan_rows = plan_mix(docs_df, weights_df, 0.4, 2).collect()
    mixed_df = mix_sources(docs_df.repartition(5), weights_df, 0.4, 2)
    assert_extra_columns_preserved(mixed_df)
    expected = [
        (row.doc_id, epoch + 1) for row in plan_rows for epoch in range(row.copies)
    ]
    assert_same_rows(mixed_df.select("doc_id", "epoch"), expected)


def test_sources_without_positive_weight_are_not_sampled(spark):
    docs_df = documents(
        spark, [(n, "two words", source) for n, source in enumerate("abcde")], SCHEMA
    )
    weights = [
        ("a", 1.0),
        ("a", 1.0),
        ("b", 0.0),
        ("c", None),
        ("d", float("nan")),
        ("z", 9.0),
    ]
    plan_df = plan_mix(
        docs_df, frame(spark, weights, "source string, weight double"), 1, 3
    )
    assert_same_rows(plan_df.select("source", "copies"), zip("abcde", (3, 0, 0, 0, 0)))


def test_empty_table(spark):
    docs_df = documents(spark, [], SCHEMA)
    assert (
        mix_sources(docs_df, assign_round_robin_weights(docs_df, (5, 2, 1))).count()
        == 0
    )
