"""Tests for PII detection. All addresses and numbers are synthetic."""

import random
import re

import numpy as np
import pytest

from molspark.llm import crf, pii_variants, tagger
from molspark.llm.pii import find_pii, fit_pii_tagger
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_junk_text,
    make_edge_case_documents,
    make_prose,
)
from tests.support import assert_same_rows, to_tuples


def passes_luhn(digits):
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0


def plain_spans(text):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }
    for kind, pattern in patterns.items():
        for match in (
            re.finditer(pattern, text) if re.search("[0-9@]", text or "") else ()
        ):
            digits = re.findall("[0-9]", match[0])
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 16 <= len(digits) <= 19 and passes_luhn(digits))
                or (kind == "phone" and 8 <= len(digits) <= 15)
            ):
                yield (kind, *match.span())


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, make_prose(n) if n % 8 else make_junk_text(n // 8)) for n in range(300)]
    return fit_pii_tagger(
        documents(
            spark, [*rows, (300, "to a.b@example.org"), *make_edge_case_documents()]
        )
    )


def collect_spans(spark, model, rows):
    results = to_tuples(
        find_pii(documents(spark, rows), model).select("doc_id", "pii_spans")
    )
    return [
        (doc_id, [tuple(span.values()) for span in spans]) for doc_id, spans in results
    ]


def test_rule_based_spans_match_reference_regexes(spark, model):
    rng = random.Random(0)
    fragments = [
        *"a@.+- _é(0",
        "1.2",
        "255.",
        "256",
        "x@y.z",
        "4111 1111 1111 1111",
        "+44 20 ",
        "0001.",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=25))) for n in range(1500)
    ] + make_edge_case_documents()
    rule_spans = [
        (doc_id, [span[:3] for span in spans if span[3]])
        for doc_id, spans in collect_spans(spark, model, rows)
    ]
    assert len({span[0] for _, spans in rule_spans for span in spans}) == 4
    assert_same_rows(
        rule_spans, [(doc_id, list(plain_spans(text))) for doc_id, text in rows]
    )


def test_long_character_runs_take_linear_time(spark, model):
    rows = [
        (1, "a" * 500_000 + " @"),
        (2, "7" * 500_000 + ".1.1"),
        (3, "0" * 9_000 + ".1.1.1"),
    ]
    rule_span_counts = [
        (n, sum(span[3] for span in spans))
        for n, spans in collect_spans(spark, model, rows)
    ]
    assert_same_rows(rule_span_counts, [(1, 0), (2, 0), (3, 1)])


def test_detects_unseen_values_at_any_window_offset(spark, model):
    rng, rows, expected = random.Random(99), [], {}
    for n in range(2 * tagger.CORE):
        kind = rng.choice(list(pii_variants.FORMATS))
        value = pii_variants.generate_synthetic_value(
            rng.choice(pii_variants.FORMATS[kind]), rng
        )
        rows.append(
            (n, f"{make_prose(5000 + n)[: 20 + n]} {value} {make_prose(6000 + n)}")
        )
        expected[n] = [(kind, 21 + n, 21 + n + len(value))]
    predictions = [
        (n, spans)
        for n, spans in collect_spans(spark, model, rows)
        if not any(s[3] for s in spans)
    ]
    exact_matches = [
        [span[:3] for span in spans] == expected[n] for n, spans in predictions
    ]
    assert len(exact_matches) > 100 and np.mean(exact_matches) >= 0.85


def test_low_false_positive_rate_on_clean_documents(spark, model):
    non_pii = [
        "in 1984",
        "on 2021-03-04",
        "Version 2.0.",
        "for $1,299.00",
        "at 12:30",
        "",
    ]
    non_pii += ["order 4111111111111112", "build 1.2.300.4"]
    rows = [
        (n, f"{make_prose(7000 + n)} {non_pii[n % 8]} {make_prose(8000 + n)}")
        for n in range(300)
    ]
    assert sum(bool(spans) for _, spans in collect_spans(spark, model, rows)) <= 3


def test_masking(spark, model):
    rows = [
        (1, "Zoë: zoe@example.com, 192.0.2.1"),
        (2, None),
        (3, ""),
        (4, "a@192.0.2.1 ok"),
    ]
    result_df = find_pii(documents(spark, rows), model)
    assert_extra_columns_preserved(result_df)
    expected = [(1, "Zoë: [EMAIL], [IP]"), (2, None), (3, ""), (4, "[EMAIL] ok")]
    assert_same_rows(result_df.select("doc_id", "masked_text"), expected)


def test_batched_viterbi_matches_concatenated_decoding():
    rng = np.random.default_rng(5)
    emissions = rng.normal(size=(30, 5, 40))
    transitions = rng.normal(size=(5, 5))
    concatenated = emissions.transpose(2, 0, 1).reshape(-1, 5)
    expected = crf.viterbi(concatenated, transitions, np.arange(41) * 30)
    assert np.array_equal(
        crf.viterbi_batched(emissions, transitions).T.ravel(), expected
    )


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    initial_network = tagger.init_tagger(n_labels=3, hidden=2, n_dimensions=2, seed=0)
    network = tagger.Tagger(
        *(weights.astype(float) for weights in vars(initial_network).values())
    )
    windows = rng.integers(3, size=(2, 5))
    labels = rng.integers(3, size=(2, 5))

    def compute_loss():
        total = 0.0
        for scores, path in zip(network.emissions(windows).transpose(2, 0, 1), labels):
            forward = np.exp(scores[0])
            for step_scores in scores[1:]:
                forward = forward @ np.exp(network.transitions) * np.exp(step_scores)
            total += np.log(forward.sum()) - scores[range(5), path].sum()
            total -= network.transitions[path[:-1], path[1:]].sum()
        return total

    for weights, gradient in zip(
        vars(network).values(), network.gradients(windows, labels)
    ):
        for index in list(np.ndindex(weights.shape))[:80]:
            base_loss = compute_loss()
            weights[index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-3
            )


def test_empty_table(spark):
    empty_df = documents(spark, [])
    assert find_pii(empty_df, fit_pii_tagger(empty_df, n_steps=2)).count() == 0


def test_only_null_texts(spark, model):
    assert collect_spans(spark, model, [(1, None)]) == [(1, [])]
