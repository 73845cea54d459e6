"""Check the reports on the sample corpus against reference implementations of the operators."""

from collections import Counter
from hashlib import sha256

import pytest

from molspark.llm import plans
from tests.llm.corpus import split_words
from tests.llm.test_line_templates import reference_removal as plain_line_removal
from tests.llm.test_mixing import reference_targets
from tests.llm.test_pii import plain_spans
from tests.llm.test_quality import reference_counts
from tests.llm.test_repeated_substrings import remove_repeats_brute_force
from tests.llm.test_secret_ledger import plain_findings
from tests.llm.test_simhash import hamming_distance, reference_simhash
from tests.support import assert_same_rows, to_tuples


@pytest.fixture(scope="module")
def texts(medium):
    return {row.doc_id: row.text for row in medium.rows("documents")}


def span_report(doc_id, spans, kinds):
    counts = Counter(kind for kind, _, _ in spans)
    serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    return (
        doc_id,
        *(counts[kind] for kind in kinds),
        sha256(serialized.encode()).hexdigest(),
    )


def test_source_mix(spark, medium, texts):
    source_by_id = {row.doc_id: row.source for row in medium.rows("documents")}
    sizes = Counter()
    sampled_words = Counter()
    rows = plans.source_mix(spark, medium.folder).collect()
    for row in rows:
        assert (
            row.size == len(split_words(texts[row.doc_id]))
            and row.taken <= 2 * row.size
        )
        sizes[source_by_id[row.doc_id]] += row.size
        sampled_words[source_by_id[row.doc_id]] += row.taken
    targets = reference_targets(sizes, 1.5, 2)
    for row in rows:
        assert row.target == pytest.approx(float(targets[source_by_id[row.doc_id]]))
        assert sampled_words[source_by_id[row.doc_id]] == pytest.approx(
            row.target, rel=0.02
        )


def test_simhash_groups(spark, medium, texts):
    simhashes = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    groups = []
    for doc_id, simhash in simhashes.items():
        matching_groups = [
            group
            for group in groups
            if any(hamming_distance(simhash, simhashes[n]) <= 2 for n in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {doc_id}.union(*matching_groups)
        ]
    expected = [
        (n, f"{simhashes[n] % 2**64:016x}", min(group), len(group))
        for group in groups
        for n in group
    ]
    assert_same_rows(plans.simhash_groups(spark, medium.folder), expected)


def test_rule_verdicts(spark, medium, texts):
    counts_df = plans.rule_verdicts(spark, medium.folder).drop("kept", "content_share")
    assert_same_rows(
        counts_df, [(doc_id, *reference_counts(text)) for doc_id, text in texts.items()]
    )


def test_substring_removals(spark, medium, texts):
    expected = []
    for doc_id, spans, retained_bytes in remove_repeats_brute_force(
        list(texts.items()), 100
    ):
        n_bytes = len((texts[doc_id] or "").encode())
        expected.append(
            (
                doc_id,
                n_bytes,
                n_bytes - len(retained_bytes),
                len(spans),
                sha256(retained_bytes).hexdigest(),
            )
        )
    assert_same_rows(plans.substring_removals(spark, medium.folder), expected)


@pytest.mark.parametrize(
    ("plan", "plain", "kinds"),
    [
        (plans.secret_findings, plain_findings, ["assign", "access", "hex"]),
        (plans.personal_data, plain_spans, ["email", "ip", "card", "phone"]),
    ],
)
def test_span_reports(spark, medium, texts, plan, plain, kinds):
    report = to_tuples(plan(spark, medium.folder))
    expected = [
        span_report(doc_id, list(plain(text)), kinds) for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:-1] for row in report], expected)
    assert (
        sum(bool(row[-1]) and not any(row[1:-2]) for row in report) <= len(texts) / 200
    )


def test_recurring_lines(spark, medium, texts):
    reference_rows = plain_line_removal(list(texts.items()), min_documents=5)
    expected = [
        (doc_id, len(dropped_lines), text)
        for doc_id, text, dropped_lines in reference_rows
    ]
    assert_same_rows(plans.recurring_lines(spark, medium.folder), expected)
