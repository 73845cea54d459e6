"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re

import pytest

from molspark.llm.secret_ledger import GENERIC_RULES, SecretRule, scan_for_secrets
from molspark.sources.stored_table import StoredTable
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    assert_no_python_udfs,
    documents,
    make_edge_case_documents,
)
from tests.support import Stopped, assert_same_rows, frame, stopping_at, to_tuples

VERSIONS_SCHEMA = "path string, revision int, text string"
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
REFERENCE_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)


def plain_findings(text):
    findings = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [(kind, start, end) for start, _, kind, end in findings]


def listed(df, *key_columns):
    rows = to_tuples(df.select(*key_columns, "findings"))
    return [
        (*key, [tuple(finding.values()) for finding in findings])
        for *key, findings in rows
    ]


def test_findings_match_reference_regexes(spark, tmp_path, limits):
    rng = random.Random(0)
    fragments = [
        "Token",
        "secret",
        "API_KEY",
        "paſſwd",
        ": ",
        "=",
        '"',
        " ",
        "😀",
        "AKIA",
        "0123456789ab",
    ]
    fragments += ["ABCDEFGH1234", "f" * 31, "\n"]
    rows = [(n, "".join(rng.choices(fragments, k=30))) for n in range(300)]
    rows += [(300, "token: secret: abcdefghij"), (301, "é passwd=12345678 " * 20_000)]
    rows += make_edge_case_documents()
    scanned_df = scan_for_secrets(
        documents(spark, rows), f"{tmp_path}/ledger", GENERIC_RULES
    )
    assert_extra_columns_preserved(scanned_df, ["findings"])
    assert_no_python_udfs(scanned_df)
    assert_same_rows(
        listed(scanned_df, "doc_id"), [(n, plain_findings(text)) for n, text in rows]
    )


def test_scans_only_new_content_rule_pairs_and_reports_every_path(spark, tmp_path):
    ledger_path = f"{tmp_path}/ledger"
    secret_text = "password = made-up-value"
    history = [("a", 1, secret_text), ("b", 1, secret_text), ("a", 2, "clean pin 1234")]

    def run_scan(rows, rules):
        findings = listed(
            scan_for_secrets(frame(spark, rows, VERSIONS_SCHEMA), ledger_path, rules),
            "path",
            "revision",
        )
        counts_df = (
            StoredTable(spark, ledger_path)
            .read("run")
            .groupBy("run")
            .count()
            .sort("run")
        )
        return findings, [row["count"] for row in counts_df.collect()]

    assert run_scan(history, GENERIC_RULES)[1] == [2 * 3]
    assert run_scan(history, GENERIC_RULES)[1] == [2 * 3]
    history += [("c", 3, secret_text), ("c", 4, "new")]
    with stopping_at("ledger"), pytest.raises(Stopped):
        run_scan(history, GENERIC_RULES)
    findings, rows_per_run = run_scan(
        history, [GENERIC_RULES[0], SecretRule("pin", r"pin \d+")]
    )
    assert rows_per_run == [2 * 3, 2 + 2]
    leaks = [
        (path, revision, [("assign", 0, 24)]) for path, revision in ("a1", "b1", "c3")
    ]
    expected = [(path, int(revision), spans) for path, revision, spans in leaks]
    assert_same_rows(findings, [*expected, ("a", 2, [("pin", 6, 14)]), ("c", 4, [])])


def test_detects_known_credential_formats(spark, tmp_path):
    examples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "0" * 12,
        "jwt": "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX",
        "url_login": "https://someone:made-up@example.com",
    }
    versions_df = frame(
        spark, [(kind, 1, text) for kind, text in examples.items()], VERSIONS_SCHEMA
    )
    findings_df = scan_for_secrets(versions_df, f"{tmp_path}/ledger").select(
        "path", "findings.kind"
    )
    assert_same_rows(findings_df, [(kind, [kind]) for kind in examples])


def test_private_key_span_includes_key_body(spark, tmp_path):
    begin_line, end_line = (
        f"-----{marker} RSA PRIVATE KEY-----" for marker in ("BEGIN", "END")
    )
    body_line = "MadeUp+/" * 8
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00"]
    keys = [
        "\n".join([begin_line, body_line, body_line, "Xy==", end_line]),
        "\r\n    ".join([begin_line, body_line, "Xy==", end_line]),
        "\\n".join([begin_line, body_line, "Xy==", end_line]),
        "\n".join([begin_line, *headers, "", body_line, end_line]),
        "\n".join([begin_line, body_line, body_line]),
        "\n".join([begin_line, *[body_line] * 30_000]),
        begin_line,
    ]
    rows = [(n, f"é {key}\nand some prose.") for n, key in enumerate(keys)]
    scanned_df = scan_for_secrets(documents(spark, rows), f"{tmp_path}/ledger")
    expected = [(n, [("private_key", 2, 2 + len(key))]) for n, key in enumerate(keys)]
    assert_same_rows(listed(scanned_df, "doc_id"), expected)


def test_empty_table(spark, tmp_path):
    assert scan_for_secrets(documents(spark, []), f"{tmp_path}/ledger").count() == 0
