"""Incremental secret scanning of all file versions, once per distinct blob and rule.

Blobs are keyed by the SHA-256 of their content, and rules by a hash of their definition. A ledger
table stores the findings for every (blob, rule) pair scanned so far, so later runs scan only new
blobs, and rescan old ones only with new or changed rules. The ledger records the locations of
secrets, never their values. Implemented entirely with DataFrame functions.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    inline,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from molspark.functions.batches import prevent_filter_pushdown
from molspark.llm.frames import Annotator, text_or_empty
from molspark.operators.joins import prefilter_by_keys
from molspark.runtime import MaterializedFrame, materialize, stage
from molspark.sources.stored_table import StoredTable

_FINDINGS_TYPE = "array<struct<start:bigint,end:bigint>>"


@dataclass(frozen=True)
class SecretRule:
    """A Java regex that must not match the empty string. Finds leftmost, non-overlapping matches,
    then drops those whose capture ``group`` is shorter than ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


# General-purpose secret patterns.
GENERIC_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", "[0-9a-f]{32,}"),
)
_KEY_LABEL = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
# Inside a JSON string, a key's line breaks are backslash-escaped.
_KEY_BREAK = r"(?:\s|\\[rn]){1,80}+"
_KEY_HEADERS = rf"(?:{_KEY_BREAK}[A-Za-z-]{{1,40}}: [^\r\n\\]{{0,200}}+){{0,8}}+"
# Match a key through its END line or, if it is truncated, through the Base64 lines that follow.
_COMPLETE_KEY_BODY = rf"[A-Za-z0-9+/=\\\s]*+-----END {_KEY_LABEL}"
_TRUNCATED_KEY_BODY = rf"(?:{_KEY_BREAK}[A-Za-z0-9+/=]{{16,}}+)*+"
# Published key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        f"-----BEGIN {_KEY_LABEL}{_KEY_HEADERS}(?:{_COMPLETE_KEY_BODY}|{_TRUNCATED_KEY_BODY})",
    ),
    SecretRule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_login", r"://[^\s/:@]++:[^\s/@]++@"),
)
DEFAULT_RULES = GENERIC_RULES + FORMAT_RULES


def scan_for_secrets(
    versions: DataFrame, ledger_path: str, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Update the ledger and return each row with its ``blob_id`` and ``findings``.

    ``versions`` has a ``text`` column, which is dropped from the result, and any identifying
    columns, such as a path and commit or a ``doc_id``. These may be null or duplicated. A finding
    has ``kind``, ``start`` and exclusive ``end`` in code points; findings are sorted by start, then
    by the order of ``rules``. Null and empty texts share one blob with no findings. An interrupted
    run leaves the ledger unchanged.
    """
    rules = list(dict.fromkeys(rules))
    if not rules:
        raise ValueError("there must be at least one rule")
    ledger = StoredTable(
        versions.sparkSession, ledger_path, key=["blob_id", "rule_version"]
    )
    blob_id = sha2(text_or_empty(), 256)
    blob_refs = materialize(versions.withColumn("blob_id", blob_id).drop("text"))

    unscanned = _find_unscanned_blobs(blob_refs, ledger, rules)
    if unscanned.n_rows or not ledger.exists:
        texts = versions.select(
            prevent_filter_pushdown(blob_id).alias("blob_id"), "text"
        )
        blobs = prefilter_by_keys(texts, unscanned, ["blob_id"]).dropDuplicates(
            ["blob_id"]
        )
        ledger.append(_scan_blobs(blobs.join(unscanned.frame, "blob_id"), rules))

    annotator = Annotator(blob_refs)
    blob_findings = _findings_per_blob(ledger.read(), rules)
    (findings,) = annotator.look_up([col("blob_id")], blob_findings)
    empty_findings = array().cast(blob_findings.schema["findings"].dataType)
    return annotator.finish(findings=coalesce(findings, empty_findings))


def _find_unscanned_blobs(
    blob_refs: DataFrame, ledger: StoredTable, rules: Sequence[SecretRule]
) -> MaterializedFrame:
    """Return the blobs that still need scanning, with their pending rule versions in ``due``."""
    blobs = blob_refs.select("blob_id").distinct()
    pending_rules = lit([rule.version for rule in rules])
    if ledger.exists:
        scanned = (
            ledger.read()
            .groupBy("blob_id")
            .agg(collect_set("rule_version").alias("seen"))
        )
        blobs = blobs.join(scanned, "blob_id", "left")
        pending_rules = coalesce(array_except(pending_rules, "seen"), pending_rules)
    return stage(
        blobs.select("blob_id", pending_rules.alias("due")).where(size("due") > 0)
    )


def _scan_blobs(blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan blobs and return ledger rows. No shuffle, as the blobs are already partitioned by id."""
    scan_exprs = [
        when(
            array_contains("due", rule.version),
            struct(
                lit(rule.version).alias("rule_version"),
                _find_match_spans(rule).alias("matches"),
            ),
        )
        for rule in rules
    ]
    matches = (
        blobs.select("blob_id", inline(array(*scan_exprs)))
        .where(col("rule_version").isNotNull())
        .select(
            "blob_id", "rule_version", posexplode_outer("matches").alias("nth", "match")
        )
    )
    cumulative_window = Window.partitionBy("blob_id", "rule_version").orderBy("nth")
    with_offsets = matches.withColumn(
        "end", F.sum("match.advance").over(cumulative_window)
    )
    finding = struct((col("end") - col("match.length")).alias("start"), "end")
    findings = sort_array(collect_list(when(col("match.passes"), finding)))
    return with_offsets.groupBy("blob_id", "rule_version").agg(
        findings.cast(_FINDINGS_TYPE).alias("findings")
    )


def _find_match_spans(rule: SecretRule) -> Column:
    """Measure each match and the gap before it, to derive offsets that Spark does not expose."""
    text, pattern = col("text"), lit(rule.pattern)
    segments = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.group).alias("value"),
    )

    def measure_segment(segment: Column) -> Column:
        return struct(
            length(segment["match"]).alias("length"),
            (length(segment["gap"]) + length(segment["match"])).alias("advance"),
            (length(segment["value"]) >= rule.min_length).alias("passes"),
        )

    return when(text.rlike(rule.pattern), transform(segments, measure_segment))


def _findings_per_blob(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    rule_rank = array_position(
        lit([rule.version for rule in rules]), col("rule_version")
    )
    findings = ledger.select(
        "blob_id", rule_rank.cast("int").alias("rank"), inline("findings")
    )
    kinds = lit([rule.kind for rule in rules])

    def resolve_kind(finding: Column) -> Column:
        kind = element_at(kinds, finding["rank"])
        return struct(
            kind.alias("kind"),
            finding["start"].alias("start"),
            finding["end"].alias("end"),
        )

    sorted_findings = sort_array(collect_list(struct("start", "rank", "end")))
    active_findings = findings.where(col("rank") > 0)
    return active_findings.groupBy("blob_id").agg(
        transform(sorted_findings, resolve_kind).alias("findings")
    )
