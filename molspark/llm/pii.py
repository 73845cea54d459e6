"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Strict regexes with validation, such as checksums, produce the high-confidence spans. A
character-level tagger scans the full text and adds what they miss, such as national phone numbers,
shorter card numbers and obfuscated addresses. Documents are processed independently, so no shuffle
is needed.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, size, when

from molspark.functions.batches import Batches, prevent_filter_pushdown, map_batches
from molspark.functions.keys import ColumnOrName
from molspark.kernels.arrays import (
    to_list_array,
    expand_counts,
    flatten_bytes,
    splitmix64,
    counts_to_offsets,
)
from molspark.llm import pii_variants, tagger, text
from molspark.llm.frames import Annotator
from molspark.llm.tagger import Tagger
from molspark.llm.training import bounded_sample

KINDS = ("email", "ip", "card", "phone")
_SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint,certain:boolean>>"
_WINDOWS_PER_DOCUMENT = 4
_N_VARIANTS = 12_000
_PATTERN_BYTES = text.byte_class("[0-9@]")


def _extract_digits(value: bytes) -> list[int]:
    return [byte - ord("0") for byte in value if byte in b"0123456789"]


def _is_email(value: bytes) -> bool:
    return b"@" in value


def _is_ip(value: bytes) -> bool:
    parts = [part.lstrip(b"0") for part in re.findall(rb"[0-9]+", value)]
    return len(parts) == 4 and all(
        len(part) <= 3 and int(b"0" + part) <= 255 for part in parts
    )


def _is_card(value: bytes, fewest_digits: int = 16) -> bool:
    digits = _extract_digits(value)
    return (
        fewest_digits <= len(digits) <= 19 and pii_variants.luhn_sum(digits) % 10 == 0
    )


def _is_phone(value: bytes) -> bool:
    return 8 <= len(_extract_digits(value)) <= 15


# A (regex, validator) pair for each kind. The first two regexes avoid rescanning long runs of
# letters or digits: the email regex also matches without a domain, which its validator rejects.
_PATTERNS = (
    (re.compile(rb"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)?"), _is_email),
    (re.compile(rb"[0-9](?<![0-9]{2})[0-9]*+(\.[0-9]++){3}"), _is_ip),
    (re.compile(rb"[0-9](?:[ -]?[0-9])+"), _is_card),
    (re.compile(rb"\+[0-9][ ().0-9-]+[0-9]"), _is_phone),
)
# The tagger cannot compute checksums, so its spans are validated too. This rejects false positives
# such as order numbers tagged as cards.
_TAGGED_SPAN_VALIDATORS = (
    re.compile(rb".(@|\Wat\W).{4}").search,
    _is_ip,
    partial(_is_card, fewest_digits=13),
    _is_phone,
)


def pattern_spans(column: ColumnOrName) -> Column:
    """Return regex spans only: each kind's leftmost non-overlapping matches that are valid."""
    return text.make_text_udf("pattern_spans", _detect_pii_spans, _SPANS_TYPE)(column)


def fit_pii_tagger(
    docs: DataFrame,
    spans: Column | None = None,
    max_training_rows: int = 2_000,
    hidden: int = 8,
    n_steps: int = 500,
    seed: int = 0,
) -> Tagger:
    """Train a tagger on a few windows from each of at most ``max_training_rows`` documents.

    ``spans`` holds a document's labelled spans as an array of ``kind``, ``start`` and ``end``, and
    defaults to the regex matches. The windows are augmented with synthetic values from
    ``pii_variants``. If ``docs`` is empty, the tagger is trained on synthetic values only.
    """
    sample = bounded_sample(docs, ["doc_id", "text"], max_training_rows, seed)
    labelled = sample.select(
        "text", (pattern_spans("text") if spans is None else spans).alias("spans")
    )
    window_table = (
        map_batches(labelled, _training_windows, "window binary")
        .toArrow()
        .sort_by("window")
    )
    padding_window = np.repeat([[[tagger.PADDING], [0]]], tagger.WINDOW, axis=2).astype(
        np.uint8
    )
    windows = np.concatenate(
        [
            padding_window,
            flatten_bytes(window_table["window"])[0].reshape(-1, 2, tagger.WINDOW),
        ]
    )
    model = tagger.init_tagger(len(KINDS) + 1, hidden, n_dimensions=7, seed=seed)
    tagger.train(model, _augment_examples(windows, seed), n_steps)
    return model


def find_pii(docs: DataFrame, model: Tagger) -> DataFrame:
    """Add ``pii_spans`` and ``masked_text``, which replaces spans with tags such as ``[EMAIL]``.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``certain``
    flag that is true for regex matches. Spans are sorted in ``KINDS`` order, then by start. Tagger
    spans never overlap other spans. Rows are processed independently. Null and empty texts have no
    spans and are left unchanged.
    """
    annotator = Annotator(docs)
    detect_udf = text.make_text_udf(
        "find_pii", partial(_detect_pii_spans, model=model), _SPANS_TYPE
    )
    spans = annotator.compute(prevent_filter_pushdown(detect_udf("text")))
    text_with_pii = when(size(spans) > 0, col("text"))
    masked = text.make_text_udf("mask_pii", _mask_spans, "string")(text_with_pii, spans)
    return annotator.finish(pii_spans=spans, masked_text=coalesce(masked, col("text")))


def _detect_pii_spans(texts: pa.Array, model: Tagger | None = None) -> pa.ListArray:
    symbols, offsets = tagger.encode(texts)
    raw = symbols.tobytes()
    spans = np.array(list(_find_regex_matches(raw, offsets)), np.int64).reshape(-1, 3)
    n_regex_spans = len(spans)
    if model is not None:
        start, end, label = model.find_spans(symbols, offsets)
        n_started = np.searchsorted(np.sort(spans[:, 0]), end)
        n_ended = np.searchsorted(np.sort(spans[:, 1]), start, "right")
        candidates = zip(label, text.iter_slices(raw, start, end))
        is_valid = np.fromiter(
            (_TAGGED_SPAN_VALIDATORS[tag - 1](value) for tag, value in candidates), bool
        )
        keep_mask = (n_started == n_ended) & is_valid
        spans = np.concatenate(
            [spans, np.stack([start, end, label - 1], axis=1)[keep_mask]]
        )
    row = np.searchsorted(offsets, spans[:, 0], "right") - 1
    order = np.lexsort((spans[:, 0], spans[:, 2], row))
    (start, end, kind), row = spans[order].T, row[order]
    span_structs = text.to_struct_array(
        kind=pa.array(KINDS).take(kind),
        start=start - offsets[row],
        end=end - offsets[row],
        certain=order < n_regex_spans,
    )
    return to_list_array(row, span_structs, len(texts))


def _find_regex_matches(
    raw: bytes, offsets: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, kind) for each valid match. Rows with no digit or @ cannot match."""
    is_digit_or_at = np.frombuffer(raw.translate(_PATTERN_BYTES), bool)
    for row in np.flatnonzero(np.logical_or.reduceat(is_digit_or_at, offsets[:-1])):
        start, end = offsets[row : row + 2]
        for kind, (pattern, is_valid) in enumerate(_PATTERNS):
            if KINDS[kind] != "email" or raw.find(b"@", start, end) >= 0:
                matches = pattern.finditer(raw, start, end)
                yield from (
                    (*match.span(), kind) for match in matches if is_valid(match[0])
                )


def _mask_spans(texts: pa.Array, spans: pa.ListArray) -> pa.Array:
    def mask_text(doc: str, doc_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in sorted(doc_spans, key=lambda span: (span["start"], -span["end"])):
            if span["start"] >= cursor:
                parts += [doc[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join(parts) + doc[cursor:]

    pairs = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        [doc and mask_text(doc, doc_spans) for doc, doc_spans in pairs], pa.string()
    )


def _training_windows(batches: Batches) -> Batches:
    """Yield windows of symbols and labels at each text's first spans and pseudorandom offsets."""
    for block in text.split_into_blocks(batches):
        symbols, offsets = tagger.encode(block["text"])
        spans = block["spans"].flatten()
        span_row = pc.list_parent_indices(block["spans"]).to_numpy()
        start, end = (spans.field(name).to_numpy() for name in ("start", "end"))
        kind = (
            pc.index_in(spans.field("kind"), pa.array(KINDS)).fill_null(-1).to_numpy()
        )
        labels = np.zeros_like(symbols)
        span, local_idx = expand_counts(end - start)
        labels[(offsets[span_row] + start)[span] + local_idx] = kind[span] + 1

        n_spans = np.bincount(span_row, minlength=len(block))
        sizes = np.diff(offsets)
        row, local_idx = expand_counts(np.full(len(block), _WINDOWS_PER_DOCUMENT))
        anchors = (
            splitmix64(sizes[row] * _WINDOWS_PER_DOCUMENT + local_idx).view(np.int64)
            % sizes[row]
        )
        at_span = local_idx < np.minimum(n_spans[row], _WINDOWS_PER_DOCUMENT - 1)
        anchors[at_span] = start[(counts_to_offsets(n_spans)[row] + local_idx)[at_span]]
        positions = tagger.window_positions(offsets, row, anchors)
        windows = np.stack([symbols[positions], labels[positions]], axis=1)
        yield pa.record_batch({"window": [window.tobytes() for window in windows]})


def _augment_examples(windows: np.ndarray, seed: int) -> tagger.ExampleSampler:
    """Return a sampler of training windows that injects a synthetic value into most of them."""
    rng = random.Random(seed)
    pii_formats = [
        (KINDS.index(kind) + 1, formats)
        for kind, formats in pii_variants.FORMATS.items()
    ]
    labelled_formats = list(
        chain(pii_formats, [(0, pii_variants.HARD_NEGATIVE_FORMATS)] * 3)
    )

    def generate_variant() -> np.ndarray:
        label, formats = rng.choice(labelled_formats)
        value = pii_variants.generate_synthetic_value(rng.choice(formats), rng)
        prefix = rng.choice([" "] * 6 + ["\n", ": ", ". ", " <"])
        suffix = rng.choice([" "] * 6 + ["\n", ". ", ", ", ".\n", "!! ", "> ", "* "])
        labels = [0] * len(prefix) + [label] * len(value) + [0] * len(suffix)
        return np.array([list(f"{prefix}{value}{suffix}".encode()), labels], np.uint8)

    variants = [generate_variant() for _ in range(_N_VARIANTS)]

    def sample_batch(n_windows: int, width: int) -> tuple[np.ndarray, np.ndarray]:
        batch = windows[rng.choices(range(len(windows)), k=n_windows), :, :width]
        for window, variant in zip(
            batch[n_windows // 4 :], rng.choices(variants, k=n_windows)
        ):
            if variant.shape[1] <= width and not window[1].any():
                start = rng.randint(0, width - variant.shape[1])
                window[:, start : start + variant.shape[1]] = variant
        return batch[:, 0], batch[:, 1].astype(np.intp)

    return sample_batch
