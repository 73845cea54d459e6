"""Document quality filtering based on count heuristics and content share.

A linear-chain conditional random field (CRF) labels each line as content or boilerplate from the
line's features and its neighbours' labels. Documents are processed independently, so no shuffle is
needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, split, try_divide, zeroifnull

from molspark.functions.batches import prevent_filter_pushdown
from molspark.kernels.arrays import (
    to_list_array,
    factorize_hashes,
    splitmix64,
    counts_to_offsets,
)
from molspark.llm import crf, text
from molspark.llm.frames import Annotator, text_or_empty
from molspark.llm.training import collect_labelled_examples, minimise_with_adam
from molspark.models.fitting import ArrayModel

_N_LINE_FEATURES = 11
_WORD_BUCKETS = 1 << 12
# Added to the denominator of character ratios, so that short lines such as "No." do not get a high
# uppercase ratio.
_SMOOTHING = 10
# In training, a line counts as boilerplate if it appears in at least this many sampled documents.
_RECURRENCES = 4
_PASSAGE_LINES, _PAGE_LINES = 3, 24
_N_STEPS, _RATE = 80, 0.3
_MEASURE_PENALTY, _WORD_PENALTY = 0.02, 3.0
_LINES_TYPE = (
    "array<struct<measures:array<float>,words:array<int>,hash:bigint,size:bigint>>"
)
_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class LineModel(ArrayModel):
    """CRF that labels lines as content (0) or boilerplate (1).

    The boilerplate emission score uses a line's numeric features and hashed first and last words.
    """

    by_measure: np.ndarray
    by_word: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray, words: np.ndarray) -> np.ndarray:
        score = (features * self.by_measure).sum(axis=1) + self.by_word[words].sum(
            axis=1
        )
        return np.stack([np.zeros_like(score), score], axis=1)


def fit_line_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = 2_000, seed: int = 0
) -> LineModel:
    """Fit the line classifier on at most ``max_training_rows`` rows of ``labels(doc_id, label)``.

    All lines of a low-quality document (label 0) are weakly labelled as boilerplate. So are lines
    that a high-quality document shares with several others, unless they make up most of it, in
    which case it is treated as a duplicate. Passages from these documents are mixed into synthetic
    pages so that the model learns label transitions within a text. With no training examples, the
    model labels every line as content.
    """
    extract_lines_udf = text.make_text_udf(
        "describe_lines", _extract_training_lines, _LINES_TYPE
    )
    examples, is_positive = collect_labelled_examples(
        docs, labels, extract_lines_udf("text"), max_training_rows, seed
    )
    model = LineModel(
        np.zeros(_N_LINE_FEATURES), np.zeros(2 * _WORD_BUCKETS), np.zeros((2, 2))
    )
    if len(is_positive) == 0:
        return model
    features, words, hashes, sizes = examples.flatten().flatten()
    features = features.flatten().to_numpy().reshape(-1, _N_LINE_FEATURES)
    words = words.flatten().to_numpy().reshape(-1, 2)
    offsets = counts_to_offsets(examples.value_lengths().to_numpy())
    line_labels = _weak_labels(
        is_positive, offsets, hashes.to_numpy().view(np.uint64), sizes.to_numpy()
    )
    order, offsets = _build_synthetic_pages(len(line_labels), seed)
    features, words, line_labels = features[order], words[order], line_labels[order]

    def compute_gradients() -> list[np.ndarray]:
        emissions = model.emissions(features, words)
        grad_emissions, grad_transitions = crf.loss_gradients(
            emissions, model.transitions, offsets, line_labels
        )
        grad_words = np.bincount(
            words.ravel(), grad_emissions[:, 1].repeat(2), len(model.by_word)
        )
        return [
            grad_emissions[:, 1] @ features + _MEASURE_PENALTY * model.by_measure,
            grad_words + _WORD_PENALTY * model.by_word,
            grad_transitions + model.transitions,
        ]

    minimise_with_adam(
        [model.by_measure, model.by_word, model.transitions],
        compute_gradients,
        _N_STEPS,
        _RATE,
    )
    return model


def apply_quality_rules(
    docs: DataFrame,
    model: LineModel,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_content_share: float = 0.5,
) -> DataFrame:
    """Add count metrics, line labels and pass/fail flags.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with at least
    one word that duplicate an earlier line) and ``n_repeat_words`` (words in a trigram that occurs
    more than once in the text). ``base_failed`` flags too few words or too many repeated words.
    ``boilerplate`` has one flag per line, ``content`` is the text without the flagged lines, and
    ``content_share`` is its fraction of the word characters. ``kept`` is true if a row passes the
    count thresholds and has enough content.

    Rows are processed independently. A null or empty text has zero counts and content share, and
    ``kept`` is false.
    """
    fields = ",".join(f"{name}:bigint" for name in (*_COUNT_COLUMNS, "content_chars"))
    metrics_udf = text.make_text_udf(
        "label_lines",
        partial(_compute_quality_metrics, model=model),
        f"struct<{fields},boilerplate:array<boolean>>",
    )
    annotator = Annotator(docs)
    metrics = annotator.compute(prevent_filter_pushdown(metrics_udf("text")))
    n_words = metrics["n_words"]
    is_boilerplate = metrics["boilerplate"]
    base_failed = (n_words < min_words) | (
        100 * metrics["n_repeat_words"] > max_repeat_percent * n_words
    )
    content_share = zeroifnull(
        try_divide(metrics["content_chars"], metrics["word_chars"])
    )
    content_lines = F.filter(
        split(text_or_empty(), "\n"), lambda _, line_idx: ~is_boilerplate[line_idx]
    )
    return annotator.finish(
        **{name: metrics[name] for name in _COUNT_COLUMNS},
        base_failed=base_failed,
        boilerplate=is_boilerplate,
        content=array_join(content_lines, "\n"),
        content_share=content_share,
        kept=~base_failed & (n_words > 0) & (content_share >= min_content_share),
    )


class _LineStatistics:
    """Per-line counts and features for a block of texts."""

    def __init__(self, texts: pa.Array):
        block = text.TextBlock(texts)
        self.spans, words = block.lines(), block.words()
        count = partial(block.count, starts=self.spans.start)
        word_hashes = block.hashes(words)
        self.hashes = block.hashes(self.spans)
        word_offsets = np.searchsorted(
            words.start, np.append(self.spans.start, len(block.raw))
        )
        n_words = np.diff(word_offsets)
        _, first_occurrences = np.unique(
            self.hashes + splitmix64(self.spans.row), return_index=True
        )
        is_duplicate = n_words > 0
        is_duplicate[first_occurrences] = False
        n_repeated = np.diff(
            counts_to_offsets(_in_repeated_window(words, word_hashes))[word_offsets]
        )
        self.sizes = count(text.WORD_CHARACTERS)
        n_symbols = count(text.SYMBOLS)
        self.counts = dict(
            zip(
                _COUNT_COLUMNS,
                (n_words, self.sizes, n_symbols, is_duplicate, n_repeated),
            )
        )

        # Lines without words use index -1, which selects an appended zero sentinel.
        boundary_words = np.where(
            n_words > 0, [word_offsets[:-1], word_offsets[1:] - 1], -1
        ).T
        buckets = np.append(
            word_hashes % np.uint64(_WORD_BUCKETS), np.uint64(0)
        ).astype(np.int32)
        self.words = buckets[boundary_words] + np.array([0, _WORD_BUCKETS], np.int32)
        last_byte = np.append(block.data[words.end - 1], 0)[boundary_words[:, 1]]
        char_class_counts = (
            count(text.CAPITALS),
            count(text.DIGITS),
            count(text.PUNCTUATION),
            n_symbols,
        )
        features = [
            np.ones(len(n_words)),
            *(3 * n_chars / (self.sizes + _SMOOTHING) for n_chars in char_class_counts),
            2 * n_repeated / (n_words + 1),
            np.minimum(self.sizes / (n_words + 1) / 10, 2),
            np.minimum(np.log2(n_words + 1) / 6, 1),
            np.isin(last_byte, list(b".?\"'")),
            n_words == 0,
            is_duplicate,
        ]
        self.measures = np.stack(features, axis=1, dtype=np.float32)


def _in_repeated_window(words: text.Spans, hashes: np.ndarray) -> np.ndarray:
    starts = words.window_starts(3)
    trigram_ids, _ = factorize_hashes(
        splitmix64(
            text.rolling_hashes(hashes, 3)[starts] + splitmix64(words.row[starts])
        )
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return is_repeated


def _compute_quality_metrics(texts: pa.Array, model: LineModel) -> pa.StructArray:
    lines = _LineStatistics(texts)
    offsets = lines.spans.offsets
    labels = crf.viterbi(
        model.emissions(lines.measures, lines.words), model.transitions, offsets
    )
    line_counts = lines.counts | {"content_chars": lines.sizes * (labels == 0)}
    return text.to_struct_array(
        **{
            name: np.diff(counts_to_offsets(counts)[offsets])
            for name, counts in line_counts.items()
        },
        boilerplate=to_list_array(lines.spans.row, labels == 1, len(texts)),
    )


def _extract_training_lines(texts: pa.Array) -> pa.ListArray:
    def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
        return to_list_array(
            np.arange(len(matrix)).repeat(matrix.shape[1]), matrix.ravel(), len(matrix)
        )

    lines = _LineStatistics(texts)
    line_structs = text.to_struct_array(
        measures=matrix_to_list_array(lines.measures),
        words=matrix_to_list_array(lines.words),
        hash=lines.hashes.view(np.int64),
        size=lines.sizes,
    )
    return to_list_array(lines.spans.row, line_structs, len(texts))


def _weak_labels(
    is_positive: np.ndarray, offsets: np.ndarray, hashes: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    row = np.arange(len(is_positive)).repeat(np.diff(offsets))
    line_ids, _ = factorize_hashes(hashes)
    doc_frequency = np.bincount(
        np.unique(line_ids * len(is_positive) + row) // len(is_positive)
    )
    is_recurring = (doc_frequency[line_ids] >= _RECURRENCES) & (sizes > 0)
    is_duplicate_doc = 2 * np.bincount(row, sizes * is_recurring) > np.bincount(
        row, sizes
    )
    return (~is_positive[row] | is_recurring & ~is_duplicate_doc[row]).astype(np.intp)


def _build_synthetic_pages(n_lines: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a line permutation that shuffles short passages, and the page offsets within it."""
    passage_ids = np.arange(n_lines) // _PASSAGE_LINES
    order = np.argsort(
        splitmix64(splitmix64(passage_ids) + np.uint64(seed)), kind="stable"
    )
    return order, np.append(np.arange(0, n_lines, _PAGE_LINES), n_lines)
