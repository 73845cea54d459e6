"""Score document quality with a factorisation machine (Rendle, 2010).

Each document is encoded as a sparse vector of text statistics, hashed metadata values and hashed
words. Every feature has a linear weight and a short vector of latent factors, whose dot products
weight the pairwise feature interactions. The model is fitted on a bounded sample and then scores
the corpus without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, log2, pmod, xxhash64
from pyspark.sql.types import NumericType

from molspark.functions.batches import prevent_filter_pushdown
from molspark.kernels.arrays import to_list_array, counts_to_offsets
from molspark.llm import text
from molspark.llm.frames import Annotator
from molspark.llm.training import collect_labelled_examples, minimise_with_adam
from molspark.models.fitting import ArrayModel

_N_STATISTICS = 10
_METADATA_BUCKETS = 1 << 10
_WORD_BITS = 14
_WORD_FEATURE_OFFSET = _N_STATISTICS + _METADATA_BUCKETS
_N_FEATURES = _WORD_FEATURE_OFFSET + (1 << _WORD_BITS)
# Statistics are in [0, 1] before scaling, and a document's word features have unit L2 norm.
_STATISTIC_SCALE = 4.0
_VECTOR_TYPE = "array<struct<feature:int,value:float>>"

_N_STEPS, _STEP_ROWS, _RATE = 250, 96, 0.03
# Hashed features are numerous and sparse, so they get a stronger L2 penalty than the statistics.
_STATISTIC_PENALTY, _HASHED_PENALTY = 1e-4, 1e-2


@dataclass(frozen=True)
class QualityModel(ArrayModel):
    """Factorisation machine that predicts document quality.

    ``factors`` has one row per latent dimension; ``metadata`` lists the metadata feature columns.
    """

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    metadata: np.ndarray

    def probabilities(self, vectors: pa.ListArray) -> np.ndarray:
        return self._forward(*_unpack_sparse_vectors(vectors))[0]

    def gradients(self, vectors: pa.ListArray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to bias, weights and factors."""
        indices, values, counts = _unpack_sparse_vectors(vectors)
        probability, terms, sums = self._forward(indices, values, counts)
        error = (probability - labels) / len(labels)
        weighted_error = np.repeat(error, counts) * values
        other_sums = np.repeat(sums, counts, axis=1) - terms
        sum_by_feature = partial(np.bincount, indices, minlength=len(self.weights))
        grad_factors = np.stack(
            [sum_by_feature(weighted_error * row) for row in other_sums]
        )
        return [error.sum(keepdims=True), sum_by_feature(weighted_error), grad_factors]

    def _forward(
        self, indices: np.ndarray, values: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the probabilities, the factor terms and their per-document sums.

        Pairwise interactions are computed in linear time as ``(sum(terms)**2 - sum(terms**2)) / 2``.
        """
        sum_by_doc = partial(
            np.add.reduceat, indices=counts_to_offsets(counts)[:-1], axis=-1
        )
        terms = self.factors.take(indices, axis=1) * values
        sums = sum_by_doc(terms)
        interactions = 0.5 * (sums * sums - sum_by_doc(terms * terms)).sum(axis=0)
        logit = self.bias + sum_by_doc(self.weights[indices] * values) + interactions
        return 0.5 + 0.5 * np.tanh(logit / 2), terms, sums


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = 4,
    max_training_rows: int = 10_000,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to ``labels(doc_id, label)`` on at most ``max_training_rows`` labelled documents.

    ``metadata`` lists additional feature columns. Numeric columns are bucketed by order of
    magnitude, other columns are categorical, and null is its own category. Null labels are ignored
    and duplicate labels count as votes. With no training examples, every document gets the prior
    score of 0.8.
    """
    vectorise_udf = text.make_text_udf(
        "feature_vector", _build_feature_vectors, _VECTOR_TYPE
    )
    features = vectorise_udf("text", _metadata_features(docs, metadata))
    vectors, is_positive = collect_labelled_examples(
        docs, labels, features, max_training_rows, seed
    )
    model = QualityModel(
        bias=np.log([(is_positive.sum() + 4) / ((~is_positive).sum() + 1)]),
        weights=np.zeros(_N_FEATURES),
        factors=np.zeros((rank, _N_FEATURES)),
        metadata=np.array(metadata, str),
    )
    if len(is_positive):
        _train(model, vectors, is_positive, np.random.default_rng(seed))
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Each row is scored independently from its text and metadata, even if they are null or empty.
    """
    annotator = Annotator(docs)
    score = annotator.compute(_score(docs, model))
    return annotator.finish(score=score, predicted=(score >= threshold).cast("int"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return the rows that score at least ``threshold``, without adding columns."""
    annotator = Annotator(docs)
    return annotator.where(annotator.compute(_score(docs, model)) >= threshold)


def _score(docs: DataFrame, model: QualityModel) -> Column:
    def score_batch(texts: pa.Array, metadata: pa.ListArray) -> np.ndarray:
        return model.probabilities(_build_feature_vectors(texts, metadata))

    score_udf = text.make_text_udf("quality_score", score_batch, "double")
    return prevent_filter_pushdown(
        score_udf("text", _metadata_features(docs, model.metadata.tolist()))
    )


def _train(
    model: QualityModel,
    vectors: pa.ListArray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    penalty = np.where(
        np.arange(_N_FEATURES) < _N_STATISTICS, _STATISTIC_PENALTY, _HASHED_PENALTY
    )

    def compute_gradients() -> list[np.ndarray]:
        batch_idx = rng.integers(len(labels), size=_STEP_ROWS)
        grad_bias, grad_weights, grad_factors = model.gradients(
            vectors.take(batch_idx), labels[batch_idx]
        )
        return [
            grad_bias,
            grad_weights + penalty * model.weights,
            grad_factors + penalty * model.factors,
        ]

    model.factors[:] = rng.normal(0, 0.01, model.factors.shape)
    minimise_with_adam(
        [model.bias, model.weights, model.factors], compute_gradients, _N_STEPS, _RATE
    )


def _metadata_features(docs: DataFrame, columns: Sequence[str]) -> Column:
    def hash_column(name: str) -> Column:
        value = col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = floor(log2(F.abs(value.cast("double")) + 1))
        hashed = xxhash64(lit(name), value.cast("string"))
        return pmod(hashed, lit(_METADATA_BUCKETS)) + _N_STATISTICS

    return array(*map(hash_column, columns)).cast("array<int>")


def _build_feature_vectors(texts: pa.Array, metadata: pa.ListArray) -> pa.ListArray:
    n_rows, block = len(texts), text.TextBlock(texts)
    words = block.words()
    hashes = block.hashes(words)
    buckets = (hashes >> np.uint64(64 - _WORD_BITS)).view(np.int64)
    row_bucket_keys, counts = np.unique(
        words.row << _WORD_BITS | buckets, return_counts=True
    )
    word_row, bucket = np.divmod(row_bucket_keys, 1 << _WORD_BITS)
    statistics = _compute_text_statistics(
        block, words, hashes, np.bincount(word_row, minlength=n_rows)
    )

    statistic_row, statistic_idx = np.divmod(np.arange(statistics.size), _N_STATISTICS)
    metadata_row = np.repeat(np.arange(n_rows), metadata.value_lengths())
    row = np.concatenate([statistic_row, metadata_row, word_row])
    indices = np.concatenate(
        [statistic_idx, metadata.flatten(), bucket + _WORD_FEATURE_OFFSET],
        dtype=np.int32,
    )
    word_values = np.sqrt(counts / words.counts[word_row])
    values = [
        statistics.ravel() * _STATISTIC_SCALE,
        np.ones(len(metadata_row)),
        word_values,
    ]
    entries = text.to_struct_array(
        feature=indices, value=np.concatenate(values, dtype=np.float32)
    )
    return to_list_array(row, entries.take(np.argsort(row, kind="stable")), n_rows)


def _compute_text_statistics(
    block: text.TextBlock, words: text.Spans, hashes: np.ndarray, n_distinct: np.ndarray
) -> np.ndarray:
    """Compute ``_N_STATISTICS`` features in [0, 1] for each text."""
    count = partial(block.count, starts=block.offsets[:-1])
    n_words = np.maximum(words.counts, 1)
    n_characters = np.maximum(count(text.WORD_CHARACTERS), 1)
    bigram_starts = words.window_starts(2)
    repeated_word_rows = words.row[
        bigram_starts[hashes[bigram_starts] == hashes[bigram_starts + 1]]
    ]
    full_stop_rows = words.row[block.data[words.end - 1] == ord(".")]
    char_classes = (text.CAPITALS, text.DIGITS, text.SYMBOLS, text.PUNCTUATION)
    statistics = [
        *(count(char_class) / n_characters for char_class in char_classes),
        np.bincount(repeated_word_rows, minlength=len(n_words)) / n_words,
        np.bincount(full_stop_rows, minlength=len(n_words)) / n_words,
        (block.lines().counts - 1) / n_words,
        (words.counts - n_distinct) / n_words,
        n_characters / n_words / 20,
        np.log2(n_words) / 32,
    ]
    return np.minimum(np.stack(statistics, axis=1), 1)


def _unpack_sparse_vectors(
    vectors: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    indices, values = (field.to_numpy() for field in vectors.flatten().flatten())
    return (
        indices.astype(np.intp),
        values.astype(np.float64),
        vectors.value_lengths().to_numpy(),
    )
