"""Shared training utilities for the text models: bounded sampling and the Adam optimiser."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, pmod, struct, xxhash64

from molspark.llm.frames import text_or_empty
from molspark.operators.ordering import require_positive

_HASH_RANGE = 1 << 62


def bounded_sample(
    df: DataFrame, keys: Sequence[str], max_rows: int, seed: int
) -> DataFrame:
    """Sample the ``max_rows`` rows with the lowest key hashes, independent of partitioning.

    Prefilters on a loose hash threshold so that each task does not emit ``max_rows`` candidates.
    """
    require_positive(max_rows=max_rows)
    key_hash = pmod(xxhash64(lit(seed), *keys), lit(_HASH_RANGE))
    threshold = min(
        _HASH_RANGE, _HASH_RANGE * (2 * max_rows + 50) // max(df.count(), 1)
    )
    return df.where(key_hash < threshold).orderBy(key_hash, *keys).limit(max_rows)


def collect_labelled_examples(
    docs: DataFrame, labels: DataFrame, features: Column, max_rows: int, seed: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect features and boolean labels for at most ``max_rows`` documents, sorted by id.

    ``labels`` has ``doc_id`` and a ``label`` of 0 or 1; rows with a null in either are dropped.
    Each id yields one example, labelled by majority vote with ties resolved to 1.
    """
    valid_labels = labels.select("doc_id", col("label").cast("int")).dropna()
    majority_labels = valid_labels.groupBy("doc_id").agg(
        (avg("label") >= 0.5).alias("label")
    )
    sampled_labels = bounded_sample(majority_labels, ["doc_id"], max_rows, seed)
    sample = docs.join(broadcast(sampled_labels), "doc_id").select(
        "doc_id",
        sampled_labels["label"],
        struct(xxhash64(text_or_empty()), features.alias("features")).alias("example"),
    )
    deduped = sample.groupBy("doc_id", "label").agg(
        F.min("example")["features"].alias("features")
    )
    examples = deduped.toArrow().sort_by("doc_id")
    return examples["features"].combine_chunks(), examples["label"].to_numpy().astype(
        bool
    )


def minimise_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    n_steps: int,
    learning_rate: float,
) -> None:
    """Update parameters in place with Adam (Kingma and Ba, 2015), decaying the rate to zero."""
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [np.zeros_like(param) for param in parameters]
    for step in range(1, n_steps + 1):
        step_size = learning_rate * min(1.0, 2 * (1 - (step - 1) / n_steps))
        step_size *= (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        for param, gradient, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient * gradient - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
