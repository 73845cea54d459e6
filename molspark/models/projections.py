"""Linear projections learned from the covariance of the fingerprint bits."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from molspark.functions.batches import make_batch_udf
from molspark.functions.fingerprints import FINGERPRINT_BITS, null_if_invalid
from molspark.functions.keys import ColumnOrName
from molspark.functions.signatures import SIGNATURE_SEED
from molspark.kernels import bits
from molspark.models.fitting import ArrayModel, sum_over_batches
from molspark.operators.search import filter_usable_compounds


@dataclass(frozen=True)
class Projection(ArrayModel):
    """A projection onto the orthonormal columns of ``directions``, centred on the library mean."""

    mean: np.ndarray
    directions: np.ndarray

    def coordinates(self, fingerprint: ColumnOrName) -> Column:
        """Return the projected coordinates as an array with one value per direction."""

        def project(column: pa.Array) -> pa.Array:
            coords = self._project(column)
            offsets = np.arange(len(coords) + 1, dtype=np.int32) * coords.shape[1]
            return pa.ListArray.from_arrays(offsets, coords.ravel())

        return make_batch_udf("coordinates", project, "array<double>")(
            null_if_invalid(fingerprint)
        )

    def signature(self, fingerprint: ColumnOrName) -> Column:
        """Return one bit per direction, set when the projected coordinate is positive."""

        def pack_signs(column: pa.Array) -> pa.Array:
            return bits.as_binary(bits.pack(self._project(column) > 0))

        return make_batch_udf("learned_signature", pack_signs, "binary")(
            null_if_invalid(fingerprint)
        )

    def _project(self, column: pa.Array) -> np.ndarray:
        projected_mean = (self.mean[:, None] * self.directions).sum(axis=0)
        return (
            bits.reduce_over_bits(bits.as_matrix(column), self.directions)
            - projected_mean
        )


def fit_pca(compounds: DataFrame, n_components: int = 2) -> Projection:
    """Fit exact PCA from bit co-occurrence counts computed in a single pass."""

    def count_cooccurrences(batch: pa.RecordBatch) -> np.ndarray:
        vectors = np.ones((batch.num_rows, FINGERPRINT_BITS + 1), np.float32)
        vectors[:, :-1] = bits.unpack(bits.as_matrix(batch["fingerprints"]))
        return vectors.T @ vectors

    vectors = filter_usable_compounds(compounds).select("fingerprints")
    counts = sum_over_batches(vectors, count_cooccurrences, (FINGERPRINT_BITS + 1,) * 2)
    moments = counts / max(counts[-1, -1], 1)
    mean = moments[-1, :-1]
    _, eigenvectors = np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean))
    return Projection(
        mean, np.ascontiguousarray(eigenvectors[:, ::-1][:, :n_components])
    )


def fit_signature_projection(
    compounds: DataFrame, n_bits: int = 128, seed: int = SIGNATURE_SEED
) -> Projection:
    """Fit a projection for short signatures using PCA followed by a random rotation.

    Unlike a purely random projection, this wastes no bits on features common to all compounds. The
    rotation balances the variance across bits (Jégou et al., 2010; Gong and Lazebnik, 2011).
    """
    pca = fit_pca(compounds, n_bits)
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(n_bits, n_bits))
    )
    return Projection(pca.mean, pca.directions @ rotation)
