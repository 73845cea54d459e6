"""K-means clustering on fingerprint bits, grouping similar compounds into cells."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from molspark.functions.batches import Batches, make_batch_udf, map_batches
from molspark.functions.fingerprints import FINGERPRINT_BITS, null_if_invalid
from molspark.functions.keys import ColumnOrName
from molspark.kernels import bits
from molspark.kernels.arrays import to_list_array
from molspark.models.fitting import ArrayModel, sum_over_batches
from molspark.operators.ordering import require_positive
from molspark.operators.search import filter_usable_compounds
from molspark.runtime import materialize, ensure_parallelism


@dataclass(frozen=True)
class KMeansModel(ArrayModel):
    """The centroid (mean fingerprint) and training compound count of each cell."""

    centres: np.ndarray
    sizes: np.ndarray

    def cell(self, fingerprint: ColumnOrName) -> Column:
        """Return the cell with the nearest centroid."""

        def assign_cells(column: pa.Array) -> np.ndarray:
            return (
                self._distances(bits.as_matrix(column)).argmin(axis=1).astype(np.int32)
            )

        return make_batch_udf("cell", assign_cells, "int")(null_if_invalid(fingerprint))

    def nearest_cells(
        self, fingerprint: ColumnOrName, n: int, min_compounds: int
    ) -> Column:
        """Return the ``n`` nearest cells, adding more as needed to cover ``min_compounds``."""

        def rank_cells(column: pa.Array) -> pa.Array:
            order = self._distances(bits.as_matrix(column)).argsort(
                axis=1, kind="stable"
            )
            n_preceding = self.sizes[order].cumsum(axis=1) - self.sizes[order]
            row, rank = np.nonzero(
                (n_preceding < min_compounds) | (np.arange(order.shape[1]) < n)
            )
            return to_list_array(row, order[row, rank].astype(np.int32), len(column))

        return make_batch_udf("nearest_cells", rank_cells, "array<int>")(
            null_if_invalid(fingerprint)
        )

    def tally(self, matrix: np.ndarray) -> np.ndarray:
        """Count the fingerprints that set each bit, per cell. The last column is the cell size."""
        n_cells = len(self.centres)
        width = FINGERPRINT_BITS + 1
        offsets = self._distances(matrix).argmin(axis=1) * width
        row, position = bits.find_set_bits(matrix)
        flat_indices = np.concatenate(
            [offsets[row] + position, offsets + FINGERPRINT_BITS]
        )
        return np.bincount(flat_indices, minlength=n_cells * width).reshape(
            n_cells, width
        )

    def moved_to_means(self, counts: np.ndarray) -> tuple[KMeansModel, float]:
        """Run one Lloyd iteration and return the updated model and relative cost reduction."""
        sums, sizes = counts[:, :-1], counts[:, -1:]
        means = np.where(sizes > 0, sums / np.maximum(sizes, 1), self.centres)
        reduction = (sizes * (means - self.centres) ** 2).sum()
        cost = (sums * (1 - means)).sum()
        return KMeansModel(means.astype(np.float32), sizes[:, 0]), reduction / max(
            cost + reduction, 1
        )

    def _distances(self, matrix: np.ndarray) -> np.ndarray:
        """Return squared distances to the centroids, minus each fingerprint's squared norm."""
        dot_products = bits.reduce_over_bits(matrix, self.centres.T.astype(np.float32))
        return (self.centres**2).sum(axis=1).astype(np.float32) - 2 * dot_products


def train_kmeans(
    compounds: DataFrame, n_cells: int, tolerance: float, max_iterations: int = 30
) -> KMeansModel:
    """Run full-batch k-means until the relative cost reduction falls below ``tolerance``.

    Centroids are initialised from the distinct fingerprints with the lowest hashes, so there are
    fewer than ``n_cells`` cells only if there are too few distinct fingerprints. The model uses
    4 KB per cell in every task.
    """
    require_positive(n_cells=n_cells)
    vectors = materialize(
        ensure_parallelism(filter_usable_compounds(compounds).select("fingerprints"))
    )
    model = _init_centroids(vectors, n_cells)
    for _ in range(max_iterations):
        counts = sum_over_batches(
            vectors,
            lambda batch, model=model: model.tally(
                bits.as_matrix(batch["fingerprints"])
            ),
            (len(model.centres), FINGERPRINT_BITS + 1),
        )
        model, relative_reduction = model.moved_to_means(counts)
        if relative_reduction < tolerance:
            break
    return model


def _init_centroids(vectors: DataFrame, n_cells: int) -> KMeansModel:
    def take_lowest_hashes(batches: Batches) -> Batches:
        selected = []
        for batch in batches:
            combined = pa.concat_batches([*selected, batch])
            selected = [
                combined.take(
                    np.unique(combined["draw"], return_index=True)[1][:n_cells]
                )
            ]
        yield from selected

    hashed = vectors.withColumn("draw", xxhash64("fingerprints"))
    hashed = (
        map_batches(hashed, take_lowest_hashes, hashed.schema)
        .distinct()
        .orderBy("draw")
    )
    seeds = hashed.limit(n_cells).toArrow()["fingerprints"]
    centroids = (
        bits.unpack(bits.as_matrix(seeds))
        if len(seeds)
        else np.zeros((1, FINGERPRINT_BITS))
    )
    return KMeansModel(centroids.astype(np.float32), np.ones(len(centroids)))
