"""logP as a sum of learned atom contributions, following Wildman and Crippen (1999)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, nanvl

from molspark.functions.batches import make_batch_udf
from molspark.functions.keys import ColumnOrName
from molspark.functions.structures import N_ATOM_FEATURES
from molspark.models.fitting import ArrayModel, sum_over_batches

# Reported logP values with a larger magnitude are treated as data errors.
MAX_LOGP = 20
_RIDGE_PENALTY = 1.0
# Huber threshold: rows with a larger absolute residual are downweighted in the next pass.
_OUTLIER_ERROR = 0.5
_INTERCEPT = N_ATOM_FEATURES
_LABEL = N_ATOM_FEATURES + 1
_MOMENT_MATRIX_SIZE = N_ATOM_FEATURES + 2


@dataclass(frozen=True)
class LogpModel(ArrayModel):
    """One weight per atom feature, followed by the intercept; all NaN if no rows were labelled."""

    weights: np.ndarray

    def predict(self, features: ColumnOrName) -> Column:
        """Predict logP from ``atom_features(smiles)``."""
        predicted = make_batch_udf("predicted_logp", self.evaluate, "double")(features)
        return nanvl(predicted, lit(None))

    def evaluate(self, features: pa.ListArray) -> np.ndarray:
        row, feature = _flatten_features(features)
        return (
            np.bincount(row, self.weights[feature], len(features))
            + self.weights[_INTERCEPT]
        )


def train_logp_model(examples: DataFrame, n_passes: int = 2) -> LogpModel:
    """Fit a ridge regression of ``logp`` on ``features``; later passes downweight outliers."""
    model = None
    for _ in range(n_passes):
        moments = sum_over_batches(
            examples.select("features", "logp"),
            partial(_compute_moments, model=model),
            (_MOMENT_MATRIX_SIZE, _MOMENT_MATRIX_SIZE),
        )
        if moments[_INTERCEPT, _INTERCEPT] == 0:
            return LogpModel(np.full(_LABEL, np.nan))
        penalty = np.diag([_RIDGE_PENALTY] * N_ATOM_FEATURES + [0])
        model = LogpModel(
            np.linalg.solve(moments[:-1, :-1] + penalty, moments[:-1, _LABEL])
        )
    return model


def _flatten_features(features: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    row = features.value_parent_indices().to_numpy().astype(np.int64)
    return row, features.flatten().to_numpy()


def _compute_moments(batch: pa.RecordBatch, model: LogpModel | None) -> np.ndarray:
    """Compute the weighted Gram matrix of the feature counts, intercept term and label."""
    row, feature = _flatten_features(batch["features"])
    values = np.bincount(
        row * _MOMENT_MATRIX_SIZE + feature,
        minlength=batch.num_rows * _MOMENT_MATRIX_SIZE,
    )
    values = values.reshape(-1, _MOMENT_MATRIX_SIZE).astype(np.float64)
    values[:, _INTERCEPT], values[:, _LABEL] = 1, batch["logp"].to_numpy()
    if model is not None:
        abs_residuals = np.abs(model.evaluate(batch["features"]) - values[:, _LABEL])
        values *= np.sqrt(_OUTLIER_ERROR / np.maximum(abs_residuals, _OUTLIER_ERROR))[
            :, None
        ]
    return values.T @ values
