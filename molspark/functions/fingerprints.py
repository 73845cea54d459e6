"""Column functions for binary fingerprints. Bit i is stored as bit i % 8 of byte i // 8."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitmap_count, lower, octet_length, when
from pyspark.sql.types import StructType

from molspark.functions.batches import make_batch_udf
from molspark.functions.keys import ColumnOrName, as_column
from molspark.kernels import bits
from molspark.kernels.arrays import to_list_array

FINGERPRINT_BITS = 1024
# Only fingerprints of the same kind are comparable. The kind is stored in the column metadata.
OWN_KIND = "molspark-morgan-2-1024"
FOREIGN_KIND = "foreign"


def get_fingerprint_kind(schema: StructType, col_name: str = "fingerprints") -> str:
    """Return the kind of a fingerprint or signature column, defaulting to ``FOREIGN_KIND``."""
    return schema[col_name].metadata.get("fingerprint_kind", FOREIGN_KIND)


def with_fingerprint_kind(
    df: DataFrame, kind: str, col_name: str = "fingerprints"
) -> DataFrame:
    """Set a column's kind metadata. Projections, joins, Parquet and stored tables preserve it."""
    return df.withMetadata(col_name, {"fingerprint_kind": kind})


def require_same_kind(**kinds: str) -> None:
    if len(set(kinds.values())) > 1:
        raise ValueError(f"fingerprints of different kinds do not compare: {kinds}")


def is_valid_fingerprint(
    fingerprint: ColumnOrName, n_bits: int = FINGERPRINT_BITS
) -> Column:
    """Return whether the fingerprint has the expected byte length. Null input returns false."""
    return octet_length(fingerprint).eqNullSafe((n_bits + 7) // 8)


def null_if_invalid(
    fingerprint: ColumnOrName, n_bits: int = FINGERPRINT_BITS
) -> Column:
    return when(is_valid_fingerprint(fingerprint, n_bits), as_column(fingerprint))


def corruption_reason(
    fingerprint: ColumnOrName, n_bits: int = FINGERPRINT_BITS
) -> Column:
    """Return 'empty', 'short' or 'long' if corrupt. Null input (invalid SMILES) is not corrupt."""
    n_bytes = octet_length(fingerprint)
    expected_bytes = (n_bits + 7) // 8
    return (
        when(n_bytes == 0, "empty")
        .when(n_bytes < expected_bytes, "short")
        .when(n_bytes > expected_bytes, "long")
    )


def count_set_bits(fingerprint: ColumnOrName) -> Column:
    return bitmap_count(fingerprint).cast("int")


def to_hex(vector: ColumnOrName) -> Column:
    return lower(F.hex(vector))


def set_positions(fingerprint: ColumnOrName, n_bits: int = FINGERPRINT_BITS) -> Column:
    """Return the positions of the set bits in ascending order."""

    def list_positions(column: pa.Array) -> pa.Array:
        row_indices, positions = bits.find_set_bits(bits.as_matrix(column))
        return to_list_array(row_indices, positions.astype(np.int32), len(column))

    udf = make_batch_udf("set_positions", list_positions, "array<int>")
    return udf(null_if_invalid(fingerprint, n_bits))


def positions_text(fingerprint: ColumnOrName) -> Column:
    """Return ascending, comma-separated set bit positions. All inputs must have the same length."""

    def format_positions(column: pa.Array) -> pa.Array:
        matrix = bits.as_matrix(column)
        row_indices, positions = bits.find_set_bits(matrix)
        labels = pa.array(range(matrix.shape[1] * 8)).cast(pa.string())
        return pc.binary_join(
            to_list_array(row_indices, labels.take(positions), len(matrix)), ","
        )

    return make_batch_udf("positions_text", format_positions, "string")(fingerprint)


def dense_vector(fingerprint: ColumnOrName, n_bits: int = FINGERPRINT_BITS) -> Column:
    """Unpack a fingerprint into a dense array of 0.0 and 1.0 values."""

    def to_dense(column: pa.Array) -> pa.Array:
        values = (
            bits.unpack(bits.as_matrix(column))[:, :n_bits].astype(np.float32).ravel()
        )
        return pa.ListArray.from_arrays(
            np.arange(len(column) + 1, dtype=np.int32) * n_bits, values
        )

    return make_batch_udf("dense_vector", to_dense, "array<float>")(
        null_if_invalid(fingerprint, n_bits)
    )


def tanimoto(
    left: ColumnOrName, right: ColumnOrName, n_bits: int = FINGERPRINT_BITS
) -> Column:
    """Compute Tanimoto similarity: intersection over union of the set bits, or 0 if none are set.

    The score is rounded half-even to four decimals, and all searches rank by the rounded value.
    """

    def compute_scores(left_array: pa.Array, right_array: pa.Array) -> np.ndarray:
        return bits.tanimoto(bits.as_matrix(left_array), bits.as_matrix(right_array))

    udf = make_batch_udf("tanimoto", compute_scores, "double")
    return udf(null_if_invalid(left, n_bits), null_if_invalid(right, n_bits))


def similarity(
    left: ColumnOrName, right: ColumnOrName, n_bits: int = FINGERPRINT_BITS
) -> Column:
    """Compute the unrounded Tanimoto similarity."""

    def compute_scores(left_array: pa.Array, right_array: pa.Array) -> np.ndarray:
        a = bits.as_matrix(left_array)
        b = bits.as_matrix(right_array)
        return bits.popcount(a & b) / np.maximum(bits.popcount(a | b), 1)

    udf = make_batch_udf("similarity", compute_scores, "double")
    return udf(null_if_invalid(left, n_bits), null_if_invalid(right, n_bits))


def hamming(
    left: ColumnOrName, right: ColumnOrName, n_bits: int = FINGERPRINT_BITS
) -> Column:
    """Compute the Hamming distance between two bit vectors."""

    def compute_distances(left_array: pa.Array, right_array: pa.Array) -> np.ndarray:
        return bits.popcount(bits.as_matrix(left_array) ^ bits.as_matrix(right_array))

    udf = make_batch_udf("hamming", compute_distances, "int")
    return udf(null_if_invalid(left, n_bits), null_if_invalid(right, n_bits))
