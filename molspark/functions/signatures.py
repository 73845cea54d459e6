"""Random-projection signatures (Charikar, 2002), with the +1/-1 matrix of Achlioptas (2001)."""

from __future__ import annotations

from functools import cache
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from molspark.functions.batches import make_batch_udf
from molspark.functions.fingerprints import FINGERPRINT_BITS, null_if_invalid
from molspark.functions.keys import ColumnOrName
from molspark.kernels import bits

SIGNATURE_BITS = 1024
SIGNATURE_SEED = 42


def signature(
    fingerprint: ColumnOrName,
    seed: int = SIGNATURE_SEED,
    n_bits: int = FINGERPRINT_BITS,
    signature_bits: int = SIGNATURE_BITS,
) -> Column:
    """Project a fingerprint, setting bit j if its dot product with matrix column j is positive.

    Matrix entry (i, j) is +1 if the eighth hex digit of MD5('seed:i:j') is even, else -1. The dot
    products are small integers, so signatures are deterministic across machines for a given seed.
    """
    packed_signs = _projection_sign_bits(seed, n_bits, signature_bits)

    def project(column: pa.Array) -> pa.Array:
        is_negative = bits.unpack(packed_signs)[:, :signature_bits]
        return bits.as_binary(
            bits.pack(_project_and_binarize(bits.as_matrix(column), is_negative))
        )

    return make_batch_udf("signature", project, "binary")(
        null_if_invalid(fingerprint, n_bits)
    )


@cache
def _projection_sign_bits(seed: int, n_bits: int, signature_bits: int) -> np.ndarray:
    rows = [b"%d:%d:" % (seed, i) for i in range(n_bits)]
    columns = [b"%d" % j for j in range(signature_bits)]
    hash_bytes = [
        md5(i + j, usedforsecurity=False).digest()[3] for i in rows for j in columns
    ]
    return bits.pack(np.array(hash_bytes, np.uint8).reshape(n_bits, signature_bits) & 1)


def _project_and_binarize(matrix: np.ndarray, is_negative: np.ndarray) -> np.ndarray:
    """Flag positive projections, where fewer than half the terms are -1. Most counts fit uint8."""
    popcounts = bits.popcount(matrix)
    is_positive = np.empty((len(matrix), is_negative.shape[1]), bool)
    for row_mask, count_dtype in (
        (popcounts < 256, np.uint8),
        (popcounts >= 256, np.uint16),
    ):
        n_negative = bits.reduce_over_bits(
            matrix[row_mask], is_negative.astype(count_dtype)
        )
        is_positive[row_mask] = n_negative < (
            (popcounts[row_mask, None] + 1) // 2
        ).astype(count_dtype)
    return is_positive
