"""Bit frequency statistics for a compound library."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, try_divide

from molspark.functions.batches import Batches, map_batches
from molspark.functions.fingerprints import FINGERPRINT_BITS
from molspark.kernels import bits


def count_bits(
    df: DataFrame, vector_columns: Mapping[str, Column], n_bits: int = FINGERPRINT_BITS
) -> DataFrame:
    """Return the count and fraction of rows with each bit set, for each ``kind`` of vector."""

    def count_set_bits(batches: Batches) -> Batches:
        for batch in batches:
            for kind in batch.column_names:
                bit_matrix = bits.unpack(bits.as_matrix(batch[kind]))[:, :n_bits]
                yield pa.record_batch(
                    {
                        "kind": [kind] * n_bits,
                        "bit_no": np.arange(n_bits, dtype=np.int32),
                        "n_set": bit_matrix.sum(axis=0, dtype=np.int32),
                        "n_rows": np.full(n_bits, len(bit_matrix), np.int32),
                    }
                )

    vectors = df.select([vector.alias(kind) for kind, vector in vector_columns.items()])
    counts = map_batches(
        vectors, count_set_bits, "kind string, bit_no int, n_set int, n_rows int"
    )
    zero_counts = df.sparkSession.range(n_bits, numPartitions=1).select(
        explode(lit(list(vector_columns))), col("id").cast("int"), lit(0), lit(0)
    )
    set_fraction = try_divide(F.sum("n_set"), F.sum("n_rows"))
    return (
        counts.union(zero_counts)
        .groupBy("kind", "bit_no")
        .agg(F.sum("n_set").alias("n_set"), set_fraction.alias("share"))
    )
