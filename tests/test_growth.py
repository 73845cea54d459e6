"""Tests that disk use, rows per task, recomputation and task results stay bounded at scale."""

import time
import tracemalloc
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest

from molspark import runtime
from molspark.kernels import bits
from tests.support import (
    Stopped,
    frame,
    score,
    settings,
    vector_of,
)
from tests.test_scale import items

COMPOUNDS_SCHEMA = "db_index bigint, fingerprints binary"
ANALOG_PAIR_SIMILARITY = round(44 / 46, 4)


def make_analog_pairs(n_pairs: int) -> list[tuple[int, bytes]]:
    """Return (key, fingerprint) rows in which only keys 2n and 2n + 1 are close analogs."""
    rng = Random(0)
    cores = [rng.sample(range(1024), 46) for _ in range(n_pairs)]
    return list(
        enumerate(
            vector_of(on_bits) for core in cores for on_bits in (core[1:], core[:-1])
        )
    )


def list_shuffle_files(spark) -> set[Path]:
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    return {
        file
        for root in local_dirs
        for file in Path(root.getPath()).rglob("shuffle_*.data")
    }


def roundtrip_small_parquet_files(
    spark, rows: list[tuple[int, bytes]], output_dir: Path
):
    path = str(output_dir / "compounds")
    frame(spark, rows, COMPOUNDS_SCHEMA).write.option("maxRecordsPerFile", 250).parquet(
        path
    )
    return spark.read.parquet(path)


def test_size_partitions_for_restores_config_after_error(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(Stopped), runtime.size_partitions_for(
        spark, 100 * runtime.TASK_BYTES
    ):
        assert spark.range(1000).repartition("id").rdd.getNumPartitions() == 100
        raise Stopped
    assert spark.conf.getAll == original_conf


def test_scoring_all_ones_fingerprint_uses_bounded_memory():
    bits._build_ratio_table.cache_clear()
    vectors = bits.BitVectors(
        pa.array([vector_of(range(1024)), vector_of(range(1000))])
    )
    tracemalloc.start()
    try:
        _, scores = vectors.at_least(vector_of(range(1024)), 0.7)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert scores.tolist() == [1, round(1000 / 1024, 4)]
    assert peak_bytes < 20_000_000
