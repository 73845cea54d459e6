"""Tests for core operators on skewed or oversized inputs, and for key physical plans."""

from itertools import combinations
from random import Random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, spark_partition_id

from molspark import runtime
from molspark.jobs.cell_index import CellIndex
from molspark.jobs.index import after_key, build_index
from molspark.kernels import bits
from molspark.models.fitting import sum_over_batches
from molspark.operators import assays, diversity, graphs, joins, ordering, scan
from molspark.operators.search import search_above_threshold, filter_usable_compounds
from molspark.operators.structures import with_fingerprints
from molspark.plans import search
from molspark.sources.tables import read_table
from tests import plain_search
from tests.support import (
    assert_same_rows,
    frame,
    score,
    similarity,
    stage_metrics,
    to_tuples,
    vector_of,
)


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_max_partition_rows(df) -> int:
    return max(size for _, size in to_tuples(df.groupBy(spark_partition_id()).count()))


def make_fingerprint_clusters(
    seed: int, sizes=(1, 3, 9, 20, 45, 64, 70, 130, 400, 1000)
) -> list[bytes]:
    """Generate a cluster of fingerprints with varying similarity for each bit count in `sizes`."""
    rng, vectors = Random(seed), {bytes(128)}
    for size in sizes:
        base_bits = rng.sample(range(1024), size)
        for _ in range(14):
            shared_bits = rng.sample(base_bits, size - rng.randint(0, size // 4))
            vectors.add(
                vector_of(
                    shared_bits + rng.sample(range(1024), rng.randint(0, size // 8 + 1))
                )
            )
    return sorted(vectors)


def items(spark, vectors):
    return runtime.stage(
        frame(spark, enumerate(vectors), "key bigint, fingerprints binary")
    )


def test_number_rows_balances_duplicate_keys_and_avoids_int32_overflow(spark):
    df = spark.range(0, 3000, 1, 12).selectExpr(
        "IF(id % 2 = 0, 'hot', concat('M', id)) AS text"
    )
    numbered = ordering.number_rows(df, ["text"], "n", start=2**31 - 5, partitions=8)
    sorted_texts = sorted(text for (text,) in to_tuples(df))
    assert to_tuples(numbered) == [
        (text, 2**31 - 5 + n) for n, text in enumerate(sorted_texts)
    ]
    assert get_max_partition_rows(numbered) < 750


@pytest.mark.parametrize("offset", [0, 2**62 + 1])
def test_take_first_rows_returns_smallest_keys_in_order(spark, offset):
    keys = spark.range(0, 50_000, 1, 7).select(
        (col("id") * 7919 % 50_000 + offset).alias("key")
    )
    first_rows = ordering.take_first_rows(keys, "key", 1234, "n")
    assert to_tuples(first_rows) == [(offset + n, n + 1) for n in range(1234)]


@pytest.mark.parametrize("k", [3, 1500])
def test_top_per_group_with_small_and_large_k(spark, k):
    df = spark.range(0, 4000, 1, 5).selectExpr(
        "IF(id < 2000, 0, id % 9 + 1) AS g", "id"
    )
    expected = df.selectExpr(
        "*", "row_number() OVER (PARTITION BY g ORDER BY id DESC) AS rank"
    )
    top = ordering.top_per_group(df, ["g"], [desc("id")], k)
    assert_same_rows(top, expected.where(col("rank") <= k))
    assert (
        ("Partial" in get_executed_plan(top))
        if k == 3
        else ("Window" not in get_executed_plan(top))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_too_large_to_broadcast_is_salted(spark, tight, how):
    df = spark.range(3000).selectExpr(
        "id", "IF(id < 2400, 0, nullif(id % 50, 7)) AS key"
    )
    lookup = spark.range(80).selectExpr("id % 40 AS key", "id AS value")
    joined = joins.lookup_join(df, lookup, ["key"], how)
    assert "Broadcast" not in get_executed_plan(joined)
    assert_same_rows(joined, df.join(lookup, "key", how))
    if how == "inner":
        assert get_max_partition_rows(joined) < 0.7 * joined.count()


def test_lookup_join_balances_duplicate_hot_key_rows_across_partitions(spark, tight):
    df = spark.range(0, 30_000, 1, 48).selectExpr(
        "IF(id % 10 = 0, id, 7) AS key", "'x' AS text"
    )
    joined = joins.lookup_join(df, spark.range(30_000).toDF("key"), ["key"])
    assert "Broadcast" not in get_executed_plan(joined)
    assert get_max_partition_rows(joined) <= 2 * 30_000 / joined.rdd.getNumPartitions()


def test_prefilter_avoids_shuffle_when_keys_exceed_broadcast_limit(spark, tight):
    keys = runtime.stage(spark.range(-50_000, 50_000, 20))
    filtered_df = joins.prefilter_by_keys(spark.range(-50_000, 50_000), keys, ["id"])
    assert filtered_df.where("id % 20 = 0").count() == keys.n_rows
    assert filtered_df.count() < 1.3 * keys.n_rows
    assert "SortMergeJoin" not in get_executed_plan(filtered_df)


def test_sparse_left_join_shuffles_few_unmatched_rows(spark, tight):
    df = spark.range(50_000).selectExpr(
        "nullif(id, 7) AS key", "id AS _hash", "'mine' AS _words", "0 AS `a.b`"
    )
    lookup = runtime.stage(
        spark.range(0, 50_000, 50).selectExpr("id AS key", "-id AS value")
    )
    joined = joins.sparse_left_join(df, lookup, ["key"])
    with stage_metrics(spark) as stages:
        result = joined.toArrow()
    assert_same_rows(result, df.join(lookup.frame, "key", "left"))
    assert sum(stage.shuffled for stage in stages) < 3 * lookup.n_rows


def test_stage_estimates_size_of_string_and_array_columns(spark):
    df = spark.range(10).selectExpr(
        "repeat('x', 1000) AS text", "sequence(1, 125) AS numbers"
    )
    staged = runtime.stage(df)
    assert staged.n_rows == 10 and 20_000 <= staged.n_bytes <= 21_000


@pytest.mark.parametrize(
    ("operator", "n_rows", "facts"),
    [
        (assays.find_cliffs, 1000, "n_inactive = 1000"),
    ],
)
def test_close_analogs_do_not_cause_quadratic_shuffle(spark, operator, n_rows, facts):
    core = Random(0).sample(range(900), 44)
    rows = [
        (n, vector_of([*core, 900 + n % 40, 950 + n // 40]), 1, n < 1000)
        for n in range(2000)
    ]
    schema = "db_index bigint, fingerprints binary, campaign_id bigint, active boolean"
    with stage_metrics(spark) as stages:
        assert operator(frame(spark, rows, schema)).where(facts).count() == n_rows
    assert max(max(stage.read, stage.shuffled) for stage in stages) <= 25 * len(rows)


def test_connected_components_on_long_path_and_star_graphs(spark, tight):
    edges = (
        [(n, n + 1) for n in range(100)]
        + [(1000, n) for n in range(1001, 1060)]
        + [(-5, -6)]
    )
    Random(0).shuffle(edges)
    components = graphs.connected_components(frame(spark, edges, "a bigint, b bigint"))
    estimate = (
        components.frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    assert (
        len(str(estimate)) < 100
    ), "an estimate that is cubed in each pass stalls long runs"
    summary = components.frame.groupBy("component").agg(
        F.min("node"), F.max("node"), count("*")
    )
    assert_same_rows(
        summary.drop("component"), [(0, 100, 101), (1000, 1059, 60), (-6, -5, 2)]
    )


def test_leader_clustering_handles_component_exceeding_task_edge_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(graphs, "EDGES_PER_TASK", 25)
    edges = sorted(
        [(n, n + 1) for n in range(30)] + [(n, n + 3) for n in range(0, 27, 4)]
    )
    leader_by_node = {}
    for a, b in edges:
        if a not in leader_by_node:
            leader_by_node.setdefault(b, a)
    edges_df = frame(
        spark, [(a, b, 0) for a, b in edges], "a bigint, b bigint, turn bigint"
    )
    assert_same_rows(graphs.cluster_by_leader(edges_df), leader_by_node.items())


def test_diversity_selection_continues_across_pages(spark, awkward, monkeypatch):
    monkeypatch.setattr(diversity, "PAGE_ROWS", 5)
    store = read_table(spark, awkward.folder, "fingerprint_store")
    queries = read_table(spark, awkward.folder, "search_queries")
    picks = diversity.pick_diverse(store, 12).drop("id")
    assert_same_rows(picks, plain_search.pick_maxmin(awkward.compounds, 12))
    hits = diversity.select_diverse_hits(store, queries, k=6)
    assert_same_rows(
        hits, plain_search.varied_hits(awkward.compounds, awkward.queries, 6)
    )


def test_pick_diverse_selects_duplicate_fingerprints_last(spark):
    vectors = dict(enumerate(map(vector_of, [[], [1], [1], [2], [1, 2], [2]])))
    store = frame(
        spark, [(key, "M", "C", v) for key, v in vectors.items()], "fingerprint_store"
    )
    assert_same_rows(
        diversity.pick_diverse(store).drop("id"), plain_search.pick_maxmin(vectors, 32)
    )


def test_mean_similarity_for_series_spanning_multiple_blocks(spark):
    vectors = [
        v for seed in range(40) for v in make_fingerprint_clusters(seed % 8, sizes=[45])
    ] + [b"\x11" * 128] * 300
    rows = [("RX-1", key, vector) for key, vector in enumerate(vectors)]
    members = frame(spark, rows, "series string, db_index bigint, fingerprints binary")
    exact_mean = np.mean([similarity(a, b) for a, b in combinations(vectors, 2)])
    result = to_tuples(diversity.mean_similarity_by_series(members))
    assert result == [("RX-1", len(vectors), pytest.approx(exact_mean, abs=0.005))]


def test_sum_over_batches_with_tree_aggregation(spark, tight):
    def count_and_sum(batch):
        return np.array([batch.num_rows, batch["id"].to_numpy().sum()])

    assert sum_over_batches(
        spark.range(0, 1000, 1, 9), count_and_sum, (2,)
    ).tolist() == [1000, 499_500]


def test_search_prunes_columns_and_shuffles_only_hits(spark, awkward):
    assert "Exchange" not in get_executed_plan(
        search.threshold_search(spark, awkward.folder)
    )
    downstream_plan, upstream_plan = get_executed_plan(
        search.tversky_search(spark, awkward.folder)
    ).split("MapInArrow")
    assert downstream_plan.count("Exchange") == 1 and "Exchange" not in upstream_plan
    assert "ReadSchema: struct<db_index:bigint,fingerprints:binary>" in upstream_plan


def test_filtering_computed_fingerprints_evaluates_udf_once(spark, awkward):
    fingerprinted_df = with_fingerprints(
        read_table(spark, awkward.folder, "vendor_library")
    )
    assert (
        get_executed_plan(filter_usable_compounds(fingerprinted_df)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_multiple_query_blocks_do_not_shuffle_library(spark, awkward, monkeypatch):
    monkeypatch.setattr(scan, "QUERIES_PER_BLOCK", 4)
    store = read_table(spark, awkward.folder, "fingerprint_store")
    queries = read_table(spark, awkward.folder, "search_queries")
    with stage_metrics(spark) as stages:
        n_hits = search_above_threshold(store, queries, 0).count()
    assert n_hits == len(awkward.compounds) * len(awkward.queries)
    assert max(stage.shuffled for stage in stages) <= 2 * len(awkward.queries)


def test_cell_index_search_scans_small_fraction_of_library(
    spark, medium, tmp_path, monkeypatch
):
    store = read_table(spark, medium.folder, "fingerprint_store")
    index = CellIndex.build(store, str(tmp_path))
    scanned_row_counts = []

    def counting_scan(library, *args):
        scanned_row_counts.append(library.count())
        return scan.scan(library, *args)

    monkeypatch.setattr("molspark.jobs.cell_index.scan", counting_scan)
    index.search(read_table(spark, medium.folder, "search_queries"))
    assert scanned_row_counts[0] < len(medium.compounds) / 3


def test_high_water_mark_filter_is_pushed_down(spark, awkward):
    pending = after_key(read_table(spark, awkward.folder, "fingerprint_store"), 41)
    assert "GreaterThan(db_index,41)" in get_executed_plan(pending)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
