"""Check that approximate plans return well-formed results comparable in quality to exact ones."""

from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from molspark.plans import catalog, index, models, search
from tests import plain_chemistry as plain
from tests.support import score, to_tuples


def to_dense_matrix(vectors) -> np.ndarray:
    packed = np.frombuffer(b"".join(vectors), np.uint8).reshape(-1, 128)
    return np.unpackbits(packed, axis=1, bitorder="little").astype(float)


def tanimoto_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    intersection = left @ right.T
    return intersection / np.maximum(
        left.sum(axis=1)[:, None] + right.sum(axis=1) - intersection, 1
    )


def count_recalled_hits(
    hit_scores: list[float], all_scores: np.ndarray, k: int, min_score: float
) -> np.ndarray:
    """Return the number of hits scoring at least the lowest true hit, and the true hit count."""
    true_scores = np.sort(all_scores[all_scores >= min_score])[::-1][:k]
    assert len(hit_scores) <= len(true_scores)
    return np.array(
        [
            sum(value >= true_scores[-1] - 5.1e-5 for value in hit_scores),
            len(true_scores),
        ]
    )


def auc(scores: np.ndarray, active: np.ndarray) -> float:
    return (np.sign(scores[active][:, None] - scores[~active]).mean() + 1) / 2


def test_pruned_search_reaches_90_percent_recall(spark, tables):
    hits = defaultdict(list)
    for query_id, key, rank, similarity in to_tuples(
        search.pruned_search(spark, tables.folder)
    ):
        assert (
            similarity == score(tables.queries[query_id], tables.compounds[key]) >= 0.6
        )
        hits[query_id].append((-similarity, key, rank))
    all_scores = tanimoto_matrix(
        to_dense_matrix(tables.queries.values()),
        to_dense_matrix(tables.compounds.values()),
    )
    totals = np.zeros(2, int)
    for query_id, scores in zip(tables.queries, all_scores):
        assert [hit[2] for hit in sorted(hits[query_id])] == list(
            range(1, len(hits[query_id]) + 1)
        )
        totals += count_recalled_hits(
            [-hit[0] for hit in hits[query_id]], scores, 20, 0.6
        )
    assert totals[0] >= int(0.9 * totals[1])


def test_approx_series_profile_is_within_tolerance(spark, tables):
    rows_by_series = defaultdict(list)
    for row in tables.rows("vendor_library"):
        rows_by_series[row.series].append(row)
    profile = to_tuples(catalog.approx_series_profile(spark, tables.folder))
    assert len(profile) == len(rows_by_series)
    for series, n_rows, n_ids, n_smiles, median in profile:
        rows = rows_by_series[series]
        assert n_rows == len(rows)
        assert n_ids == pytest.approx(
            len({row.id for row in rows} - {None}), rel=0.05, abs=2
        )
        assert n_smiles == pytest.approx(
            len({row.smiles for row in rows} - {None}), rel=0.05, abs=2
        )
        weights = sorted(row.mw for row in rows if 0 < (row.mw or 0) < np.inf)
        n = len(weights)
        valid_medians = [
            w for rank, w in enumerate(weights, 1) if abs(rank - n / 2) <= 0.01 * n + 1
        ]
        assert median in (valid_medians or [None])


def test_chemical_space_map_matches_top_two_principal_components(spark, tables):
    points = sorted(to_tuples(models.chemical_space_map(spark, tables.folder)))
    assert [row[0] for row in points] == list(tables.compounds)
    if points:
        centred = to_dense_matrix(tables.compounds.values())
        centred -= centred.mean(axis=0)
        expected = centred @ np.linalg.svd(centred, full_matrices=False).Vh[:2].T
        coordinates = np.array([row[1:] for row in points])
        signs = np.sign((coordinates * expected).sum(axis=0))
        assert np.allclose(coordinates * signs, expected, atol=1e-6)


def test_cells_and_signatures_depend_only_on_fingerprint(spark, tables):
    cells = to_tuples(models.learn_library_cells(spark, tables.folder))
    assert sorted(key for key, _ in cells) == list(tables.compounds)
    assert all(0 <= cell < 32 for _, cell in cells)
    assignments = {(tables.compounds[key], cell) for key, cell in cells}
    assert len(assignments) == len(dict(assignments))

    fingerprints = {"compound": tables.compounds, "query": tables.queries}
    signatures = to_tuples(models.learn_compact_signatures(spark, tables.folder))
    assert sorted(row[:2] for row in signatures) == sorted(
        (k, i) for k in fingerprints for i in fingerprints[k]
    )
    encoded = {
        (fingerprints[kind][item_id], bytes.fromhex(sig_hex))
        for kind, item_id, sig_hex in signatures
    }
    assert len(encoded) == len(dict(encoded))
    assert all(len(signature) == 16 for _, signature in encoded)


def test_cell_inertia_is_comparable_to_reference_k_means(spark, medium):
    vectors = to_dense_matrix(medium.compounds.values())

    def compute_inertia(labels: np.ndarray) -> float:
        return sum(
            vectors[labels == c].var(axis=0).sum() * (labels == c).sum()
            for c in set(labels)
        )

    centroids = to_dense_matrix(list(dict.fromkeys(medium.compounds.values()))[:32])
    for _ in range(10):
        baseline_labels = (
            (centroids**2).sum(axis=1) - 2 * vectors @ centroids.T
        ).argmin(axis=1)
        for cell in set(baseline_labels):
            centroids[cell] = vectors[baseline_labels == cell].mean(axis=0)
    learned_labels = np.array(
        sorted(to_tuples(models.learn_library_cells(spark, medium.folder)))
    )[:, 1]
    assert compute_inertia(learned_labels) <= 1.02 * compute_inertia(baseline_labels)


def test_learned_signatures_have_higher_recall_than_random_projections(spark, medium):
    random_recall_df = index.index_recall(spark, medium.folder).where(
        "num_bits = 128 AND per_shard = 20"
    )
    signature_rows = to_tuples(models.learn_compact_signatures(spark, medium.folder))
    signatures = {
        (kind, item_id): int(sig_hex, 16) for kind, item_id, sig_hex in signature_rows
    }
    recalls = []
    for query_id, query in medium.queries.items():
        scores = {key: score(vector, query) for key, vector in medium.compounds.items()}
        shards = defaultdict(list)
        for key in scores:
            distance = (
                signatures["query", query_id] ^ signatures["compound", key]
            ).bit_count()
            shards[key // 100_000].append((distance, key))
        cutoff = sorted(scores.values())[-20]
        n_recalled = sum(
            scores[key] >= cutoff
            for rows in shards.values()
            for _, key in sorted(rows)[:20]
        )
        recalls.append(min(n_recalled, 20) / 20)
    assert np.mean(recalls) >= max(
        0.95, random_recall_df.toPandas().recall.mean() + 0.05
    )


def test_activity_model_held_out_auc_is_comparable_to_naive_bayes(spark, tables):
    labels = defaultdict(dict)
    for row in tables.rows("assay_results"):
        if row.active is not None and row.db_index in tables.compounds:
            campaign_labels = labels[row.campaign_id]
            campaign_labels[row.db_index] = row.active or campaign_labels.get(
                row.db_index, False
            )
    trainable_campaigns = {
        c for c in labels if len({a for key, a in labels[c].items() if key % 5}) == 2
    }
    predictions = (
        models.activity_model(spark, tables.folder).toPandas().sort_values("db_index")
    )
    assert set(predictions.campaign_id) == trainable_campaigns
    assert predictions.probability.between(0, 1).all()

    vectors = to_dense_matrix(tables.compounds.values())
    keys = list(tables.compounds)
    for campaign_id, rows in predictions.groupby("campaign_id"):
        campaign_labels = labels[campaign_id]
        roles = np.array(
            [
                ("train" if k % 5 else "test") if k in campaign_labels else "unlabelled"
                for k in keys
            ]
        )
        assert (list(rows.db_index), list(rows.role)) == (keys, list(roles))
        active = np.array([campaign_labels.get(k, False) for k in keys])
        train, test = roles == "train", roles == "test"
        expected_actives = vectors[train].sum(axis=0) * active[train].mean()
        baseline_scores = vectors @ np.log(
            (vectors[train & active].sum(axis=0) + 1) / (expected_actives + 1)
        )
        if len(set(active[test])) == 2:
            model_auc = auc(rows.probability.to_numpy()[test], active[test])
            assert model_auc >= auc(baseline_scores[test].round(9), active[test]) - 0.01
        if test.sum() >= 100:
            assert rows.probability[test].mean() == pytest.approx(
                active[test].mean(), abs=0.1
            )


def test_logp_model_beats_median_baseline_on_held_out_records(spark, tables):
    library = tables.arrow("vendor_library").to_pandas()
    library = library.loc[[plain.status(smiles) == "ok" for smiles in library.smiles]]
    predictions = models.predict_logp(spark, tables.folder).toPandas()
    rows = pd.merge(library, predictions, on="line_no", validate="1:1")
    assert len(rows) == len(library) == len(predictions)
    roles = np.where(
        rows.logp.abs() <= 20, np.where(rows.line_no % 5, "train", "test"), "unlabelled"
    )
    assert list(rows.role) == list(roles)
    assert np.isfinite(rows.predicted_logp).all()
    assert (rows.groupby("smiles").predicted_logp.nunique() == 1).all()
    train = rows[rows.role == "train"]
    test = rows[rows.role == "test"]
    if len(train) >= 500:
        median_abs_error = (test.predicted_logp - test.logp).abs().median()
        assert (
            median_abs_error <= 0.4 * (test.logp - train.logp.median()).abs().median()
        )
