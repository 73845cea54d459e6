"""Sequential reference implementations of the search and clustering algorithms."""

from __future__ import annotations

from collections import Counter, defaultdict
from functools import cache
from hashlib import md5

import numpy as np

from tests.plain_chemistry import fingerprint, morgan_bits
from tests.support import score

Vectors = dict[int, bytes]


@cache
def _build_sign_matrix() -> np.ndarray:
    digits = (
        md5(f"42:{i}:{j}".encode()).hexdigest()[7]
        for i in range(1024)
        for j in range(1024)
    )
    return np.array([1 - 2 * (int(digit, 16) % 2) for digit in digits]).reshape(
        1024, 1024
    )


@cache
def signature(smiles: str | None) -> str | None:
    positions = morgan_bits(smiles)
    if positions is None:
        return None
    return (
        np.packbits(_build_sign_matrix()[positions].sum(axis=0) > 0, bitorder="little")
        .tobytes()
        .hex()
    )


def search_shards(catalog: list[tuple], query: str) -> list[tuple]:
    """Rerank each shard's 20 nearest hits and return the top 20 as (rank, key, id, SMILES, score)."""
    shards = defaultdict(list)
    for key, compound_id, smiles, *_ in catalog:
        if signature(smiles):
            distance = (
                int(signature(smiles), 16) ^ int(signature(query), 16)
            ).bit_count()
            shards[key // 100_000].append((distance, key, compound_id, smiles))
    scored = sorted(
        (-score(fingerprint(smiles), fingerprint(query)), key, compound_id, smiles)
        for shard in shards.values()
        for _, key, compound_id, smiles in sorted(shard)[:20]
    )
    return [(rank, *hit[1:], -hit[0]) for rank, hit in enumerate(scored[:20], start=1)]


def cluster_by_sphere_exclusion(
    compounds: Vectors, threshold: float = 0.8
) -> list[tuple]:
    neighbours = {
        key: [
            other_key
            for other_key, other_vector in compounds.items()
            if other_key != key and score(vector, other_vector) >= threshold
        ]
        for key, vector in compounds.items()
    }
    centre_by_key: dict[int, int] = {}
    for key in sorted(compounds, key=lambda key: (-len(neighbours[key]), key)):
        if key not in centre_by_key:
            for member in [key, *neighbours[key]]:
                centre_by_key.setdefault(member, key)
    sizes = Counter(centre_by_key.values())
    return [
        (key, len(neighbours[key]), centre_by_key[key], sizes[centre_by_key[key]])
        for key in compounds
    ]


def pick_maxmin(compounds: Vectors, n_picks: int) -> list[tuple]:
    max_similarity = {key: -1.0 for key, vector in compounds.items() if any(vector)}
    picks: list[tuple] = []
    while max_similarity and len(picks) < n_picks:
        pick = min(max_similarity, key=lambda key: (max_similarity[key], key))
        picks.append((len(picks) + 1, pick, max_similarity[pick] if picks else None))
        del max_similarity[pick]
        for key in max_similarity:
            max_similarity[key] = max(
                max_similarity[key], score(compounds[key], compounds[pick])
            )
    return picks


def varied_hits(compounds: Vectors, queries: Vectors, k: int) -> list[tuple]:
    hits = []
    for query_id, query in queries.items():
        selected_vectors: list[bytes] = []
        for neg_score, key in sorted(
            (-score(vector, query), key) for key, vector in compounds.items()
        ):
            if neg_score > -0.3 or len(selected_vectors) == k:
                break
            if all(
                score(compounds[key], selected) < 0.8 for selected in selected_vectors
            ):
                selected_vectors.append(compounds[key])
                hits.append((query_id, len(selected_vectors), key, -neg_score))
    return hits


def alerts(changes: list, queries: list) -> set[tuple]:
    return {
        (change.change_id, query.query_id, change.id, score(change_fp, query_fp))
        for change in changes
        if change.op in ("add", "amend") and (change_fp := fingerprint(change.smiles))
        for query in queries
        if (query_fp := fingerprint(query.query_smiles))
        and score(change_fp, query_fp) >= 0.6
    }
