"""Brute-force reference implementations of the corpus operators."""

import re

import numpy as np
import xxhash


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    bits = [
        2 * sum(value >> bit & 1 for value in hashes) > len(hashes) for bit in range(64)
    ]
    return sum(is_set << bit for bit, is_set in enumerate(bits)) - (bits[63] << 64)


def label_connected_components(
    ids: list[int], fingerprints: list[int], max_distance: int = 3
) -> list[int]:
    """Propagate the minimum id between fingerprints within Hamming distance ``max_distance``."""
    values = np.array(fingerprints).view(np.uint64)
    labels = np.array(ids)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    while (
        new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)
    ).tolist() != list(labels):
        labels = new_labels
    return labels.tolist()


def brute_force_top_k(
    vectors: dict[int, list], query_ids: list[int], k: int
) -> list[tuple]:
    results = []
    for query_id in query_ids:
        query = vectors[query_id]
        candidates = [
            vec_id
            for vec_id in vectors
            if vec_id != query_id and len(vectors[vec_id]) == len(query)
        ]
        scores = {
            vec_id: np.cumsum(np.multiply(query, vectors[vec_id]))[-1].item()
            for vec_id in candidates
        }
        top_k = sorted(candidates, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_k, start=1)
        ]
    return results
