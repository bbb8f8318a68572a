"""Brute-force reference implementation of near-duplicate clustering, using all-pairs comparison."""

import re
from fractions import Fraction
from itertools import combinations


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def find_near_duplicates(texts: dict[int, str | None], threshold: str) -> list[tuple]:
    """Return (id, shingle count, smallest id in the cluster, whether the two ids match) for each document."""
    shingle_sets = {doc_id: shingles(text) for doc_id, text in sorted(texts.items())}
    min_jaccard = Fraction(threshold)
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets.items(), 2):
        if not set_a.isdisjoint(set_b) and len(set_a & set_b) >= min_jaccard * len(
            set_a | set_b
        ):
            merged = clusters[id_a] | clusters[id_b]
            clusters.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(ids), min(ids) == doc_id)
        for doc_id, ids in clusters.items()
    ]
