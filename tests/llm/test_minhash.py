"""MinHash groups against a comparison of all pairs of full shingle sets."""

from __future__ import annotations

import random

import numpy as np
import pytest

from sourdough.llm.minhash import near_duplicates, sketch


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))) if words else frozenset()


def plain(rows: list[tuple]) -> dict[int, tuple]:
    sets = {d: shingles(t) for d, t, *_ in rows}
    group = {d: d for d in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    return {d: (len(s), group[d], group[d] == d) for d, s in sets.items()}


def copies(groups: int, each: int, length: int = 120) -> list[str]:
    """Made-up texts: copies of a few originals with some words changed, from nearly equal to clearly different."""
    rng = random.Random(8)
    texts = []
    for _ in range(groups):
        words = [f"{rng.choice('red green blue grey black white pink'.split())}{rng.randrange(50)}" for _ in range(length)]
        for i in range(each):
            changed = list(words)
            for place in rng.sample(range(length), i % 9):
                changed[place] = f"new{rng.randrange(10**6)}"
            texts.append(" ".join(changed))
    return texts


@pytest.mark.parametrize("limits", [{}, {"cell_rows": 5, "cell_bytes": 8000}])
def test_groups_match_all_pairs(spark, limits):
    texts = [*copies(6, 40), "", None, " \n", "one two", "ONE\tTwo", "a b c d", "A b C d", "a b c d e", "word " * 3000]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, node string, same int")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame, **limits).collect()}
    assert found == plain(rows)
    assert 10 < len({c for _, c, _ in found.values()}) < 150


def test_estimates_are_close_to_the_similarity():
    rng = np.random.default_rng(1)
    hashes = rng.integers(0, 1 << 64, 3000, dtype=np.uint64)
    _, low = sketch([hashes[:2000], hashes[1000:], hashes[:2000]])
    same = (np.concatenate([low.view(np.uint8) & 15, low.view(np.uint8) >> 4], axis=1)[:2]).T
    same = (same[:, 0] == same[:, 1]).mean()
    assert abs((same - 1 / 16) / (15 / 16) - 1 / 3) < 0.15
    assert (low[0] == low[2]).all()


def test_empty_table_null_ids_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = near_duplicates(spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a b"), (None, "c"), (None, None)], schema)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0, r.kept) for r in rows) == [
        (0, 0, 0, True), (0, 1, 0, True), (0, 1, 3, False), (3, 1, 3, True), (3, 1, 3, True),
    ]
