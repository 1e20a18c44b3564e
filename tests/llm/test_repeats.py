"""Repeated passages against a comparison of all windows."""

from __future__ import annotations

import random

import numpy as np

from sourdough.llm import repeats
from sourdough.llm.repeats import without_repeats


def plainly(rows: list[tuple[int, str | None]], window: int) -> dict[int, str]:
    split = {d: (t or "").split() for d, t in rows}
    earliest: dict[tuple, tuple[int, int]] = {}
    for d in sorted(split):
        for s in range(len(split[d]) - window + 1):
            earliest.setdefault(tuple(split[d][s : s + window]), (d, s))
    out = {}
    for d, words in split.items():
        cut = {i for s in range(len(words) - window + 1) if earliest[tuple(words[s : s + window])] != (d, s) for i in range(s, s + window)}
        out[d] = " ".join(w for i, w in enumerate(words) if i not in cut)
    return out


def sample() -> list[tuple[int, str | None]]:
    rng = random.Random(4)
    passages = [" ".join(rng.choices("abcdefghij", k=12)) for _ in range(6)]
    rows = []
    for d in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.4 else " ".join(f"{rng.randrange(500)}é" for _ in range(rng.randrange(15))) for _ in range(6)]
        rows.append((d, "\n ".join(parts)))
    return [*rows, (200, None), (201, "x " * 3000), (202, "short"), (203, rows[3][1]), (204, rows[3][1])]


def test_cuts_match_a_comparison_of_all_windows(spark, monkeypatch):
    rows = sample()
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_words int").repartition(5)
    whole = repeats.removal_runs
    for bucket_words in (300, 4_000_000):
        monkeypatch.setattr(repeats, "removal_runs", lambda d, w, b=bucket_words: whole(d, w, b))
        found = without_repeats(frame, 8).collect()
        assert {r.doc_id: r.text for r in found} == plainly(rows, 8)
        assert all(r.n_words - r.n_removed == len(r.text.split()) for r in found)


def test_shuffled_join_gives_the_same_rows(spark):
    frame = spark.createDataFrame(sample(), "doc_id long, text string")
    assert sorted(without_repeats(frame, 8, broadcast_bytes=0).collect()) == sorted(without_repeats(frame, 8).collect())


def test_repeated_rows_and_null_ids(spark):
    text = " ".join(map(str, range(30)))
    frame = spark.createDataFrame([(5, text), (5, text), (None, text), (None, None)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in without_repeats(frame).collect())
    assert found == [(0, 0, 0), (0, 30, 30), (5, 30, 0), (5, 30, 0)]
    assert without_repeats(frame.limit(0)).collect() == []


def test_copies_of_one_text_spread_over_all_groups():
    ids, one = np.arange(0, 8000, 8), np.full(1000, 7, np.uint64)
    packed = dict(repeats.packed_starts(ids, one, np.arange(1000), np.zeros(1000, np.int64), 8))
    sizes = [len(repeats.unpacked_starts(starts)[0]) for starts in packed.values()]
    assert len(sizes) == 8 and sum(sizes) == 1000 and max(sizes) < 200


def test_repeated_rows_of_one_document_are_read_once():
    found = repeats.Windows(np.array([9, 9, 9, 2]), [b"a b c", b"a b c", b"d e f", b"a b c"], 2)
    assert found.doc_ids.tolist() == [2, 9, 9] and len(found.hashes) == 6
