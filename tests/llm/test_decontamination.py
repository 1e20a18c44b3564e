"""Benchmark passages against a search of every position."""

from __future__ import annotations

import random

from sourdough.llm.decontamination import Phrases, find_passages, without_passages, words_of


def sample():
    rng = random.Random(7)
    words = [f"w{i}" for i in range(9)]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(80)))) for i in range(60)] + [(60, None), (61, "W1-w2, É3")]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([0, 2, 5, 9])))) for i in range(30)] + [(30, None), (2, "w2 É3")]
    return docs, items


def occurrences(docs, items, length):
    for doc_id, text in docs:
        words = words_of((text or "").encode())
        for item_id, phrase in items:
            parts = words_of((phrase or "").encode())
            for i in range(max(1, len(parts) - length + 1) if parts else 0):
                window = parts[i : i + length]
                for s in range(len(words) - len(window) + 1):
                    if words[s : s + len(window)] == window:
                        yield doc_id, str(item_id), s, len(window)


def test_exact_matches_in_any_number_of_blocks(spark):
    docs, items = sample()
    frame = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, matches string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    for block_words in (40, 10_000):
        rows = find_passages(frame, tests, 4, block_words=block_words).collect()
        found = sorted((r.doc_id, m.item_id, m.start, m.length) for r in rows for m in r.matches)
        assert found == sorted(occurrences(docs, items, 4))
        assert {r.doc_id: r.n_words for r in rows} == {d: len(words_of((t or "").encode())) for d, t in docs}


def test_proximity_matches(spark):
    docs = spark.createDataFrame([(1, "alpha x beta y gamma"), (2, "gamma beta alpha"), (3, "alpha beta")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "alpha beta gamma")], "item_id string, text string")
    near = {r.doc_id: {m.exact for m in r.matches} for r in find_passages(docs, items, 3, slack=2).collect()}
    assert near == {1: {False}, 2: {False}, 3: set()}


def test_filter_keeps_clean_rows_whole(spark):
    docs, items = sample()
    frame = spark.createDataFrame([(*d, None) for d in docs], "doc_id long, text string, keep string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    dirty = {d for d, *_ in occurrences(docs, items, 4)}
    kept = without_passages(frame, tests, 4)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, _ in docs} - dirty


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert [(r.n_words, r.matches) for r in find_passages(one, none).collect()] == [(2, [])]
    assert without_passages(one, none).count() == 1
    assert find_passages(one.limit(0), none).collect() == []
    assert len(Phrases([], 10).windows) == 0
