"""Aligned tokens against a version that compares every pair of whole-text tokens."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sourdough.llm import token_alignment
from sourdough.llm.packing import byte_symbols
from sourdough.llm.token_alignment import align


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def intervals(tokens: list[tuple[int, bytes]]) -> list[tuple[int, int, int]]:
    found, at = [], 0
    for i, data in tokens:
        found.append((i, at, at + len(data)))
        at += len(data)
    return found


def plain(paths: tuple[str, str], texts: list[str | None]) -> list[tuple]:
    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    symbols = {s: b for b, s in byte_symbols().items()}
    tokens = []
    for text in texts:
        a = [(i, bytes(symbols[c] for c in first.id_to_token(i))) for i in (first.encode(f" {text}", add_special_tokens=False).ids if text else [])]
        b = [
            (i, bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
            for i in (second.encode(text) if text else [])
        ]
        whole = f" {text}".encode()
        same = b"".join(x for _, x in a) == whole and b"".join(x for _, x in b) == whole
        tokens.append((intervals(a), intervals(b)) if same else ([], []))
    links = [[(i, j) for i, s, e in a for j, t, f in b if s < f and t < e] for a, b in tokens]
    counts = Counter(pair for found in links for pair in found)
    best = {j: max(n for (_, k), n in counts.items() if k == j) for _, j in counts}
    rows = []
    for (a, b), found in zip(tokens, links, strict=True):
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups = [
            f"{','.join(str(i) for i, s, e in a if start <= s < end)}|{','.join(str(i) for i, s, e in b if start <= s < end)}"
            for start, end in zip([0, *ends], ends, strict=False)
        ]
        rows.append((
            len(a), len(b), len(groups), len(found), sum(counts[p] == best[p[1]] for p in found), sum(counts[p] for p in found), ";".join(groups),
        ))
    return rows


@pytest.mark.parametrize("pair_share", [1_000_000, 40])
def test_groups_and_links_match_all_pairs(spark, paths, pair_share):
    rng = random.Random(6)
    words = "the Bäckerei's flour, 42.5% überall 日本語のパン résumé <|endoftext|> <s> x<0x41> don't\n  tab\t\tend   \x1c \U0001f956 naïve-ish".split(" ")
    texts = [" ".join(rng.choice(words) for _ in range(rng.randrange(1, 60))) for _ in range(60)]
    texts += [None, "", " ", "  two  spaces ", "\n", "a", "word " * 300, texts[0], texts[0], "▁", "the ▁y flour"]
    frame = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, row int, pair string")
    found = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups) for r in align(frame, *paths, pair_share=pair_share).collect()}
    assert [found[i] for i in range(len(texts))] == plain(paths, texts)
    assert sum(r[2] < r[3] for r in found.values()) > 40


def test_empty_table_and_repeated_ids(spark, paths):
    schema = "doc_id long, text string"
    assert align(spark.createDataFrame([], schema), *paths).collect() == []
    rows = align(spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a")], schema), *paths).collect()
    assert sorted(r.n_a for r in rows) == [1, 2, 2]


def test_few_texts_are_aligned_at_a_time(spark, paths, monkeypatch):
    align_slice, most = token_alignment.align_slice, 2 << 20

    def checked(load, batch):
        size = sum(len(text) for text in batch.column("text").to_pylist())
        if size > most:
            raise ValueError(f"{size} bytes at a time")
        return align_slice(load, batch)

    monkeypatch.setattr(token_alignment, "align_slice", checked)
    text = "bread and butter " * 20_000
    rows = align(spark.createDataFrame([(i, text) for i in range(12)], "doc_id long, text string").coalesce(1), *paths).collect()
    assert len({(r.n_a, r.n_b, r.n_links) for r in rows}) == 1
    assert len(rows) == 12
