"""Packing: every token of every document lies in exactly one piece, with little padding and even cost."""

from __future__ import annotations

import os
import random

import pytest

from sourdough.llm.packing import WordIds, balance, pack_documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_balance_fills_sequences_and_evens_cost():
    rng = random.Random(1)
    lengths = [rng.randrange(1, 900) for _ in range(3000)] + [5000]
    used, cost = {}, {}
    for _, _, n, sequence, offset in balance(lengths, 2048, 1.0, 1 / 4096):
        assert offset == used.get(sequence, 0)
        used[sequence] = offset + n
        cost[sequence] = cost.get(sequence, 0) + n + n * n / 4096
    assert sum(used.values()) == sum(lengths) and max(used.values()) <= 2048
    assert len(used) * 2048 - sum(lengths) < 2048
    even = sorted(cost.values())
    assert even[-len(even) // 10] < 1.15 * even[len(even) // 10]


def test_pieces_hold_the_ids_of_the_tokenizer(spark, path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    odd = "It's 42.5% of\x0bthe  «Été», ét É. l'eau ΟΔΟΣ. x<|endoftext|>y don't. 'tis ß. İ. \x1c a"
    rows = [(1, odd), (2, None), (3, ""), (4, "word " * 5000), (5, "x" * 9000), (5, "again"), (None, "no id")]
    frame = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, length int").coalesce(1)
    pieces = pack_documents(frame, path).collect()
    wanted = sorted((d or 0, tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for d, t in rows)
    found = {}
    for p in sorted(pieces, key=lambda p: (p.doc_id or 0, p.doc_tokens, p.start)):
        assert len(p.ids) == 4 * p.length
        ids = found.setdefault((p.doc_id or 0, p.doc_tokens), [])
        assert p.start == len(ids)
        ids += [int.from_bytes(p.ids[i : i + 4], "little") for i in range(0, len(p.ids), 4)]
    assert sorted((d, ids) for (d, _), ids in found.items()) == wanted


def test_long_words_are_not_kept(path):
    words = WordIds(path)
    line = "\u9eb5\u5305" * 300
    assert words.encode(f"{line} bun") == WordIds(path, longest=1000).encode(f"{line} bun")
    assert list(words) == ["bun"]


def test_no_documents(spark, path):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), path).collect() == []
