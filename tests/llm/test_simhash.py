"""SimHash fingerprints and groups against a bit-by-bit version."""

from __future__ import annotations

import random

import xxhash

from sourdough.llm.simhash import links, near_duplicates, simhash


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints: dict[int, int], radius: int) -> dict[int, int]:
    group = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius:
                    group[a] = group[b] = min(group[a], group[b])
    return group


def texts(n: int) -> list[str]:
    rng = random.Random(5)
    out = ["", "one", "one two three", "a b c d", "A B\tC\nD", " \n ", "é É x y z"]
    while len(out) < n:
        words = [rng.choice("red green blue grey black white pink".split()) + str(rng.randrange(40)) for _ in range(300)]
        out.append(" ".join(words))
        out.append(" ".join(words[:-1]))
        out.append(" ".join([*words[:150], "new", *words[150:]]))
    return out


def test_fingerprints_match_bit_by_bit_counts():
    rows = texts(40)
    assert simhash([t.encode() for t in rows]).tolist() == [plain_fingerprint(t) for t in rows]
    assert simhash([]).tolist() == []


def test_groups_match_all_pairs(spark):
    rows = list(enumerate(texts(60))) + [(900, None), (901, "a b c d")]
    prints = {d: plain_fingerprint(t or "") for d, t in rows}
    frame = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, fingerprint string")
    found = {r.doc_id: r.component_id for r in near_duplicates(frame).collect()}
    assert found == plain_groups(prints, 4)
    assert len(set(found.values())) < len(found) - 10


def test_crowded_band_values_are_split_without_losing_links(spark):
    rng = random.Random(3)
    base = rng.getrandbits(62)
    prints = {i: base ^ sum(1 << b for b in rng.sample(range(40), 3)) for i in range(120)}
    frame = spark.createDataFrame([(p,) for p in set(prints.values())], "fingerprint long")
    from sourdough.llm.components import smallest_reachable

    for cell_rows in (7, 10_000):
        found = {r.node: r.component for r in smallest_reachable(links(frame, 4, cell_rows)).collect()}
        wanted = plain_groups(prints, 4)
        least = {g: min(prints[d] for d in prints if wanted[d] == g) for g in set(wanted.values())}
        assert {p: found.get(p, p) for p in prints.values()} == {prints[d]: least[wanted[d]] for d in prints}


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).collect() == []
    rows = near_duplicates(spark.createDataFrame([(3, "a b"), (3, "a b"), (None, "a b")], schema)).collect()
    assert [r.component_id for r in rows] == [3, 3, 3]
