"""Quality rules and shared lines against plain counts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from sourdough.llm.line_dedup import without_shared_lines
from sourdough.llm.quality_rules import judge

SCHEMA = "doc_id long, text string, source string, n_words string"
BLANK = " \t\n\x0b\x0c\r"


def sample() -> list[tuple[int | None, str | None, str | None]]:
    rng = random.Random(6)
    lines = [" ".join(rng.choices(["the", "of", "é#", "a|b", "<x>", "flour"], k=rng.randrange(7))) for _ in range(40)]
    rows = [(i, "\n".join(rng.choice(lines) + rng.choice(["", " ", "\t", "\x0b1"]) for _ in range(rng.randrange(30))), f"s{rng.randrange(9)}") for i in range(200)]
    return [*rows, (200, None, None), (201, "", "s1"), (202, "w " * 20_000, "s1"), (203, " \n\r\n", "s2"), (None, "a b c a b c", None)]


def plain_measures(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) for k in range(3) if windows[tuple(words[i : i + 3])] > 1}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_match_plain_counts(spark):
    rows = sample()
    found = judge(spark.createDataFrame([(*r, "") for r in rows], SCHEMA)).collect()
    assert len(found) == len(rows)
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found}
    assert got == {d: plain_measures(t or "") for d, t, _ in rows}
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in found)
    assert not any(r.kept and r.base_failed for r in found)


def test_bad_sites_need_less_proof(spark):
    rng = random.Random(1)
    def text(junk):
        return " ".join(f"w{rng.randrange(10**6)}" + "##" * (i % 2) * junk for i in range(80))
    rows = [(i, text(i % 10 < 9), "bad", "") for i in range(60)] + [(100 + i, text(i % 10 < 1), "good", "") for i in range(60)]
    kept = {r.doc_id: r.kept for r in judge(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [kept[i] for i in range(60)] == [i % 10 == 9 for i in range(60)]
    assert all(kept[100 + i] for i in range(60))


def test_shared_lines_stay_once(spark):
    rows = sample()
    sites, home = defaultdict(set), {}
    for d, text, source in rows:
        for line in (text or "").split("\n"):
            if line.strip(" "):
                sites[line].add(source or "")
                home[line] = min(home.get(line, 10**9), 10**9 if d is None else d)
    found = without_shared_lines(spark.createDataFrame([(*r, "keep") for r in rows], SCHEMA), 8)
    assert found.columns == ["doc_id", "text", "source", "n_words"]
    wanted = {
        d: None if text is None else "\n".join(x for x in text.split("\n") if not x.strip(BLANK) or len(sites[x]) < 8 or home[x] == d)
        for d, text, _ in rows
    }
    assert {r.doc_id: r.text for r in found.collect()} == wanted
    assert any(wanted[d] != t for d, t, _ in rows)


def test_no_documents(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert judge(none).collect() == without_shared_lines(none).collect() == []


def test_blank_lines_stay_whatever_their_line_ends(spark):
    rows = [(i, f"text {i}\r\n\r\n\t\nShared by all.\r\nend {i}", f"s{i}", 1, "k") for i in range(12)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, cut_lines int, cut_id string")
    found = {r.doc_id: tuple(r) for r in without_shared_lines(frame).collect()}
    assert found[0] == rows[0]
    assert all(found[i] == (i, f"text {i}\r\n\r\n\t\nend {i}", f"s{i}", 1, "k") for i in range(1, 12))
