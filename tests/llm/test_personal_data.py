"""Personal data against the same rules in plain Python. All addresses, numbers and passwords are made up for the test."""

from __future__ import annotations

import random
import re

from sourdough.llm.personal_data import find_personal_data

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(part) <= 255 for part in match.split("."))
    if kind == "card":
        total = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return 8 <= len(digits) <= 15 if kind == "phone" else True


def plainly(text: str) -> list[tuple[str, int, int]]:
    return [(k, m.start(), m.end()) for k, rule in RULES.items() for m in re.finditer(rule, text) if passes(k, m[0])]


def sample() -> list[str | None]:
    rng = random.Random(3)
    parts = [
        "a@b.co", "x.y+z@mail-1.example.com.", "é@b.c", "a@b", "a@b.c@d.e", "_q@r.s_t@u.v", "10.0.0.1", "1.2.3.4.5.6.7.8", "256.1.1.1", "0001.2.3.255",
        "4111 1111 1111 1111", "4111-1111-1111-1111", "4111111111111112", "4111  1111", "12--34", "5", "+1 (555) 010-9999", "+49.30.123456", "+12", "\U0001f35e", "café", "\n", "=",
    ]
    rows = ["".join(rng.choice(parts) + rng.choice(["", " ", " ", "-"]) for _ in range(rng.randrange(14))) for _ in range(400)]
    return [*rows, None, "", "1 2 " * 30_000, "a" * 100_000 + "@b.c", "a@b" + ".c" * 200_000, "no data"]


def test_fixed_patterns_match_plain_python(spark):
    rows = list(enumerate(sample()))
    found = find_personal_data(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string"))
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans if s.kind != "secret"] for r in found.collect()}
    assert got == {d: plainly(t or "") for d, t in rows}


def test_trusted_labels_reveal_new_values(spark):
    rows = [(i, f"login password=ab{i}cd34ef56ab78cd90 end") for i in range(5)] + [(9, "é password=hunter2x now"), (10, "note: breadth and depth")]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[9] == [("secret", 11, 19)]
    assert found[10] == []


def test_labels_are_found_along_a_chain_of_any_length(spark):
    """Each label shares half its values with the one before it; only the first holds seeds. All values are made up."""
    names = ["token", "secret", "session", "login", "account", "member", "badge"]
    values = [[f"{name}x{i}" for i in range(3)] for name in "abcdefgh"]
    rows = [(i, f"token=ab{i}cd34ef56ab78cd90") for i in range(5)]
    rows += [(10 * n + i, f"{name}={v}") for n, name in enumerate(names, 1) for i, v in enumerate(values[n - 1] + values[n])]
    rows = [(d, t.replace("x", "shared")) for d, t in rows]
    found = {r.doc_id: len(r.spans) for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"), least_score=0.4).collect()}
    assert found == {d: 1 for d, _ in rows}


def test_no_documents(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
