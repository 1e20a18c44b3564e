"""The whole corpus pipeline on a small table."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    rng = random.Random(9)
    def prose(n=120):
        return " ".join("".join(rng.choices("abdefgilmnorstu", k=rng.randrange(2, 9))) for _ in range(n))
    rows = [(i, prose(), "en", f"s{i % 12}", 700) for i in range(60)]
    junk = [(100 + i, " ".join(w.upper() + "!!" for w in prose(60).split()), "en", "s1", 500) for i in range(60)]
    passage = prose(30)
    rows[7] = (7, rows[7][1] + " " + passage, "en", "s7", 900)
    rows += [(70, rows[3][1], "en", "s2", 700), (71, None, None, None, None), *junk]
    rows += [(200 + i, f"{prose()}\nAll rights reserved by the bakery.", "en", f"s{i}", 700) for i in range(12)]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(i, int(i < 100), 0) for i, *_ in rows if i < 160], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, passage)], "item_id long, text string"),
    }
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id: r.text for r in docs.collect()})
    good, cut, single, clean = kept
    assert set(range(60)) <= set(good) and len(set(good) & set(range(100, 160))) <= 2
    assert "rights" in cut[200] and not any("rights" in cut[200 + i] for i in range(1, 12))
    assert set(cut) - set(single) == {70}
    assert set(single) - set(clean) == {7}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(clean)


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(5)
    a, b, c, d = (" ".join("".join(rng.choices("abdefgilmnorstu", k=6)) for _ in range(80)) for _ in range(4))
    rows = [(None, a), (4, b), (4, b), (None, c), (None, c), (None, d), (8, d), (6, d), (4, a[::-1])]
    docs = spark.createDataFrame([(*r, "k") for r in rows], "doc_id long, text string, row_key string").repartition(3)
    found = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert found.columns == ["doc_id", "text", "row_key"] and {r.row_key for r in found.collect()} == {"k"}
    assert sorted((tuple(r)[:2] for r in found.collect()), key=str) == sorted([(None, a), (4, b), (None, c), (6, d), (4, a[::-1])], key=str)
