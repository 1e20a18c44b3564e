"""The corpus jobs on the small tables: one row per document or page, and digests that follow from the texts."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from sourdough.llm import queries


@pytest.fixture(scope="module")
def location():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize("job", [
    queries.benchmark_overlap, queries.quality_verdicts, queries.without_boilerplate, queries.near_duplicate_groups, queries.quality_scores,
    queries.without_repeated_passages, queries.personal_data_spans,
    queries.aligned_tokens, queries.similar_documents,
])
def test_every_document_has_a_row(spark, location, job):
    ids = sorted(r.doc_id for r in queries.table(spark, location, "documents").select("doc_id").collect())
    assert sorted(r.doc_id for r in job(spark, location).collect()) == ids


def test_digests_follow_from_the_lists(spark, location):
    rows = queries.personal_data_spans(spark, location).collect()
    assert sum(r.n_email + r.n_ip + r.n_card + r.n_phone for r in rows) > 0
    for r in rows:
        fixed = ",".join(s for s in r.spans.split(",") if s and not s.startswith("secret"))
        assert r.base_sha256 == hashlib.sha256(fixed.encode()).hexdigest()
        assert r.n_phone == r.spans.count("phone:")
    pages = queries.page_texts(spark, location)
    assert pages.where(F.length("text") != F.col("n_chars")).count() == 0
    packed = queries.packed_documents(spark, location).groupBy("sequence_id").agg(F.sum("length").alias("n"))
    assert packed.where("n > 2048").count() == 0
