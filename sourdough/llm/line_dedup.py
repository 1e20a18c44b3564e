"""Removing lines that many sites share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourdough.llm.sizes import sent_if_small

NOT_BLANK = r"[^\x20\x09-\x0D]"


def line_occurrences(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``site`` and the hash of every line that is not blank."""
    lines = documents.select(
        F.col("doc_id"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("site"), F.explode(F.split("text", "\n")).alias("line")
    )
    return lines.where(F.col("line").rlike(NOT_BLANK)).select("doc_id", "site", F.xxhash64("line").alias("line"))


def shared_lines(documents: DataFrame, sites: int = 10, error: float = 0.1) -> DataFrame:
    """Hashes of the lines found on at least ``sites`` sites, with the smallest doc_id that has each.

    Every line has a HyperLogLog sketch of its sites, merged as tasks are. Lines estimated at half to twice the limit are
    counted exactly.
    """
    lines = line_occurrences(documents)
    spread = lines.groupBy("line").agg(F.approx_count_distinct("site", error).alias("about"), F.min("doc_id").alias("home"))
    wide = spread.where(F.col("about") >= sites / 2).checkpoint()
    near = wide.where(F.col("about") <= 2 * sites)
    exact = (
        lines.join(sent_if_small(near.select("line"), F.lit(16)), "line").groupBy("line", "site").agg(F.lit(1).alias("one"))
        .groupBy("line").count().where(F.col("count") >= sites)
    )
    return wide.where(F.col("about") > 2 * sites).select("line", "home").union(near.join(exact, "line").select("line", "home"))


def without_shared_lines(documents: DataFrame, sites: int = 10) -> DataFrame:
    """Remove lines that stand on at least ``sites`` sites from all documents but the first that has them.

    ``documents`` has ``doc_id``, ``text`` and ``source``, its site. The line stays in the document with the smallest
    id, so nothing is lost altogether, and the first of many copies stays whole. All columns come back, with the
    remaining lines as ``text``; a document may be left empty.

    Blank lines are never removed. A null text stays null, and null sources count as one site. A line of documents
    that all lack an id is removed from all. Repeated rows are treated alike.
    """
    shared = shared_lines(documents, sites).checkpoint()
    cuts = (
        line_occurrences(documents).join(sent_if_small(shared, F.lit(24)), "line")
        .where(~F.col("doc_id").eqNullSafe(F.col("home")) | F.col("home").isNull())
        .groupBy("doc_id").agg(F.collect_set("line").alias("cut_lines")).checkpoint()
    )
    cuts = sent_if_small(cuts, F.size("cut_lines") * 8 + 24).withColumnRenamed("doc_id", "cut_id")
    rows = documents.select(F.struct("*").alias("row"))  # so that no column of the documents can clash
    joined = rows.join(cuts, F.col("row.doc_id").eqNullSafe(F.col("cut_id")), "left")
    lines = F.split("row.text", "\n")
    rest = F.array_join(F.filter(lines, lambda line: ~line.rlike(NOT_BLANK) | ~F.array_contains("cut_lines", F.xxhash64(line))), "\n")
    text = F.when(F.col("cut_lines").isNull(), F.col("row.text")).otherwise(rest)
    return joined.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])
