"""Quality rules for documents, and a verdict on the sites that break them often."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Softer signs of a poor text; one alone does not condemn a document from a trusted site.
SIGNS = {
    "symbols": "10 * n_symbols > word_chars",
    "repeated_lines": "3 * n_dup_lines > n_lines",
    "repeated_words": "4 * n_repeat_words > n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}


def repeated_words(hashes: Column, n_words: Column) -> Column:
    """How many words lie in a window of three words that occurs twice or more in the text.

    ``hashes`` has a hash for each window. Its low part gives way to the window's place, so that one sort of plain
    numbers brings equal windows together and still tells where they are.
    """
    n = F.greatest(n_words, F.lit(1)).cast("long")
    placed = F.sort_array(F.transform(hashes, lambda h, i: h - F.pmod(h, n) + i))
    pairs = F.greatest(F.size(placed) - 1, F.lit(0))
    equal = F.zip_with(
        F.slice(placed, 1, pairs), F.slice(placed, 2, pairs),
        lambda a, b: F.when(a - F.pmod(a, n) == b - F.pmod(b, n), F.array(F.pmod(a, n), F.pmod(b, n))),
    )
    places = F.sort_array(F.array_distinct(F.flatten(F.filter(equal, lambda pair: pair.isNotNull()))))
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        places, start,
        lambda seen, at: F.struct((seen.words + at + 3 - F.greatest(at, seen.end)).alias("words"), (at + 3).alias("end")),
        lambda seen: seen.words,
    )


def measures(documents: DataFrame) -> DataFrame:
    """Counts over the whole text of every row of ``documents(doc_id, text, source)``; a null text is empty."""
    split = documents.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), F.coalesce("text", F.lit("")).alias("text")
    ).select("*", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"))
    after = F.greatest(F.size("words") - 2, F.lit(0))
    windows = F.arrays_zip(*[F.slice("words", i, after).alias(f"w{i}") for i in (1, 2, 3)])
    hashed = split.select(
        "doc_id", "source", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size(F.split("text", r"[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        # halved, so that moving within a cell cannot overflow
        F.transform(windows, lambda w: F.shiftright(F.xxhash64(w["w1"], w["w2"], w["w3"]), 1)).alias("hashes"),
    )
    return hashed.select(
        "doc_id", "source", "n_words", "word_chars", "n_symbols", F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("hashes"), F.col("n_words")).alias("n_repeat_words"),
    )


def judge(documents: DataFrame, least_words: int = 50, most_repeated: float = 0.5, distrust: float = 0.5) -> DataFrame:
    """Measure every row of ``documents(doc_id, text, source)`` and decide whether to keep it.

    A document fails outright with fewer than ``least_words`` words or more than a share of ``most_repeated`` in
    repeated three-word windows. Beyond that its ``SIGNS`` count, and its site: each site's rate of documents with a
    failure or sign is drawn towards the rate of all sites by a beta prior fitted to them, so a site with few
    documents is not judged by chance. From a site whose rate stays above ``distrust`` one sign is enough to drop a
    document; elsewhere it takes two.

    Only counts are shuffled, never texts. A null text has no words, and null sources form one site. Repeated rows
    are judged each; other columns are ignored.
    """
    signs = sum((F.expr(rule).cast("int") for rule in SIGNS.values()), F.lit(0))
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    judged = measures(documents).select("*", failed.alias("base_failed"), signs.alias("signs")).withColumn(
        "site", F.coalesce("source", F.lit(""))
    ).checkpoint()
    sites = judged.groupBy("site").agg(
        F.count("*").alias("n"), F.count_if(F.col("base_failed") | (F.col("signs") > 0)).alias("k")
    )
    spread = sites.select(F.col("n"), (F.col("k") / F.col("n")).alias("rate")).agg(
        F.avg("rate").alias("mean"), F.coalesce(F.var_samp("rate"), F.lit(0.0)).alias("variance")
    )
    mean, variance = spread.first()
    mean = min(max(mean or 0.0, 1e-6), 1 - 1e-6)
    weight = min(max(mean * (1 - mean) / max(variance or 0.0, 1e-9) - 1, 1.0), 1e6)
    rates = sites.select("site", ((F.col("k") + mean * weight) / (F.col("n") + weight)).alias("site_rate"))
    allowed = F.when(F.col("site_rate") > distrust, 0).otherwise(1)
    return judged.join(rates, "site").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("signs") <= allowed)).alias("kept"), "site_rate",
    )
