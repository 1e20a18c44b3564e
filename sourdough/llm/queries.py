"""Corpus jobs over the tables ``documents``, ``pages``, ``benchmark`` and ``labels`` of a folder.

Each job reads its whole tables, runs one operator and returns a digest of its output with one row per document,
page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sourdough.llm import (
    decontamination,
    hard_negatives,
    html_text,
    line_dedup,
    minhash,
    packing,
    personal_data,
    quality_model,
    quality_rules,
    repeats,
    simhash,
    token_alignment,
)
from sourdough.session import work_folder

#: File of the tokenizer that packing uses, in the folder named by TOKENIZER_DIR.
TOKENIZER = "word_bpe_49k.json"
#: Files of the two tokenizers that are aligned, in the same folder.
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
#: Numeric columns of ``documents`` that the quality model may use.
METADATA = ("n_chars",)
#: Documents that score lower are rejected.
PASSING_SCORE = 0.7


def table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Every document's tokens, packed into sequences of at most 2048, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(table(spark, location, "documents"), tokenizer_path())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_overlap(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document lie in a 10-word passage of a benchmark item, and of which items."""
    found = decontamination.find_passages(table(spark, location, "documents"), table(spark, location, "benchmark"))
    hit = F.aggregate(
        F.sort_array(F.transform("matches", lambda m: F.struct(m.start.alias("start"), (m.start + m.length).alias("end")))),
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).cast("long").alias("end")),
        lambda seen, m: F.struct(
            (seen.words + F.greatest(m.end - F.greatest(m.start, seen.end), F.lit(0))).alias("words"),
            F.greatest(m.end, seen.end).alias("end"),
        ),
        lambda seen: seen.words,
    )
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m.item_id)))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.size("matches") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id among the documents linked to it."""
    work_folder(spark)
    groups = simhash.near_duplicates(table(spark, location, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def held_out(parts: int, left: int) -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % parts == left


def train_quality_model(spark: SparkSession, location: str) -> quality_model.FactorisationMachine:
    """A quality model from the labelled documents that are not held out."""
    labels = table(spark, location, "labels").where(~held_out(4, 2)).select("doc_id", F.col("quality").alias("label"))
    return quality_model.train(table(spark, location, "documents"), labels, METADATA)


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """Each document's quality score, and whether it passes."""
    model = train_quality_model(spark, location)
    scores = quality_model.score(table(spark, location, "documents"), model, METADATA)
    return scores.select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= PASSING_SCORE).cast("int").alias("predicted")
    )


def without_repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document repeat an earlier 20-word passage, and a digest of the words that stay."""
    work_folder(spark)
    cut = repeats.without_repeats(table(spark, location, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The main text of every web page and its length."""
    texts = html_text.extract_text(table(spark, location, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Counts behind the quality rules for each document, and whether it is kept."""
    work_folder(spark)
    return quality_rules.judge(table(spark, location, "documents"))


def without_boilerplate(spark: SparkSession, location: str) -> DataFrame:
    """Each document's text without the lines that many sources share."""
    work_folder(spark)
    return line_dedup.without_shared_lines(table(spark, location, "documents")).select("doc_id", "source", "text")


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    work_folder(spark)
    found = personal_data.find_personal_data(table(spark, location, "documents"))
    kinds = ("email", "ip", "card", "phone")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    found_kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(found_kinds) - F.size(F.array_remove(found_kinds, kind))).cast("long").alias(f"n_{kind}") for kind in kinds]
    fixed = F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *counts, F.sha2(listed(fixed), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def aligned_tokens(spark: SparkSession, location: str) -> DataFrame:
    """How two tokenizers' tokens overlap in each document, and a digest of the groups in which their ends meet."""
    work_folder(spark)
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ALIGNED_TOKENIZERS]

    def digest(groups: Column) -> Column:
        return F.when(groups == "", "").otherwise(F.sha2(groups, 256))

    aligned = token_alignment.align(table(spark, location, "documents"), *paths, stored=digest)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def mined_negatives(spark: SparkSession, location: str) -> DataFrame:
    """Hard negatives for every hundredth vector. One label in seven is shifted first, as wrong labels are what mining meets."""
    work_folder(spark)
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(table(spark, location, "embeddings").withColumn("label", shifted), F.col("vec_id") % 100 == 0)


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents whose shingle sets overlap in at least 80 %, each named by its smallest id."""
    work_folder(spark)
    return minhash.near_duplicates(table(spark, location, "documents"))
