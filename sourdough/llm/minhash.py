"""Near-duplicate groups of documents by b-bit MinHash.

A document is the set of its shingles. The minima of its hashes under many functions agree between two documents as often
as their sets overlap. Bands of a few minima propose candidates. Of every minimum the sketch keeps only the low bits, so
that a candidate's similarity follows from one exclusive-or and a bit count, corrected for bits that agree by chance.
Candidates that pass are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from sourdough.llm.batches import map_texts, texts_of
from sourdough.llm.components import smallest_reachable
from sourdough.llm.repeats import by_bucket
from sourdough.llm.simhash import shingle_hashes
from sourdough.llm.sizes import sent_if_small
from sourdough.session import fresh_folder

#: Minima in one band, and bands: a pair at 80 % similarity misses all of them with a chance of 3 in a million.
ROWS, BANDS = 4, 24
#: Low bits kept of each minimum, and the bit that marks a difference in a packed word of 16 of them.
BITS, LOWEST = 4, np.uint64(0x1111111111111111)
#: Bytes kept of each hash of a full set: two sets of 20,000 shingles share one by chance in 2 of a million pairs.
HASH_BYTES = 6
MIXER = np.uint64(0x9E3779B97F4A7C15)


def functions(count: int) -> np.ndarray:
    """Odd multipliers; each puts the 64-bit hashes in another order."""
    return np.random.default_rng(42).integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def sketch(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The band values and the packed low bits of the minima of non-empty hash sets, one row each."""
    joined, first = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    minima = np.stack([np.minimum.reduceat(joined * factor, first) for factor in functions(ROWS * BANDS)], axis=1)
    mixed = minima * MIXER
    bands = (mixed ^ mixed >> np.uint64(29)).reshape(-1, BANDS, ROWS) * functions(ROWS)
    bands = (bands.sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)) * MIXER
    low = (mixed >> np.uint64(64 - BITS)).reshape(len(sets), -1, 64 // BITS)
    return bands, np.bitwise_or.reduce(low << np.arange(0, 64, BITS, dtype=np.uint64), axis=2)


def spanning(count: int, close: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect all of ``range(count)`` that hang together by close pairs, fewer than ``count``.

    ``close`` tells which of some ascending numbers are close to one.
    """
    rest = np.arange(count)
    while len(rest) > 1:
        queue, rest = [int(rest[0])], rest[1:]
        for one in queue:  # grows meanwhile
            if not len(rest):
                break
            near = close(one, rest)
            if near.any():
                found = rest[near].tolist()
                yield from ((one, other) for other in found)
                queue += found
                rest = rest[~near]


def likely(sketches: np.ndarray, similarity: float) -> Callable[[int, np.ndarray], np.ndarray]:
    """Pairs whose estimated similarity reaches ``similarity``."""
    chance = 0.5**BITS
    most = ROWS * BANDS * (1 - similarity) * (1 - chance)

    def close(one: int, rest: np.ndarray) -> np.ndarray:
        differ = sketches[rest] ^ sketches[one]
        differ |= differ >> np.uint64(2)
        differ |= differ >> np.uint64(1)
        return np.bitwise_count(differ & LOWEST).sum(axis=1) <= most

    return close


class FullSets:
    """Exact overlaps between the sets of one cell, by marking one set's members and counting marks in the others."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.sizes = percent, np.array([len(s) for s in sets])
        members, codes = np.unique(np.concatenate(sets), return_inverse=True)
        self.sets = np.split(codes, np.cumsum(self.sizes)[:-1])
        self.marks = np.zeros(len(members), bool)
        self.keep(np.arange(len(sets)))

    def keep(self, rest: np.ndarray) -> None:
        self.kept, self.codes = rest, np.concatenate([self.sets[i] for i in rest])
        self.first = np.cumsum(self.sizes[rest]) - self.sizes[rest]

    def close(self, one: int, rest: np.ndarray) -> np.ndarray:
        if 2 * len(rest) < len(self.kept):
            self.keep(rest)
        self.marks[self.sets[one]] = True
        both = np.add.reduceat(self.marks[self.codes], self.first, dtype=np.int64)[np.searchsorted(self.kept, rest)]
        self.marks[self.sets[one]] = False
        return 100 * both >= self.percent * (self.sizes[one] + self.sizes[rest] - both)


def in_cells(rows: DataFrame, sizes: DataFrame, key: str, limit: int) -> DataFrame:
    """Deal ``rows`` into cells such that rows of one ``key`` meet: one cell, or one for each two tiles of a larger key.

    ``sizes`` has the size of every key that matters; other keys are left out. A cell holds about ``limit`` at most.
    """
    tiles = F.when(F.col("size") > limit, F.ceil(2 * F.col("size") / limit)).otherwise(1).cast("long")
    dealt = rows.join(sent_if_small(sizes.withColumn("tiles", tiles).drop("size").checkpoint(), F.lit(24)), key)
    tile = F.pmod(F.xxhash64("node"), F.col("tiles"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1), lambda other: (other != tile) | (F.col("tiles") == 1))
    dealt = dealt.withColumn("tile", tile).withColumn("other", F.explode(others))
    return dealt.withColumn("cell", F.xxhash64(key, F.least("tile", "other"), F.greatest("tile", "other"))).drop(key, "tiles", "tile", "other")


def links(dealt: DataFrame, column: str, find: Callable[[list[bytes]], Iterator[tuple[int, int]]]) -> DataFrame:
    """The links ``(a, b)`` that ``find`` gives between the nodes of each cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in by_bucket(batches):
            nodes, values = zip(*cell, strict=True)
            found = list(find(values)) if len(nodes) > 1 else []
            if found:
                yield pa.RecordBatch.from_pydict({"a": [nodes[i] for i, _ in found], "b": [nodes[j] for _, j in found]})

    return dealt.select("cell", "node", column).repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def near_duplicates(
    documents: DataFrame,
    percent: int = 80,
    shingle_words: int = 4,
    slack: float = 0.2,
    cell_rows: int = 16_384,
    cell_bytes: int = 64 << 20,
) -> DataFrame:
    """Group ``documents(doc_id, text)`` whose sets of shingles overlap in at least ``percent`` of their union.

    Texts are lower-cased (A-Z) and read as words between white space; fewer than ``shingle_words`` words are one shingle.
    Returns per row ``doc_id``, ``n_shingles`` (the size of the set), ``component_id`` (the smallest doc_id that can be
    reached by links) and ``kept`` (whether that is its own).

    Equal sets are one node from the start. Candidates are dropped when their estimated similarity is more than ``slack``
    below the wanted one, which a true pair is in about one of 500,000 cases. The others are grouped, and each group's full
    sets are compared in cells of bounded size.

    A text that is null or has no words links with nothing. Repeated rows are returned each. A null doc_id is grouped, but
    names a component only if no other id is there. Other columns are ignored.
    """
    spark = documents.sparkSession

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        sets = [np.unique(shingle_hashes(text, shingle_words, 42)) for text in texts_of(batch)]
        sizes = np.array([len(s) for s in sets])
        bands, low = np.zeros((len(sets), BANDS), np.uint64), np.zeros((len(sets), ROWS * BANDS * BITS // 64), np.uint64)
        if sizes.any():
            bands[sizes > 0], low[sizes > 0] = sketch([s for s in sets if len(s)])
        return {
            "doc_id": batch.column("doc_id"), "n_shingles": sizes, "same": [xxh3_128_digest(s.tobytes()) for s in sets],
            "bands": pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), pa.array(bands.reshape(-1).view(np.int64))),
            "low": [row.tobytes() for row in low],
            "hashes": [s.view(np.uint8).reshape(-1, 8)[:, 8 - HASH_BYTES :].tobytes() for s in sets],
        }

    def alike(sketches: tuple[bytes, ...]) -> Iterator[tuple[int, int]]:
        packed = np.frombuffer(b"".join(sketches), np.uint64).reshape(len(sketches), -1)
        return spanning(len(packed), likely(packed, percent / 100 - slack))

    def confirmed(hashes: tuple[bytes, ...]) -> Iterator[tuple[int, int]]:
        padded = [np.pad(np.frombuffer(h, np.uint8).reshape(-1, HASH_BYTES), ((0, 0), (0, 8 - HASH_BYTES))) for h in hashes]
        return spanning(len(padded), FullSets([p.view(np.uint64).reshape(-1) for p in padded], percent).close)

    folder = fresh_folder(spark, "shingle-sets")
    schema = "doc_id long, n_shingles long, same binary, bands array<long>, low binary, hashes binary"
    found = map_texts(documents.select(F.col("doc_id").cast("long"), "text"), run, schema)
    found.withColumn("node", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)

    heads = rows.where("n_shingles > 0").groupBy("same").agg(F.min("node").alias("node"), F.min("doc_id").alias("head")).checkpoint()
    nodes = sent_if_small(heads.select("node"), F.lit(16))
    banded = rows.join(nodes, "node").select("node", "low", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    groups = smallest_reachable(links(in_cells(banded, shared, "band", cell_rows), "low", alike)).distinct().checkpoint()

    members = rows.select("node", "hashes").join(sent_if_small(groups, F.lit(24)), "node")
    sizes = rows.select("node", "n_shingles").join(sent_if_small(groups, F.lit(24)), "node").groupBy("component")
    dealt = in_cells(members, sizes.agg(F.sum(F.col("n_shingles") * HASH_BYTES).alias("size")), "component", cell_bytes)
    true = smallest_reachable(links(dealt, "hashes", confirmed)).distinct()

    named = heads.join(true, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("head").alias("component_id"))
    ids = named.join(least, "component").select("same", "component_id")
    whole = rows.select("doc_id", "n_shingles", "same").join(ids, "same", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return whole.select("doc_id", "n_shingles", component.alias("component_id")).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
