"""Near-duplicate groups of documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sourdough.llm.batches import map_texts, texts_of
from sourdough.llm.components import smallest_reachable

BITS = 64
#: Fingerprints in one tile of the exact comparison.
TILE = 2048


def shingle_hashes(text: bytes, shingle_words: int, seed: int) -> np.ndarray:
    """XXH64 of every run of ``shingle_words`` words; a shorter text is hashed whole, one without words has none."""
    words = text.lower().split()
    shifted = [words[i:] for i in range(shingle_words)] if len(words) > shingle_words else [[w] for w in words]
    shingles = map(b" ".join, zip(*shifted, strict=False))
    count = max(len(words) - shingle_words + 1, min(len(words), 1))
    return np.fromiter(map(xxh64_intdigest, shingles, repeat(seed)), np.uint64, count)


def simhash(texts: list[bytes], shingle_words: int = 4, seed: int = 42) -> np.ndarray:
    """64-bit fingerprints: a bit is set when more than half of the text's shingle hashes have it set.

    The eight bytes of a hash serve as eight counters at once, which are summed up before they can overflow.
    """
    hashes = [shingle_hashes(text, shingle_words, seed) for text in texts]
    sizes = np.array([len(h) for h in hashes], np.int64)
    joined, ends = np.concatenate([np.zeros(0, np.uint64), *hashes]), np.cumsum(sizes)
    runs = -(-sizes // 255)
    owner = np.repeat(np.arange(len(texts)), runs)
    first = (ends - sizes)[owner] + 255 * (np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs))
    counts = np.zeros((len(texts), 8, 8), np.int64)
    for bit in range(8) if len(joined) else ():
        lanes = joined >> np.uint64(bit) & np.uint64(0x0101010101010101)
        np.add.at(counts[:, :, bit], owner, np.add.reduceat(lanes, first).view(np.uint8).reshape(-1, 8))
    ones = 2 * counts.reshape(-1, BITS) > sizes[:, None]
    return np.packbits(ones, axis=1, bitorder="little").view(np.uint64).reshape(-1)


def fingerprints(documents: DataFrame, shingle_words: int = 4, seed: int = 42) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a signed long with the 64 bits) of every row."""

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        found = simhash(texts_of(batch), shingle_words, seed)
        return {"doc_id": batch.column("doc_id"), "fingerprint": found.view(np.int64)}

    return map_texts(documents.select(F.col("doc_id").cast("long"), "text"), run, "doc_id long, fingerprint long")


def close_pairs(left: np.ndarray, right: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of fingerprints that differ in at most ``radius`` bits, tile by tile.

    Both sides are sorted by population count. Counts that differ by more than the radius rule out a pair, so such
    tile pairs are skipped; the others are compared exactly.
    """
    ones, others = np.bitwise_count(left), np.bitwise_count(right)
    for i in range(0, len(left), TILE):
        low = int(np.searchsorted(others, max(int(ones[i]) - radius, 0)))
        high = int(np.searchsorted(others, int(ones[min(i + TILE, len(left)) - 1]) + radius, side="right"))
        for j in range(low, high, TILE):
            differ = np.bitwise_count(left[i : i + TILE, None] ^ right[None, j : min(j + TILE, high)])
            a, b = np.nonzero(differ <= radius)
            yield a + i, b + j


def spanning_links(prints: np.ndarray, side: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Links that connect all close fingerprints of one cell, one at most for each fingerprint.

    ``side`` is 0 or 1 in a cell that compares two tiles with one another, and 2 in one that compares all.
    """
    order = np.argsort(np.bitwise_count(prints), kind="stable")
    prints, side = prints[order], side[order]
    left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    root = np.arange(len(prints))
    for a, b in close_pairs(prints[left], prints[right], radius):
        a, b = left[a], right[b]
        while len(a):  # hook each larger root to a smaller one until both ends of all pairs share one
            a, b = root[a], root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(root[root], root):
                root = root[root]
    linked = np.flatnonzero(root != np.arange(len(root)))
    return prints[linked].tolist(), prints[root[linked]].tolist()


def links(prints: DataFrame, radius: int, cell_rows: int = 16_384) -> DataFrame:
    """Links ``(a, b)`` between distinct ``fingerprint`` values that join all within ``radius`` bits of one another.

    The 64 bits are cut into radius + 1 bands. Two fingerprints within the radius agree in one band at least, so
    only those that share a band's value are compared, and none is missed. A value shared by more than
    ``cell_rows`` fingerprints is dealt into several tiles, and each pair of tiles is a cell of its own.
    """
    edges = [round(i * BITS / (radius + 1)) for i in range(radius + 2)]
    bands = F.array(*[
        F.struct(F.lit(i).alias("band"), F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << high - low) - 1).alias("value"))
        for i, (low, high) in enumerate(zip(edges, edges[1:], strict=False))
    ])
    banded = prints.select("fingerprint", F.inline(bands))
    crowded = (
        banded.groupBy("band", "value").count().where(F.col("count") > cell_rows)
        .select("band", "value", F.ceil(F.col("count") / cell_rows).alias("tiles"))
    )
    tile = F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))
    cells = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1),
        lambda other: F.struct(
            F.least("tile", other).alias("i"), F.greatest("tile", other).alias("j"),
            F.when(F.col("tile") == other, 2).when(F.col("tile") < other, 0).otherwise(1).alias("side"),
        ),
    )
    dealt = (
        banded.join(crowded, ["band", "value"], "left")
        .withColumn("tiles", F.coalesce("tiles", F.lit(1).cast("long"))).withColumn("tile", tile)
        .select("band", "value", "fingerprint", F.inline(cells))
    )
    cell = ["band", "value", "i", "j"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, prints, side in whole_groups(batches):
            a, b = spanning_links(prints.view(np.uint64), side, radius) if len(prints) > 1 else ([], [])
            if a:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)], names=["a", "b"]
                )

    return (
        dealt.select(F.xxhash64(*cell).alias("cell"), "fingerprint", "side")
        .repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long")
    )


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of equal first columns, which may go on from one batch to the next."""
    rest: list[np.ndarray] = []
    for batch in batches:
        columns = [np.asarray(c.to_numpy(zero_copy_only=False)) for c in batch.columns]
        columns = [np.concatenate(pair) for pair in zip(rest, columns, strict=True)] if rest else columns
        starts = np.flatnonzero(np.diff(columns[0])) + 1
        bounds = [0, *starts.tolist()]
        for a, b in zip(bounds, bounds[1:], strict=False):
            if b - a > 1:
                yield columns[0][a], columns[1][a:b], columns[2][a:b]
        rest = [c[bounds[-1] :] for c in columns]
    if rest and len(rest[0]):
        yield rest[0][0], rest[1], rest[2]


def near_duplicates(documents: DataFrame, radius: int = 4, shingle_words: int = 4, seed: int = 42) -> DataFrame:
    """Group ``documents(doc_id, text)`` whose fingerprints are linked by at most ``radius`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest doc_id reachable. Exact copies are
    one fingerprint from the start, so a group of copies costs no comparisons, whatever its size.

    A null text counts as empty; texts without words have fingerprint 0 and are linked like others. Repeated rows
    are returned each. A null doc_id is grouped, but never names a component unless no other id is there.
    """
    prints = fingerprints(documents, shingle_words, seed).checkpoint()
    heads = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("head"))
    groups = smallest_reachable(links(heads.select("fingerprint"), radius))
    named = heads.join(groups, heads.fingerprint == groups.node, "left").select(
        "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "head"
    )
    component = named.join(named.groupBy("component").agg(F.min("head").alias("component_id")), "component")
    return prints.join(component.select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
