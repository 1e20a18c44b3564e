"""Hard negatives for contrastive training: close vectors of another label, found by exact integer scores.

Scores are inner products by the method of the Four Russians. For every eight dimensions of an anchor a table holds the
sums of all 256 subsets of its components. A candidate is stored as bit planes, one byte for eight dimensions, and each
byte picks one sum. The planes are added up from the highest bit down, doubling in between.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Dimensions in one subset-sum table.
GROUP = 8
#: Anchors whose tables are used together, and candidates scored in one go; both keep the work in the processor's cache.
TILE, CHUNK = 128, 2048
#: Rows of one cell of the comparison: every cell holds one block of candidates and one block of anchors.
CANDIDATES, ANCHORS = 65_536, 32_768


def bit_planes(vectors: np.ndarray, width: int) -> np.ndarray:
    """Each row's bits as bytes: one plane after another from the lowest bit, one byte for eight dimensions."""
    planes = np.arange(width)[None, :, None]
    return np.packbits((vectors[:, None, :] >> planes & 1).astype(np.uint8), axis=2)


def components(planes: np.ndarray) -> np.ndarray:
    """The vectors whose two's complement bits ``bit_planes`` has packed."""
    weights = 1 << np.arange(planes.shape[1], dtype=np.int64)
    weights[-1] *= -1
    return np.einsum("npd,p->nd", np.unpackbits(planes, axis=2), weights)


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of dimensions and each byte, the sum of the components that the byte names, by anchor."""
    chosen = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
    sums = np.stack([chosen @ part.T for part in np.split(anchors, anchors.shape[1] // GROUP, axis=1)])
    return sums.astype(np.int32) if np.abs(sums).max(initial=0) < 1 << 31 else sums


def exact_scores(tables: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all candidates (rows) with all anchors (columns)."""
    width, groups = planes.shape[1:]
    total = np.zeros((len(planes), tables.shape[2]), np.int64)
    picked = np.empty(total.shape, tables.dtype)
    for plane in reversed(range(width)):
        total <<= 1
        for group in range(groups):
            np.take(tables[group], planes[:, plane, group], axis=0, out=picked, mode="clip")
            if plane == width - 1:  # the sign
                total -= picked
            else:
                total += picked
    return total


def first_of_each(group: np.ndarray, score: np.ndarray, vec_id: np.ndarray, limit: int) -> np.ndarray:
    """Places of the ``limit`` best entries of every group: higher scores first, then smaller ids."""
    order = np.lexsort((vec_id, -score, group))
    start = np.flatnonzero(np.diff(group[order], prepend=-1))
    rank = np.arange(len(order)) - np.repeat(start, np.diff(np.append(start, len(order))))
    return order[rank < limit]


class Cell:
    """A block of candidates in order of their ids, and the vectors of a block of anchors."""

    def __init__(self, rows: pa.Table, anchors: pa.Table, width: int):
        rows = rows.sort_by("vec_id")
        self.vec_id, self.label = (rows.column(c).to_numpy() for c in ("vec_id", "label"))
        self.anchor_id, self.anchor_label = (anchors.column(c).to_numpy() for c in ("anchor_id", "anchor_label"))
        self.planes, self.vectors = unpacked(rows.column("planes"), width), components(unpacked(anchors.column("anchor_planes"), width))

    def scored(self, same_label: bool) -> Iterator[tuple[int, int, np.ndarray]]:
        """Per anchor and chunk of candidates: the anchor's place, the chunk's start and its keys in ascending order.

        A key is ``score * CHUNK + CHUNK - 1 - place``, so ties go to the smaller id. It covers the candidates whose
        label equals the anchor's, or differs from it; an anchor never meets its own row.
        """
        for first in range(0, len(self.anchor_id), TILE):
            own = slice(first, first + TILE)
            tables = subset_sums(self.vectors[own])
            for start in range(0, len(self.vec_id), CHUNK):
                part = slice(start, start + CHUNK)
                score = exact_scores(tables, self.planes[part])
                keys = (score * CHUNK + (CHUNK - 1 - np.arange(len(score)))[:, None]).T
                wanted = (self.anchor_label[own, None] == self.label[part]) == same_label
                wanted &= self.anchor_id[own, None] != self.vec_id[part]
                for i in range(len(keys)):
                    yield first + i, start, np.sort(keys[i, wanted[i]])


def unpacked(planes: pa.ChunkedArray, width: int) -> np.ndarray:
    data = np.frombuffer(b"".join(planes.to_pylist()), np.uint8)
    return data.reshape(len(planes), width, -1 if len(planes) else 1)


def entries(found: list[tuple[int, int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group, score and candidate's place of all keys found, each given with its group and its chunk's start."""
    keys = np.concatenate([np.zeros(0, np.int64), *(k for _, _, k in found)])
    sizes = [len(k) for _, _, k in found]
    group, start = (np.repeat(np.array([f[i] for f in found], np.int64), sizes) for i in (0, 1))
    return group, keys // CHUNK, start + CHUNK - 1 - keys % CHUNK


def best_positives(cell: Cell, limit: int) -> dict[str, np.ndarray]:
    group, score, place = entries([(anchor, start, keys[-limit:]) for anchor, start, keys in cell.scored(same_label=True)])
    best = first_of_each(group, score, cell.vec_id[place], limit)
    return {"anchor_id": cell.anchor_id[group[best]], "vec_id": cell.vec_id[place[best]], "score": score[best]}


def best_negatives(cell: Cell, positives: list[list[dict]], limit: int, band: tuple[int, int]) -> dict[str, np.ndarray]:
    """The best negatives of each anchor and positive whose score lies in the positive's band, given in per cent."""
    pairs = [(p["vec_id"], p["score"]) for own in positives for p in own]
    first = np.cumsum([0, *map(len, positives)])
    ids, scores = np.array(pairs, np.int64).reshape(-1, 2).T
    low, high = -(-band[0] * scores // 100) * CHUNK, (band[1] * scores // 100 + 1) * CHUNK
    found = []
    for anchor, start, keys in cell.scored(same_label=False):
        own = slice(first[anchor], first[anchor + 1])
        ends = zip(np.searchsorted(keys, low[own]).tolist(), np.searchsorted(keys, high[own]).tolist(), strict=True)
        found += [(first[anchor] + i, start, keys[max(a, b - limit) : b]) for i, (a, b) in enumerate(ends) if a < b]
    group, score, place = entries(found)
    best = first_of_each(group, score, cell.vec_id[place], limit)
    anchor = np.repeat(cell.anchor_id, np.diff(first))
    return {
        "anchor_id": anchor[group[best]], "positive_id": ids[group[best]], "positive_score": scores[group[best]],
        "vec_id": cell.vec_id[place[best]], "score": score[best],
    }


def packed_vectors(vectors: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """``vec_id``, ``label`` and bit planes of every usable row, and how many planes there are."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
    )
    low, high, size = whole.agg(F.min(F.array_min("vector")), F.max(F.array_max("vector")), F.max(F.size("vector"))).first()
    width = max((high or 0).bit_length(), (~(low or 0)).bit_length() if (low or 0) < 0 else 0) + 1
    groups = max(-(-(size or 0) // GROUP), 1)
    if 2 * (width - 1) + (groups * GROUP * CHUNK).bit_length() > 62:
        raise ValueError(f"components up to {max(high, -low)} are too large for exact 64-bit scores")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = np.diff(lists.offsets.to_numpy())
            dense = np.zeros((len(sizes), groups * GROUP), np.int64)
            dense[np.arange(dense.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
            planes = bit_planes(dense, width).reshape(len(sizes), -1)
            packed = pa.array([row.tobytes() for row in planes], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), packed], names=["vec_id", "label", "planes"])

    packed = whole.mapInArrow(pack, "vec_id long, label long, planes binary")
    first = packed.groupBy("vec_id").agg(F.min(F.struct("label", "planes")).alias("row"))
    return first.select("vec_id", "row.label", "row.planes"), width


def mine(
    vectors: DataFrame,
    is_anchor: Column,
    scale: int = 256,
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    cell_rows: tuple[int, int] = (CANDIDATES, ANCHORS),
) -> DataFrame:
    """The hardest negatives for each anchor and positive among ``vectors(vec_id, label, embedding)``.

    A component x counts as ``floor(scale * x)``, and a score is the integer inner product with the anchor. Higher scores
    come first, ties by smaller ``vec_id``. An anchor's positives are its first ``positives`` other rows of the same label.
    For each of them, the first ``negatives`` rows of another label are returned whose score lies within ``band``, in per
    cent of the positive's score: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``,
    ``negative_score``.

    ``is_anchor`` is a condition on ``vec_id``. Every anchor is compared with every row, in cells of a block of candidates
    and a block of anchors, so that a task's memory is bounded.

    Rows with a null id, label, vector or component, or with a component that isn't finite, take no part. Shorter vectors
    are filled up with zeros. Of rows that share an id, the one with the smallest label (then bits) counts. Other columns
    are ignored. Components too large for exact 64-bit scores raise a ValueError.
    """
    packed, width = packed_vectors(vectors.select("vec_id", "label", "embedding"), scale)
    packed = packed.checkpoint()
    anchors = packed.where(is_anchor).select(
        F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"), F.col("planes").alias("anchor_planes")
    )
    tasks = 4 * vectors.sparkSession.sparkContext.defaultParallelism
    blocks = max(-(-packed.count() // cell_rows[0]), tasks)
    anchor_blocks = max(-(-anchors.count() // cell_rows[1]), 1)

    def in_cells(anchors: DataFrame, run: Callable[[pa.Table, pa.Table], dict[str, np.ndarray]], schema: str) -> DataFrame:
        block, own = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)), F.pmod(F.xxhash64("anchor_id"), F.lit(anchor_blocks))
        rows = packed.select("*", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1))).alias("anchors"))
        asked = anchors.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), own.alias("anchors"))
        left, right = (
            side.withColumns({c: F.col(c).cast("long") for c in ("block", "anchors")})
            .repartition(blocks * anchor_blocks, "block", "anchors").groupBy("block", "anchors")
            for side in (rows, asked)
        )
        return left.cogroup(right).applyInArrow(lambda rows, asked: pa.table(run(rows, asked)), schema)

    close = in_cells(
        anchors, lambda rows, asked: best_positives(Cell(rows, asked, width), positives), "anchor_id long, vec_id long, score long"
    )
    chosen = close.groupBy("anchor_id").agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("loss"), "vec_id"))), 1, positives).alias("best")
    ).select("anchor_id", F.transform("best", lambda p: F.struct(p.vec_id.alias("vec_id"), (-p.loss).alias("score"))).alias("positives"))
    found = in_cells(
        anchors.join(chosen, "anchor_id"),
        lambda rows, asked: best_negatives(Cell(rows, asked, width), asked.column("positives").to_pylist(), negatives, band),
        "anchor_id long, positive_id long, positive_score long, vec_id long, score long",
    )
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
