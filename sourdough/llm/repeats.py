"""Removing passages that repeat across or within documents, by rolling hashes of word windows."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sourdough.llm.batches import map_texts, slices, texts_of
from sourdough.llm.sizes import BROADCAST_BYTES, sent_if_small

#: Odd base of the rolling hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SEED = 42
RUNS = "doc_id long, text_hash long, runs binary"


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to count - 1, modulo 2**64."""
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


def window_hashes(words: np.ndarray, window: int) -> np.ndarray:
    """Rabin-Karp hash of every window of ``window`` word hashes, modulo 2**64.

    Differences of running sums give all windows at once; the inverse powers move each to the same place.
    """
    if len(words) < window:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers(BASE, len(words)), dtype=np.uint64)])
    found = (sums[window:] - sums[:-window]) * powers(INVERSE, len(words) - window + 1)
    return found ^ found >> np.uint64(29)


class Windows:
    """All windows of a run of documents, in order of document id and place."""

    def __init__(self, doc_ids: np.ndarray, texts: list[bytes], window: int):
        hashes = np.array([xxh64_intdigest(text, SEED) for text in texts], np.uint64)
        order = np.lexsort((hashes, doc_ids))
        # repeated rows of one document have the same windows, so one of them stands for all
        again = (np.diff(doc_ids[order]) == 0) & (np.diff(hashes[order]) == 0)
        order = order[np.append(True, ~again)[: len(order)]]
        self.doc_ids, self.text_hashes = doc_ids[order], hashes[order]
        words = []
        for i in order:
            split = texts[i].split()
            words.append(np.fromiter(map(xxh64_intdigest, split, repeat(SEED)), np.uint64, len(split)))
        self.starts = np.cumsum([0, *map(len, words)])
        hashes = window_hashes(np.concatenate([np.zeros(0, np.uint64), *words]), window)
        self.at = np.arange(len(hashes))
        self.owner = np.searchsorted(self.starts, self.at, side="right") - 1
        whole = self.at + window <= self.starts[self.owner + 1]
        self.hashes, self.at, self.owner = hashes[whole], self.at[whole], self.owner[whole]

    def local_repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """The first window of every hash here, and those with an earlier equal one here."""
        _, first, group = np.unique(self.hashes, return_index=True, return_inverse=True)
        place = self.at - self.starts[self.owner]
        head = first[group]
        later = (self.doc_ids[self.owner] > self.doc_ids[self.owner[head]]) | (place > place[head])
        later &= np.arange(len(self.at)) != head
        return np.sort(first), np.flatnonzero(later)


def group_of(doc_ids: np.ndarray, text_hashes: np.ndarray, groups: int) -> np.ndarray:
    """The group of each document. Copies of one text differ in their ids, so they spread over all groups."""
    mixed = doc_ids.astype(np.uint64) * np.uint64(BASE) ^ text_hashes
    mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(BASE)
    return ((mixed >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)


def packed_starts(doc_ids, text_hashes, owner: np.ndarray, places: np.ndarray, groups: int) -> Iterator[tuple[int, bytes]]:
    """Window starts by group of documents: the documents, the number of starts of each, and the starts.

    ``owner`` is sorted. A row for each group, not for each document, keeps the number of rows small.
    """
    owners, first, counts = np.unique(owner, return_index=True, return_counts=True)
    group = group_of(doc_ids[owners], text_hashes[owners], groups)
    for number in np.unique(group):
        own = np.flatnonzero(group == number)
        at = np.repeat(first[own] - np.cumsum(counts[own]) + counts[own], counts[own]) + np.arange(counts[own].sum())
        parts = [np.array([len(own)], "<i8"), doc_ids[owners[own]], text_hashes[owners[own]], counts[own].astype("<u4"), places[at].astype("<u4")]
        yield int(number), b"".join(part.tobytes() for part in parts)


def unpacked_starts(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document id, text hash and place of every window start of a packed row."""
    count = int(np.frombuffer(packed, "<i8", 1)[0])
    times = np.frombuffer(packed, "<u4", count, 8 + 16 * count)
    doc_ids, text_hashes = np.frombuffer(packed, "<i8", count, 8), np.frombuffer(packed, "<u8", count, 8 + 8 * count)
    return np.repeat(doc_ids, times), np.repeat(text_hashes, times), np.frombuffer(packed, "<u4", -1, 8 + 20 * count)


def removal_runs(documents: DataFrame, window: int = 20, bucket_words: int = 2_000_000) -> DataFrame:
    """Where windows start whose word sequence also starts earlier, per document.

    ``documents`` has ``doc_id`` (no nulls) and ``text``; the result has ``doc_id``, ``text_hash`` and ``runs``, the
    maximal runs of such starts as pairs of first and last (four little-endian bytes each).

    Each task keeps only the first of its equal windows, so a passage that a third of all documents share sends one
    row from each task. The rest are dealt by hash into buckets of about ``bucket_words`` windows, packed into arrays,
    and each bucket finds the earliest place of every hash.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, total // 6 // bucket_words)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = Windows(part.column("doc_id").to_numpy(), texts_of(part), window)
                first, later = found.local_repeats()
                place = found.at - found.starts[found.owner]
                for group, starts in packed_starts(found.doc_ids, found.text_hashes, found.owner[later], place[later], buckets):
                    yield pa.RecordBatch.from_pydict({"bucket": [group], "starts": [starts], "hashes": [None]}, schema=dealt)
                bucket = (found.hashes[first] >> np.uint64(32)) % np.uint64(buckets)
                for b, chosen in enumerate(np.split(first[np.argsort(bucket, kind="stable")], np.cumsum(np.bincount(bucket.astype(np.int64), minlength=buckets))[:-1])):
                    if len(chosen):
                        yield pa.RecordBatch.from_pydict({
                            "bucket": [b], "starts": [pack_places(found, chosen)], "hashes": [found.hashes[chosen].tobytes()],
                        }, schema=dealt)

    dealt = pa.schema([("bucket", pa.int64()), ("starts", pa.binary()), ("hashes", pa.binary())])
    rows = documents.mapInArrow(deal, "bucket long, starts binary, hashes binary")
    later = rows.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(partial(resolve, buckets), "bucket long, starts binary")
    return later.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(merge_runs, RUNS)


def pack_places(found: Windows, chosen: np.ndarray) -> bytes:
    """Documents of the chosen windows, and each window's document and place as small steps."""
    owners, count = np.unique(found.owner[chosen], return_counts=True)
    steps = np.diff(found.at[chosen], prepend=0)
    width = 2 if steps.size and steps[1:].max(initial=0) < 1 << 16 else 4
    head = np.array([len(owners), width, steps[0] if len(steps) else 0], "<i8")
    steps[:1] = 0
    parts = [head, found.doc_ids[owners], found.text_hashes[owners], found.starts[owners].astype("<u4"), count.astype("<u4"), steps.astype(f"<u{width}")]
    return b"".join(part.tobytes() for part in parts)


def unpack_places(packed: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Document ids and text hashes of a packed row, and each window's document number and place in it."""
    count, width, first = np.frombuffer(packed, "<i8", 3).tolist()
    doc_ids = np.frombuffer(packed, "<i8", count, 24)
    text_hashes = np.frombuffer(packed, "<u8", count, 24 + 8 * count)
    starts = np.frombuffer(packed, "<u4", count, 24 + 16 * count).astype(np.int64)
    windows = np.frombuffer(packed, "<u4", count, 24 + 20 * count)
    at = np.cumsum(np.frombuffer(packed, f"<u{width}", -1, 24 + 24 * count), dtype=np.int64) + first
    owner = np.repeat(np.arange(count), windows)
    return doc_ids, text_hashes, owner, at - starts[owner]


def by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The other columns' values of all rows of one bucket, one bucket after another."""
    current, waiting = None, []
    for batch in batches:
        for bucket, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if bucket != current and waiting:
                yield waiting
                waiting = []
            current = bucket
            waiting.append(tuple(row))
    if waiting:
        yield waiting


def resolve(groups: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Find every window that has an earlier equal one in its bucket; pass on what the tasks before have found.

    The result is dealt by group of documents, as those rows are.
    """
    schema = pa.schema([("bucket", pa.int64()), ("starts", pa.binary())])

    def unresolved() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = batch.column("hashes").is_null()
            passed.append(batch.filter(known).select(["bucket", "starts"]))
            yield batch.filter(pc.invert(known))

    passed: list[pa.RecordBatch] = []
    for rows in by_bucket(unresolved()):
        found = list(later_windows(rows, groups))
        yield pa.RecordBatch.from_pydict({"bucket": [g for g, _ in found], "starts": [s for _, s in found]}, schema=schema)
        yield from passed
        passed.clear()
    yield from passed


def later_windows(packed: list[tuple[bytes, bytes]], groups: int) -> Iterator[tuple[int, bytes]]:
    """The windows of a bucket that have an earlier equal one, by group of documents."""
    hashes = np.concatenate([np.frombuffer(h, "<u8") for _, h in packed])
    order = np.argsort(hashes)
    equal = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    shared = np.zeros(len(hashes), bool)
    shared[order[equal]] = shared[order[equal + 1]] = True
    doc_ids, text_hashes, owner, place, offset, shift = [], [], [], [], 0, 0
    for starts, h in packed:
        size = len(h) // 8
        chosen = shared[offset : offset + size]
        offset += size
        if chosen.any():
            d, t, o, p = unpack_places(starts)
            doc_ids.append(d)
            text_hashes.append(t)
            owner.append(o[chosen] + shift)
            place.append(p[chosen])
            shift += len(d)
    if not owner:
        return
    hashes = hashes[shared]
    doc_ids, text_hashes, owner, place = map(np.concatenate, (doc_ids, text_hashes, owner, place))
    order = np.lexsort((place, doc_ids[owner], hashes))
    hashes, owner, place = hashes[order], owner[order], place[order]
    starts = np.flatnonzero(np.diff(hashes, prepend=hashes[:1] ^ np.uint64(1)) != 0)
    head = np.repeat(starts, np.diff(np.append(starts, len(hashes))))
    later = (doc_ids[owner] > doc_ids[owner[head]]) | (place > place[head])
    owner, place = owner[later], place[later]
    order = np.argsort(owner, kind="stable")
    yield from packed_starts(doc_ids, text_hashes, owner[order], place[order], groups)


def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each document's window starts into maximal runs."""
    for rows in by_bucket(batches):
        doc_ids, text_hashes, places = map(np.concatenate, zip(*(unpacked_starts(starts) for (starts,) in rows), strict=True))
        order = np.lexsort((places, text_hashes, doc_ids))
        doc_ids, text_hashes, places = doc_ids[order], text_hashes[order], places[order].astype(np.int64)
        changed = (np.diff(doc_ids) != 0) | (np.diff(text_hashes) != 0)
        first = np.append(0, np.flatnonzero(changed | (np.diff(places) > 1)) + 1)
        last = np.append(first[1:] - 1, len(places) - 1)
        runs = np.stack([places[first], places[last]], 1).astype("<u4")
        heads = np.append(0, np.flatnonzero(changed) + 1)
        yield pa.RecordBatch.from_arrays([
            pa.array(doc_ids[heads]), pa.array(text_hashes[heads].view(np.int64)),
            pa.array([part.tobytes() for part in np.split(runs, np.searchsorted(first, heads[1:]))], pa.binary()),
        ], names=["doc_id", "text_hash", "runs"])


def without_repeats(documents: DataFrame, window: int = 20, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Remove every word that lies in a window of ``window`` words whose sequence also starts earlier.

    Earlier means in a document of smaller ``doc_id`` or further up in the same one; the first occurrence stays.
    Windows are judged on the texts as given, so a passage is cut everywhere else in one pass. Returns ``doc_id``,
    ``text`` (the kept words, joined by one space), ``n_words`` and ``n_removed`` of every row.

    A null text has no words. Rows with a null doc_id count as the last documents. Repeated rows of one document keep
    the same words, as neither comes first. Hashes have 64 bits: among 100 million windows the chance of any false
    match is below one in a thousand. Other columns are ignored.
    """
    last = (1 << 63) - 1
    keyed = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(last)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    runs = removal_runs(keyed, window).checkpoint()
    small = sent_if_small(runs, F.length("runs") + 16, broadcast_bytes)
    joined = keyed.withColumn("text_hash", F.xxhash64("text")).join(small, ["doc_id", "text_hash"], "left")

    def cut(batch: pa.RecordBatch) -> dict[str, object]:
        texts, n_words, n_removed = [], [], []
        for text, runs in zip(texts_of(batch), batch.column("runs").to_pylist(), strict=True):
            words = text.split()
            n_words.append(len(words))
            kept, end = [], 0
            for first, final in np.frombuffer(runs or b"", "<u4").reshape(-1, 2).tolist():
                kept += words[end:first]
                end = max(end, final + window)
            kept += words[end:]
            n_removed.append(len(words) - len(kept))
            texts.append(b" ".join(kept))
        return {"doc_id": batch.column("doc_id"), "text": pa.array(texts, pa.binary()), "n_words": n_words, "n_removed": n_removed}

    cleaned = map_texts(joined.select("doc_id", "text", "runs"), cut, "doc_id long, text string, n_words long, n_removed long")
    return cleaned.withColumn("doc_id", F.nullif("doc_id", F.lit(last)))
