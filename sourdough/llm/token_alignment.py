"""Alignment of two tokenizers' tokens over the same texts, for carrying token scores from one vocabulary to another.

Both tokenizers cut a text's bytes into intervals. Sorted by start, the intervals of both fall into groups that break
where a start reaches the running maximum of the ends before it. Tokens that overlap within a group are linked.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sourdough.llm.batches import map_texts, slices
from sourdough.llm.packing import byte_symbols

#: A single space between other characters. No token of either kind reaches across its left end.
BREAK = re.compile(r"(?<=\S) (?=\S)")
#: Empty texts, and those with a space that is no such break: at an end or beside other white space.
ODD_SPACE = r"^$|^ | $| [\s\pZ\x0b\x1c-\x1f\x{85}]|[\s\pZ\x0b\x1c-\x1f\x{85}] "
#: A pair of linked ids is frequent when at least one in so many links is of that pair; so many pairs at most are.
PAIR_SHARE = 1_000_000
#: Bytes of text aligned at a time. Its tokens and links take over a hundred times as much memory.
SLICE = 2 << 20


class Tokenizers:
    """A byte-level tokenizer (A) and a sentence-piece one (B), and the bytes of each of their tokens.

    A pair of ids is one number: A's id times ``size`` plus B's.
    """

    def __init__(self, first: str, second: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.first, self.second = Tokenizer.from_file(first), SentencePieceProcessor(model_file=second)
        self.first.encode_special_tokens = True
        of_symbol = {symbol: byte for byte, symbol in byte_symbols().items()}
        tokens = [self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size())]
        self.first_bytes = [bytes(map(of_symbol.get, t)) if of_symbol.keys() >= set(t) else t.encode() for t in tokens]
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [
            bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)
        ]
        self.size = len(pieces)
        self.pair_type = np.dtype("<u4" if len(tokens) * self.size <= 1 << 32 else "<u8")
        self.by_word = not any(re.search("[^▁]▁", p) for p in pieces)
        self.labels = [f"{i}{mark}" for i in range(max(len(tokens), self.size)) for mark in ",|;"]

    def cut(self, texts: pa.Array) -> pa.Array:
        """Each text's parts that are tokenised alike alone and in the text, without the space before each."""
        odd = pc.fill_null(pc.match_substring_regex(texts, ODD_SPACE if self.by_word else ""), False)
        odd = np.flatnonzero(odd.to_numpy(zero_copy_only=False))
        parts = pc.split_pattern(texts, " ")
        if not len(odd):
            return parts
        places = np.arange(len(texts))
        places[odd] = len(texts) + np.arange(len(odd))
        others = [(BREAK.split(t) if self.by_word else [t]) if t else [] for t in texts.take(pa.array(odd)).to_pylist()]
        return pa.concat_arrays([parts, pa.array(others, parts.type)]).take(pa.array(places))


@cache
def tokenizers(first: str, second: str) -> Tokenizers:
    """One pair for all tasks that a worker process runs."""
    return Tokenizers(first, second)


def flat(lists: list[list[int]]) -> np.ndarray:
    return np.fromiter(chain.from_iterable(lists), np.int64)


class Parts:
    """The distinct parts of a slice of texts, tokenised and aligned. Arrays named ``of_*`` have one entry per part."""

    def __init__(self, both: Tokenizers, parts: list[str]):
        spaced = [f" {p}" for p in parts]
        a = [e.ids for e in both.first.encode_batch_fast(spaced, add_special_tokens=False)]
        b = both.second.encode(parts, num_threads=1)
        wanted = "".join(spaced).encode()
        self.valid = np.ones(len(parts), bool)
        if any(b"".join(map(table.__getitem__, chain.from_iterable(side))) != wanted for side, table in ((a, both.first_bytes), (b, both.second_bytes))):
            self.valid[:] = [
                b"".join(map(both.first_bytes.__getitem__, x)) == b"".join(map(both.second_bytes.__getitem__, y)) == p.encode()
                for p, x, y in zip(spaced, a, b, strict=True)
            ]
            a, b = ([ids if ok else [] for ids, ok in zip(side, self.valid.tolist(), strict=True)] for side in (a, b))
        self.of_a, self.of_b = (np.fromiter(map(len, side), np.int64, len(parts)) for side in (a, b))
        a, b = flat(a), flat(b)
        a_ends, b_ends = (
            np.cumsum(np.fromiter(map(len, table), np.int64)[ids]) for ids, table in ((a, both.first_bytes), (b, both.second_bytes))
        )
        a_starts, b_starts = (np.append(0, ends[:-1])[: len(ends)] for ends in (a_ends, b_ends))
        starts, ends = np.concatenate([a_starts, b_starts]), np.concatenate([a_ends, b_ends])
        order = np.lexsort((ends, starts))
        starts, reached = starts[order], np.maximum.accumulate(ends[order])
        heads = starts[np.append(True, starts[1:] >= reached[:-1])[: len(starts)]]
        a_first, b_first = np.searchsorted(a_starts, heads), np.searchsorted(b_starts, heads)
        a_next, b_next = np.append(a_first[1:], len(a)), np.append(b_first[1:], len(b))

        # every id is followed by a comma, the last A of a group by a bar and its last B by a semicolon
        labels = np.empty(len(a) + len(b), np.int64)
        labels[np.arange(len(a)) + np.repeat(b_first, a_next - a_first)] = 3 * a
        labels[np.arange(len(b)) + np.repeat(a_next, b_next - b_first)] = 3 * b
        labels[a_next + b_first - 1] += 1
        labels[a_next + b_next - 1] += 2
        labels = list(map(both.labels.__getitem__, labels.tolist()))
        until = np.cumsum(self.of_a + self.of_b).tolist()
        self.text = ["".join(labels[i:j]) for i, j in zip([0, *until], until, strict=False)]
        self.of_groups = np.diff(np.searchsorted(a_first, np.cumsum(self.of_a)), prepend=0)

        low, high = np.searchsorted(b_ends, a_starts, side="right"), np.searchsorted(b_starts, a_ends)
        links = high - low
        linked = np.arange(links.sum()) + np.repeat(low - np.cumsum(links) + links, links)
        self.pairs = (np.repeat(a, links) * both.size + b[linked]).astype(both.pair_type)
        sums = np.append(0, np.cumsum(links))[np.append(0, np.cumsum(self.of_a))]
        self.first_link, self.of_links = sums[:-1], np.diff(sums)


def align_slice(load: Callable[[], Tokenizers], batch: pa.RecordBatch) -> dict[str, object]:
    """Tokens, groups and links of each text; texts that can't be aligned have none."""
    both, texts = load(), batch.column("text")
    lists = both.cut(texts)
    codes = lists.flatten().dictionary_encode()
    parts = Parts(both, codes.dictionary.to_pylist())
    places, sizes = codes.indices.to_numpy().astype(np.int64), pc.fill_null(pc.list_value_length(lists), 0).to_numpy().astype(np.int64)
    if not parts.valid.all():
        owner = np.repeat(np.arange(len(texts)), sizes)
        whole = np.bincount(owner, ~parts.valid[places], len(texts)) == 0
        places, sizes = places[whole[owner]], np.where(whole, sizes, 0)
    ends = np.cumsum(sizes)

    def total(of_part: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(of_part[places]))
        return sums[ends] - sums[ends - sizes]

    words = list(map(parts.text.__getitem__, places.tolist()))
    links = parts.of_links[places]
    at = np.arange(links.sum()) + np.repeat(parts.first_link[places] - np.cumsum(links) + links, links)
    n_links = total(parts.of_links)
    offsets = np.append(0, np.cumsum(n_links)) * both.pair_type.itemsize
    if offsets[-1] >= 1 << 31:
        raise ValueError("a single text has over 2 GB of links")
    data = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(parts.pairs[at])]
    return {
        "doc_id": batch.column("doc_id"), "n_a": total(parts.of_a), "n_b": total(parts.of_b), "n_groups": total(parts.of_groups), "n_links": n_links,
        "groups": ["".join(words[i:j])[:-1] for i, j in zip((ends - sizes).tolist(), ends.tolist(), strict=True)],
        "links": pa.Array.from_buffers(pa.binary(), len(texts), data),
    }


def pair_counts(links: DataFrame, kind: np.dtype, size: int) -> DataFrame:
    """How many links of all texts join each pair of ids, and whether that is its B id's highest count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "links"):
                pairs, counts = np.unique(np.frombuffer(b"".join(part.column("links").to_pylist()), kind), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(counts)], names=["pair", "count"])

    counts = links.mapInArrow(run, "pair long, count long").groupBy("pair").agg(F.sum("count").alias("count"))
    highest = F.max("count").over(Window.partitionBy(F.col("pair") % size))  # as many rows as A has ids, at most
    return counts.withColumn("best", (F.col("count") == highest).cast("int"))


def align(
    documents: DataFrame,
    first: str,
    second: str,
    stored: Callable[[Column], Column] = lambda groups: groups,
    pair_share: int = PAIR_SHARE,
) -> DataFrame:
    """Align the tokens of two tokenizers over ``documents(doc_id, text)`` and rate the links by the whole corpus.

    ``first`` is the file of a byte-level tokenizer (A), ``second`` that of a sentence-piece model (B), which puts a space
    before each text; A reads the same space. Returns per row ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links`` (pairs of overlapping tokens), ``n_best`` (links whose pair is the most frequent one of its B id, ties
    included), ``count_sum`` (the sum of the links' corpus counts) and ``groups`` such as ``a1,a2|b1;a3|b2,b3``.
    ``stored`` turns the groups into what is kept of them, for example a checksum.

    Each text is tokenised once; its links are stored until the counts are known. Frequent pairs, at most ``pair_share``,
    travel to the tasks, and the counts of all others are joined. Texts that are null, empty or not restored by both
    tokenizers' tokens have zeros and no groups. Repeated rows are counted each. Other columns are ignored.
    """
    load = partial(tokenizers, first, second)
    kind, size = load().pair_type, load().size
    numbers = "doc_id long, n_a long, n_b long, n_groups long, n_links long"
    rows = (
        map_texts(documents.select(F.col("doc_id").cast("long"), "text"), partial(align_slice, load), f"{numbers}, groups string, links binary", limit=SLICE)
        .withColumn("groups", stored(F.col("groups"))).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    )
    counts = pair_counts(rows.select("links"), kind, size).checkpoint()
    total = counts.agg(F.sum("count")).first()[0] or 0
    common = counts.where(F.col("count") >= total / pair_share).toArrow().sort_by("pair")
    shipped = documents.sparkSession.sparkContext.broadcast(tuple(common.column(c).to_numpy() for c in ("pair", "count", "best")))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, count, best = (np.append(x, -1) for x in shipped.value)
        for batch in (part for whole in batches for part in slices(whole, "links")):
            links = np.frombuffer(b"".join(batch.column("links").to_pylist()), kind).astype(np.int64)
            place = np.searchsorted(keys[:-1], links)
            known = keys[place] == links
            ends = np.cumsum(batch.column("n_links").to_numpy())
            first = np.append(0, ends[:-1])
            sums = [np.append(0, np.cumsum(x)) for x in (best[place] * known, count[place] * known, ~known)]
            rare = pa.ListArray.from_arrays(pa.array(sums[2][np.append(0, ends)].astype(np.int32)), pa.array(links[~known]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), *(pa.array(x[ends] - x[first]) for x in sums[:2]), rare], names=["row", "n_best", "count_sum", "rare"]
            )

    rated = rows.select("row", "n_links", "links").mapInArrow(rate, "row long, n_best long, count_sum long, rare array<long>")
    others = counts.where(F.col("count") < total / pair_share)
    rare = rated.select("row", F.explode("rare").alias("pair")).groupBy("row", "pair").agg(F.count("*").alias("times")).join(others, "pair")
    sums = rated.select("row", "n_best", "count_sum").union(
        rare.select("row", F.col("times") * F.col("best"), F.col("times") * F.col("count"))
    ).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return rows.drop("links").join(sums, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
