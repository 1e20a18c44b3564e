"""Finding benchmark passages in training documents through a positional inverted index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sourdough.llm.batches import map_texts, slices, texts_of

#: Maps A-Z to a-z and keeps digits, letters and all bytes of non-ASCII characters; the rest separates words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
MATCHES = "array<struct<item_id: string, start: long, length: long, exact: boolean>>"


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words of letters, digits and non-ASCII characters."""
    return text.translate(WORD_BYTES).split()


class Phrases:
    """The test phrases of one block: windows of ``length`` words, as term numbers from 1 (0 pads shorter ones)."""

    def __init__(self, items: list[tuple[str, bytes]], length: int):
        self.terms: dict[bytes, int] = {}
        windows, owners = [], []
        for item_id, text in items:
            numbers = [self.terms.setdefault(w, len(self.terms) + 1) for w in words_of(text)]
            for i in range(max(1, len(numbers) - length + 1) if numbers else 0):
                window = numbers[i : i + length]
                windows.append(window + [0] * (length - len(window)))
                owners.append(item_id)
        self.windows = np.array(windows, np.int64).reshape(-1, length)
        self.owners = np.array(owners, dtype=object)
        self.lengths = (self.windows > 0).sum(axis=1)


class PositionalIndex:
    """Postings of the test terms in a run of documents: sorted ``term * span + position``."""

    def __init__(self, documents: list[list[bytes]], terms: dict[bytes, int]):
        find = terms.get
        gap = 1 << 12  # keeps phrases and proximity windows inside one document
        self.starts = np.cumsum([0, *(len(words) + gap for words in documents)])
        self.span = int(self.starts[-1]) + gap
        self.postings = np.sort(
            np.concatenate(
                [np.zeros(0, np.int64)]
                + [self._postings(words, int(start), find) for words, start in zip(documents, self.starts, strict=False)]
            )
        )
        self.bounds = np.searchsorted(self.postings, np.arange(len(terms) + 2) * self.span)

    def _postings(self, words: list[bytes], start: int, find) -> np.ndarray:
        numbers = np.fromiter((find(w, 0) for w in words), np.int64, len(words))
        at = np.flatnonzero(numbers)
        return numbers[at] * self.span + at + start

    def _any(self, terms: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Whether each term has a posting from ``low`` to ``high``."""
        found = np.searchsorted(self.postings, terms * self.span + low)
        last = np.append(self.postings, np.iinfo(np.int64).max)
        return last[found] <= terms * self.span + high

    def search(self, phrases: Phrases, slack: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Windows that occur, the document, the first word there, and whether word for word.

        With ``slack``, windows whose words all lie within that many words more are found too.

        Posting lists are intersected from each window's rarest term on, shifted by the terms' offsets.
        """
        if not len(phrases.windows) or not len(self.postings):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)
        counts = np.diff(self.bounds)[phrases.windows].astype(np.int64)
        counts[phrases.windows == 0] = np.iinfo(np.int64).max
        order = np.argsort(counts, axis=1, kind="stable")
        some = np.flatnonzero(np.take_along_axis(counts, order[:, :1], 1)[:, 0] > 0)
        rare = order[some, 0]
        term = phrases.windows[some, rare]
        sizes = self.bounds[term + 1] - self.bounds[term]
        window = np.repeat(some, sizes)
        within = np.arange(len(window)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        at = self.postings[np.repeat(self.bounds[term], sizes) + within] % self.span
        start = at - np.repeat(rare, sizes)
        exact, near = np.ones(len(window), bool), np.ones(len(window), bool)
        for step in range(1, phrases.windows.shape[1]):
            offset = order[window, step]
            terms = phrases.windows[window, offset]
            used = terms > 0
            exact[exact] = (~used | self._any(terms, start + offset, start + offset))[exact]
            if slack:
                near &= ~used | self._any(terms, start - slack, start + phrases.lengths[window] - 1 + slack)
            keep = exact | near if slack else exact
            window, at, start, exact, near = window[keep], at[keep], start[keep], exact[keep], near[keep]
        document = np.searchsorted(self.starts, at, side="right") - 1
        return window, document, np.maximum(start - self.starts[document], 0), exact


def item_blocks(items: DataFrame, block_words: int = 500_000) -> Iterator[list[tuple[str, bytes]]]:
    """The test items in blocks of about ``block_words`` words."""
    block, size = [], 0
    for item_id, text in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        block.append((item_id, (text or "").encode()))
        size += len(words_of(block[-1][1]))
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(
    documents: DataFrame, items: DataFrame, length: int = 10, slack: int = 0, block_words: int = 500_000
) -> DataFrame:
    """Find every window of ``length`` consecutive words of ``items(item_id, text)`` in ``documents(doc_id, text)``.

    Returns per document ``doc_id``, ``n_words`` and ``matches``: the item, first word, number of words, and whether
    the words stand there in order (``exact``) or, with ``slack`` above 0, all lie within that many words more.
    An item shorter than a window is searched as one phrase. Words are compared in lower case (A-Z).

    The index is split by document: every task indexes its own rows and answers all test phrases, which travel to
    the tasks in blocks of ``block_words`` words. Corpus rows are never shuffled, whatever their number, and a common
    passage costs one match per place where it occurs.

    A null text has no words; a null item_id is reported as null. Repeated documents or items are matched each. No
    items give empty ``matches``. Other columns are ignored.
    """
    spark = documents.sparkSession
    found = documents.select(
        F.col("doc_id").cast("long"), "text", F.lit(0).cast("long").alias("n_words"), F.array().cast(MATCHES).alias("matches")
    )
    for block in [*item_blocks(items, block_words)] or [[]]:
        found = _search_block(spark, found, block, length, slack)
    return found.drop("text")


def _search_block(
    spark: SparkSession, found: DataFrame, block: list[tuple[str, bytes]], length: int, slack: int
) -> DataFrame:
    shipped = spark.sparkContext.broadcast(Phrases(block, length))

    def search(batch: pa.RecordBatch) -> dict[str, object]:
        phrases = shipped.value
        documents = [words_of(text) for text in texts_of(batch)]
        index = PositionalIndex(documents, phrases.terms)
        matches = batch.column("matches").to_pylist()
        for w, d, start, exact in zip(*(x.tolist() for x in index.search(phrases, slack)), strict=True):
            length = int(phrases.lengths[w])
            matches[d].append({"item_id": phrases.owners[w], "start": start, "length": length, "exact": exact})
        return {
            "doc_id": batch.column("doc_id"), "text": batch.column("text"),
            "n_words": [len(words) for words in documents], "matches": matches,
        }

    return map_texts(found, search, f"doc_id long, text string, n_words long, matches {MATCHES}")


def without_passages(documents: DataFrame, items: DataFrame, length: int = 10) -> DataFrame:
    """The documents that hold no window of ``length`` words of any item, with all their columns.

    Texts, nulls and repeated rows are treated as in ``find_passages``; each row is judged on its own.
    """
    context = documents.sparkSession.sparkContext
    shipped = [context.broadcast(Phrases(block, length)) for block in item_blocks(items)]

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts, keep = [words_of(text) for text in texts_of(part)], np.ones(part.num_rows, bool)
                for phrases in (block.value for block in shipped):
                    keep[PositionalIndex(texts, phrases.terms).search(phrases)[1]] = False
                yield part.filter(pa.array(keep))

    return documents.mapInArrow(clean, documents.schema)
