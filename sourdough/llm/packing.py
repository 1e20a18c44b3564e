"""Cost-balanced packing of documents into fixed-length training sequences."""

from __future__ import annotations

import heapq
import struct
from collections.abc import Iterator
from functools import cache
from unicodedata import is_normalized

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourdough.llm.batches import slices

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)
#: Bytes of one token id in ``ids``: little-endian, unsigned.
ID_BYTES = 4


def byte_symbols() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds(dict):
    """Token ids of space-separated words, as packed bytes.

    The vocabulary drops white space, so a text's ids are those of its words in turn. Words of letters alone go
    straight to the merge rules; all others pass the tokenizer's own normalisation. The table keeps words of up to
    ``longest`` characters and is emptied when it holds ``limit`` of them.
    """

    def __init__(self, path: str, limit: int = 300_000, longest: int = 40):
        from tokenizers import Tokenizer

        self.tokenizer, self.limit, self.longest, self.symbols = Tokenizer.from_file(path), limit, longest, byte_symbols()
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        lower, stem = word.lower(), word[:-1]
        if lower.isalpha() and "\u03a3" not in word and is_normalized("NFC", word):  # final sigmas depend on context
            ids = self._merged(word) if word == lower else self[lower]
        elif word[-1:] in (".", ",") and stem.lower().isalpha():  # the mark is then a token of its own
            ids = self[stem] + self[word[-1]]
        else:
            ids = packed(self.tokenizer.encode(word, add_special_tokens=False).ids if word else [])
        if len(word) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[word] = ids
        return ids

    def _merged(self, word: str) -> bytes:
        return packed([token.id for token in self.model.tokenize(word.encode().decode("latin-1").translate(self.symbols))])

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def word_ids(path: str) -> WordIds:
    """One table for all tasks that a worker process runs."""
    return WordIds(path)


def balance(
    lengths: list[int], capacity: int, linear: float, quadratic: float
) -> Iterator[tuple[int, int, int, int, int]]:
    """Assign documents, longest first, to the cheapest sequence that has room.

    A piece of n tokens costs ``linear * n + quadratic * n * n``. A document that exceeds the sequence's room is
    cut there and goes on in the next cheapest one, so only the last tokens of the whole call can leave padding.
    Yields ``(document, start, length, sequence, offset)``; equal costs and lengths go in order of position.
    """
    open_sequences = [(0.0, s, 0) for s in range(-(-sum(lengths) // capacity))]
    for document in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        start = 0
        while start < lengths[document]:
            cost, sequence, used = open_sequences[0]
            taken = min(capacity - used, lengths[document] - start)
            yield document, start, taken, sequence, used
            start += taken
            if used + taken < capacity:
                cost += linear * taken + quadratic * taken * taken
                heapq.heapreplace(open_sequences, (cost, sequence, used + taken))
            else:
                heapq.heappop(open_sequences)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 1,
    linear: float = 1.0,
    quadratic: float = 1 / 4096,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Tokenise ``documents(doc_id, text)`` and pack every token into sequences of at most ``capacity`` ids.

    Returns one row per piece of a document: ``start`` is the piece's place among the document's ids, ``ids`` its
    ids (four little-endian bytes each), ``sequence_id`` and ``offset`` its place in the training data. Each
    document ends with ``end_id``. Blocks of about ``block_bytes`` of text are packed on their own inside a task,
    so nothing is shuffled and each block leaves less than one sequence of padding.

    A null or empty text is packed as its end id alone. Repeated rows, also of the same doc_id, are packed each.
    A null doc_id stays null. Other columns are ignored. No rows give no pieces.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = word_ids(tokenizer_path), packed([end_id])
        next_sequence = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch, "text", block_bytes):
                doc_ids = part.column("doc_id").to_pylist()
                ids = [words.encode(text or "") + end for text in part.column("text").to_pylist()]
                lengths = [len(x) // ID_BYTES for x in ids]
                rows = [
                    (doc_ids[d], start, n, ids[d][start * ID_BYTES : (start + n) * ID_BYTES], lengths[d],
                     next_sequence + sequence, offset)
                    for d, start, n, sequence, offset in balance(lengths, capacity, linear, quadratic)
                ]
                next_sequence += -(-sum(lengths) // capacity)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), PIECE_TYPES, strict=True)],
                    names=PIECE_NAMES,
                )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


PIECE_NAMES = [column.split()[0] for column in PIECES.split(", ")]
PIECE_TYPES = [pa.binary() if column.endswith("binary") else pa.int64() for column in PIECES.split(", ")]
