"""Document quality by a factorisation machine over hashed words, text structure and metadata."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sourdough.llm.batches import map_texts, slices, texts_of

#: Hash buckets of words; structure and metadata features follow them.
WORD_BUCKETS = 1 << 16
#: Steps into which each ratio and each logarithm of a size is cut.
STEPS = 24
#: Total weight of a document's words; every structure feature weighs 1.
WORD_WEIGHT = 8.0
#: Characters whose shares describe a text's structure.
CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"#*$%&|<>{}[]=_~^\\/@+", b"\n", b"\"'()-",
)


@dataclass
class Features:
    """Word buckets of several texts one after another, and the structure features of each text."""

    words: np.ndarray
    sizes: np.ndarray
    structure: np.ndarray


def share(part: float, whole: float) -> int:
    """A ratio as a step, finer near 0 and 1."""
    ratio = part / whole if whole else 0.0
    return int((STEPS - 1) * (ratio ** 0.5 if ratio < 0.5 else 1 - (1 - min(ratio, 1.0)) ** 0.5 + 0.4142) / 1.4142)


def describe(text: bytes, words: list[bytes], numbers: Sequence[float | None]) -> list[int]:
    """Structure features of one text, then those of its metadata; a null number has a step of its own."""
    lines = text.split(b"\n")
    steps = [share(len(text) - len(text.translate(None, chars)), len(text)) for chars in CLASSES]
    steps += [
        share(len(set(words)), len(words)), share(len(set(lines)), len(lines)),
        min(STEPS - 1, len(words).bit_length()), min(STEPS - 1, len(text) // max(1, len(words))),
        share(len(set(pairwise(words))), len(words)),
    ]
    steps += [0 if n is None else min(STEPS - 1, 1 + int(abs(n)).bit_length()) for n in numbers]
    return [WORD_BUCKETS + i * STEPS + step for i, step in enumerate(steps)]


def features(texts: list[bytes], numbers: list[Sequence[float | None]]) -> Features:
    words, structure = [], []
    for text, own in zip(texts, numbers, strict=True):
        split = text.split()
        structure.append(describe(text, split, own))
        words.append(np.fromiter(map(crc32, split), np.uint32, len(split)) % WORD_BUCKETS)
    return Features(
        np.concatenate([np.zeros(0, np.uint32), *words]).astype(np.int64), np.array([len(w) for w in words], np.int64), np.array(structure)
    )


class FactorisationMachine:
    """Logistic model with a weight for each feature and one for each pair, the product of two short vectors.

    The sum over all pairs is half the square of the vectors' sum less the sum of their squares, so scoring takes
    time in proportion to the number of words.
    """

    def __init__(self, size: int, rank: int = 8, seed: int = 11):
        self.bias = 0.0
        self.table = np.random.default_rng(seed).normal(0, 0.05, (size, rank + 1)).astype(np.float32)
        self.table[:, 0] = 0  # the first column holds the single weights

    def _parts(self, found: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each text's weight per word, its weighted sums of the table's columns, and those of their squares."""
        each = WORD_WEIGHT / np.maximum(found.sizes, 1)
        sums = self.table[found.structure].sum(axis=1)
        squares = (self.table[found.structure] ** 2).sum(axis=1)
        some = np.flatnonzero(found.sizes)
        if len(some):
            first = np.cumsum(found.sizes)[some] - found.sizes[some]
            rows = self.table[found.words]
            sums[some] += np.add.reduceat(rows, first) * each[some, None]
            squares[some] += np.add.reduceat(rows * rows, first) * each[some, None] ** 2
        return each, sums, squares

    def score(self, found: Features) -> np.ndarray:
        """The probability of label 1 for each text."""
        _, sums, squares = self._parts(found)
        value = self.bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares[:, 1:]).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(value.astype(np.float64), -30, 30)))

    def fit(self, batches: list[tuple[Features, np.ndarray]], rounds: int = 6, rate: float = 0.1) -> None:
        """Minimise the log loss by steps over the batches, each weight with a rate of its own (AdaGrad)."""
        seen = np.full_like(self.table, 1e-4)
        for _ in range(rounds):
            for found, labels in batches:
                each, sums, _ = self._parts(found)
                miss = (self.score(found) - labels) / len(labels)
                text = np.repeat(np.arange(len(labels)), found.sizes)
                step = np.zeros_like(self.table)
                for at, owner, weight in (
                    (found.words, text, each[text]),
                    (found.structure.reshape(-1), np.repeat(np.arange(len(labels)), found.structure.shape[1]), 1.0),
                ):
                    weight = np.broadcast_to(weight, at.shape)[:, None]
                    slope = weight * (sums[owner] - weight * self.table[at])
                    slope[:, :1] = weight
                    np.add.at(step, at, (slope * miss[owner, None]).astype(np.float32))
                seen += step**2
                self.table -= rate * step / np.sqrt(seen)
                self.bias -= rate * float(miss.sum())


def train(
    documents: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), sample_rows: int = 8000, batch_rows: int = 200
) -> FactorisationMachine:
    """Fit a model on ``documents(doc_id, text)`` with ``labels(doc_id, label)`` and numeric ``metadata`` columns.

    At most ``sample_rows`` labels are used, those whose ids hash lowest; null labels are not. Executors turn the
    texts into word buckets, and only these reach the driver. Without any label the model scores 0.5 or near it.
    """
    sample = (
        labels.where("label is not null").select("doc_id", F.col("label").cast("double"))
        .orderBy(F.xxhash64("doc_id"), "label").limit(sample_rows)
    )
    numbers = F.array(*[F.col(c).cast("double") for c in metadata]).cast("array<double>").alias("numbers")
    chosen = documents.select("doc_id", "text", numbers).join(F.broadcast(sample), "doc_id").select("text", "label", "numbers")

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        found = features(texts_of(batch), batch.column("numbers").to_pylist())
        ends = np.cumsum(found.sizes)
        return {
            "label": batch.column("label"), "structure": found.structure.tolist(),
            "words": [found.words[a:b].astype(np.uint16).tobytes() for a, b in zip(ends - found.sizes, ends, strict=True)],
        }

    rows = map_texts(chosen, run, "label double, structure array<long>, words binary").collect()
    model = FactorisationMachine(WORD_BUCKETS + (len(CLASSES) + 5 + len(metadata)) * STEPS)
    batches = []
    for i in range(0, len(rows), batch_rows):
        part = rows[i : i + batch_rows]
        words = [np.frombuffer(r.words, np.uint16) for r in part]
        found = Features(np.concatenate(words).astype(np.int64), np.array([len(w) for w in words]), np.array([r.structure for r in part]))
        batches.append((found, np.array([r.label for r in part])))
    model.fit(batches)
    return model


def score(documents: DataFrame, model: FactorisationMachine, metadata: Sequence[str] = ()) -> DataFrame:
    """``doc_id`` and ``score`` (the probability of label 1) of every row of ``documents(doc_id, text)``.

    A null or empty text is scored by its structure and metadata alone. Repeated rows get equal scores; other columns
    are ignored.
    """
    shipped = documents.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> dict[str, object]:
        found = features(texts_of(batch), batch.column("numbers").to_pylist())
        return {"doc_id": batch.column("doc_id"), "score": shipped.value.score(found)}

    numbers = F.array(*[F.col(c).cast("double") for c in metadata]).cast("array<double>").alias("numbers")
    return map_texts(documents.select(F.col("doc_id").cast("long"), "text", numbers), run, "doc_id long, score double")


def accepted(documents: DataFrame, model: FactorisationMachine, metadata: Sequence[str] = (), least: float = 0.7) -> DataFrame:
    """The documents with a score of at least ``least``, with all their columns; each row is judged on its own."""
    shipped = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                numbers = list(zip(*(part.column(c).to_pylist() for c in metadata), strict=True)) or [()] * part.num_rows
                yield part.filter(pa.array(shipped.value.score(features(texts_of(part), numbers)) >= least))

    return documents.mapInArrow(run, documents.schema)
