"""Orders and purchases kept as files by month.

A batch of changes adds files to the months its new documents fall in and rewrites only the months whose stored documents
it changes. All other files stay as they are. A version of the store is the list of files that make it up, so that every
saved version can still be read, and a batch that stopped half-way leaves no trace in any.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .schema import SCHEMAS

VERSION_SCHEMA = "table_name string, month string, path string"
#: Month of lines whose document doesn't exist.
NO_MONTH = "none"


@dataclass(frozen=True)
class Documents:
    """A header table and its lines; ``day`` is the header column that decides the month."""

    header: str
    lines: str
    key: str
    day: str

    @property
    def tables(self) -> tuple[str, str]:
        return self.header, self.lines


ORDERS = Documents("shop_orders", "order_details", "order_id", "order_timestamp")
PURCHASES = Documents("purchases", "purchase_details", "purchase_id", "purchase_date")
STORED_BY_MONTH = (ORDERS, PURCHASES)


@dataclass(frozen=True)
class Edits:
    """What a batch does to documents: the stored ids it may change, and the rows that stand in their place or are new."""

    documents: Documents
    headers: DataFrame
    lines: DataFrame
    ids: DataFrame | None = None


def month_of(day: str | Column) -> Column:
    return F.date_format(day, "yyyy-MM")


@dataclass(frozen=True)
class MonthlyStore:
    """One version of the store: the folders that hold each table's rows of each month."""

    spark: SparkSession
    folder: str
    pieces: Mapping[tuple[str, str], tuple[str, ...]] = field(default_factory=dict)

    @classmethod
    def create(cls, spark: SparkSession, folder: str, tables: Mapping[str, DataFrame], kept: Iterable[Documents] = STORED_BY_MONTH) -> MonthlyStore:
        """Store the whole tables by month."""
        store = cls(spark, folder.rstrip("/"))
        for documents in kept:
            store = store.updated(Edits(documents, tables[documents.header], tables[documents.lines]))
        return store

    @classmethod
    def open(cls, spark: SparkSession, folder: str, version: str) -> MonthlyStore:
        """The version whose file list was saved at ``version``."""
        pieces: dict[tuple[str, str], tuple[str, ...]] = {}
        for row in spark.read.schema(VERSION_SCHEMA).parquet(version).orderBy("table_name", "month", "path").collect():
            pieces[row.table_name, row.month] = (*pieces.get((row.table_name, row.month), ()), row.path)
        return cls(spark, folder.rstrip("/"), pieces)

    def save(self, version: str) -> None:
        rows = [(name, month, path) for (name, month), paths in self.pieces.items() for path in paths]
        self.spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.parquet(version)

    def months(self, name: str, first: str = "") -> list[str]:
        """The months that ``name`` has rows in, from ``first`` on."""
        return sorted(month for table, month in self.pieces if table == name and month >= first)

    def read(self, name: str, months: Iterable[str] | None = None) -> DataFrame:
        """A table's rows, of some months or of all."""
        wanted = self.months(name) if months is None else months
        paths = [path for month in wanted for path in self.pieces.get((name, month), ())]
        return self.spark.read.schema(SCHEMAS[name]).parquet(*paths) if paths else self.spark.createDataFrame([], SCHEMAS[name])

    def updated(self, edits: Edits) -> MonthlyStore:
        """The version after a batch: months whose stored documents change are written anew, others only get new files."""
        documents, key = edits.documents, edits.documents.key
        headers, lines, changed = edits.headers, edits.lines, []
        if edits.ids is not None:
            held = self.read(documents.header).join(edits.ids, key, "left_semi")
            changed = [r.month for r in held.select(month_of(documents.day).alias("month")).distinct().collect()]
            headers, lines = (
                self.read(name, changed).join(edits.ids, key, "left_anti").unionByName(new)
                for name, new in zip(documents.tables, (headers, lines), strict=True)
            )
        dated = headers.withColumn("month", month_of(documents.day))
        months = dated.select(key, "month").repartition(key).distinct()  # by id only, so that the join needs no second shuffle
        placed = lines.join(months, key, "left").withColumn("month", F.coalesce("month", F.lit(NO_MONTH)))
        pieces = {k: paths for k, paths in self.pieces.items() if not (k[0] in documents.tables and k[1] in changed)}
        for name, rows in zip(documents.tables, (dated, placed), strict=True):
            path = f"{self.folder}/{name}/{uuid.uuid4().hex}"
            rows.hint("rebalance", "month").write.partitionBy("month").parquet(path)
            for month in self._written_months(path, name):
                pieces[name, month] = (*pieces.get((name, month), ()), f"{path}/month={month}")
        return replace(self, pieces=pieces)

    def _written_months(self, path: str, name: str) -> list[str]:
        schema = f"{SCHEMAS[name].fieldNames()[0]} bigint, month string"
        return [r.month for r in self.spark.read.schema(schema).parquet(path).select("month").distinct().collect()]
