"""Reading and writing the shop tables.

Tables live as one Parquet dataset per table under a location
(``<location>/<table>.parquet``).  Reading is lazy: a job touches only the
tables it uses, and Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schema import PRIMARY_KEYS, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    found = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in found:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if found[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}.{field.name}: stored as {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, location: str, name: str, verify: bool = True) -> DataFrame:
    """Read one table with its declared schema.

    With ``verify`` the Parquet footer schema is compared with the declared one
    first (metadata only, no data is read).
    """
    path = table_path(location, name)
    declared = SCHEMAS[name]
    if verify:
        check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


class ShopTables(Mapping[str, DataFrame]):
    """Lazy mapping of table name to DataFrame, read from one location.

    ``with_tables`` returns a copy where some tables are replaced, which is how
    maintenance jobs hand changed tables to the next step without writing.

    ``highest`` holds the highest id that each table has ever given out, where that is known, so that the id of a deleted
    row is not used again.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        highest: Mapping[str, int] | None = None,
    ) -> None:
        self.spark = spark
        self.location = location
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self.highest = dict(highest or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.location is None or name not in SCHEMAS:
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.location, name)
        return self._frames[name]

    def __iter__(self) -> Iterator[str]:
        names = set(self._frames)
        if self.location is not None:
            names |= set(SCHEMAS)
        return iter(sorted(names))

    def __len__(self) -> int:
        return len(list(iter(self)))

    def changed_since(self, earlier: ShopTables) -> dict[str, DataFrame]:
        """Tables that are different frames here than in ``earlier``."""
        return {n: f for n, f in self._frames.items() if earlier._frames.get(n) is not f}

    def with_tables(self, **frames: DataFrame) -> ShopTables:
        merged = dict(self._frames)
        merged.update(frames)
        return ShopTables(self.spark, self.location, merged, self.highest)

    def highest_id(self, name: str) -> int:
        """The highest id that ``name`` holds or is known to have held."""
        held = self[name].agg(F.max(PRIMARY_KEYS[name][0])).first()[0]
        return max(held or 0, self.highest.get(name, 0))

    def with_highest(self, names: Iterable[str]) -> ShopTables:
        """The same tables, with the highest ids of ``names`` noted."""
        noted = {name: self.highest_id(name) for name in names}
        return ShopTables(self.spark, self.location, self._frames, {**self.highest, **noted})


def tables_from(spark: SparkSession, source: str | Mapping[str, DataFrame]) -> ShopTables:
    """Accept a location or an existing mapping of tables."""
    if isinstance(source, ShopTables):
        return source
    if isinstance(source, str):
        return ShopTables(spark, source)
    return ShopTables(spark, None, source)


def frame(spark: SparkSession, rows: list[tuple], table: str) -> DataFrame:
    """Build a small table with its declared schema from Python rows."""
    return spark.createDataFrame(rows, SCHEMAS[table])


def write_tables(
    tables: Mapping[str, DataFrame], names: list[str], dest: str
) -> tuple[str, DataFrame]:
    """Write tables to a fresh run folder under ``dest`` and commit it.

    Each table goes to ``<run>/<name>.parquet``; a manifest with the row counts
    read back from the written copies is written last.  A run folder without a
    manifest is incomplete and must not be read, so the new location becomes
    visible only when every table is in place.  Existing paths are never
    overwritten.
    """
    spark = next(iter(tables[n] for n in names)).sparkSession
    run = f"{dest.rstrip('/')}/run-{uuid.uuid4().hex}"
    counts = []
    for name in names:
        path = table_path(run, name)
        tables[name].write.mode("errorifexists").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    manifest = spark.createDataFrame(counts, "table_name string, rows bigint")
    manifest.coalesce(1).write.mode("errorifexists").parquet(f"{run}/_manifest")
    return run, spark.read.parquet(f"{run}/_manifest")


def committed_run(spark: SparkSession, run: str) -> ShopTables:
    """Open a run folder written by :func:`write_tables`; refuses an incomplete one."""
    names = [r.table_name for r in spark.read.parquet(f"{run.rstrip('/')}/_manifest").collect()]
    return ShopTables(spark, None, {n: read_table(spark, run, n) for n in names})


__all__ = [
    "SchemaMismatch",
    "ShopTables",
    "tables_from",
    "read_table",
    "table_path",
    "write_tables",
    "committed_run",
    "frame",
]
