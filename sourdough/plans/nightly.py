"""Applies a batch of changes to all shop tables and keeps the cost ledgers true to them."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import COMPLETED
from ..functions.text import parse_day
from ..operators.changes import distinct_changes
from ..operators.lines import distinct_order_lines
from ..operators.temporal import latest_by
from ..session import fresh_folder, work_folder
from ..sources.monthly import PURCHASES, STORED_BY_MONTH, Edits, MonthlyStore
from ..sources.schema import SCHEMAS
from ..sources.tables import ShopTables, read_table, tables_from, write_tables
from . import maintenance, params
from .costing import latest_month, product_cost_rows, recipe_costs, replay_ledger, upsert_cost_rows_of

# Order in which one batch's kinds are applied; each step sees the previous ones.
APPLY_ORDER: tuple[tuple[str, Callable], ...] = (
    ("vendor_upsert", maintenance.upsert_vendors_batch),
    ("new_product", maintenance.register_products_batch),
    ("new_purchase", maintenance.record_purchases_batch),
    ("reprice", maintenance.reprice_batch),
    ("recipe_revision", maintenance.revise_recipes_batch),
    ("new_order", maintenance.record_orders_batch),
    ("new_preorder", maintenance.record_preorders_batch),
    ("order_edit", maintenance.edit_orders_batch),
    ("purchase_edit", maintenance.edit_purchases_batch),
    ("order_status", maintenance.set_order_status_batch),
    ("order_status", maintenance.rebase_preorders_batch),
    ("order_paid", maintenance.set_order_paid_batch),
    ("order_delete", maintenance.delete_orders_batch),
    ("purchase_delete", maintenance.delete_purchases_batch),
    ("product_delete", maintenance.delete_products_batch),
    ("vendor_delete", maintenance.delete_vendors_batch),
)

STORED = tuple(t for t in SCHEMAS if t != "change_feed")
STATE_SCHEMA = "material_id bigint, kind string, cost_date date, exact_quantity decimal(38,4), exact_value decimal(38,9)"
VERSION_SCHEMA = "table_name string, store string, highest_id bigint"


#: Tables whose rows carry an id of their own, which is never given out twice.
NUMBERED = ("shop_orders", "purchases", "products", "materials", "purveyors", "uom")
#: Tables that a version keeps by month; the others are written whole.
BY_MONTH = tuple(name for documents in STORED_BY_MONTH for name in documents.tables)
#: Steps that look for references in all stored documents, not only in those that the batch names.
NEED_ALL_DOCUMENTS = ("purchase_delete", "product_delete", "vendor_delete")


@dataclass
class Outcome:
    """All tables after a batch, the documents it touched, its rejected changes with their rules, and its accepted ones."""

    tables: ShopTables
    edits: list[Edits]
    rejects: DataFrame
    accepted: DataFrame


def by_kind(changes: DataFrame) -> DataFrame:
    """The distinct changes, written by kind, so that the many reads of one kind read its files only."""
    folder = fresh_folder(changes.sparkSession, "changes")
    distinct_changes(changes).write.partitionBy("kind").parquet(folder)
    return changes.sparkSession.read.schema(changes.schema).parquet(folder).select(*changes.columns)


def apply_changes(tables: ShopTables, batch: DataFrame) -> Outcome:
    """Apply every kind of change in ``batch``.

    The steps work on the stored documents that the batch names and on new ones, so what they compute and cut off their
    plans with checkpoints grows with the batch. All other documents are joined in lazily at the end.
    """
    work_folder(tables.spark)
    batch = by_kind(batch)
    tables = tables.with_tables(**{name: tables[name] for name in STORED}).with_highest(NUMBERED)
    present = {r.kind for r in batch.select("kind").distinct().collect()}
    rejects = fresh_folder(tables.spark, "rejects")
    tables.spark.createDataFrame([], maintenance.REJECTS_SCHEMA).write.parquet(rejects)

    named = {d: batch.select(d.key).filter(F.col(d.key).isNotNull()).distinct().checkpoint() for d in STORED_BY_MONTH}
    rest = {name: tables[name].join(ids, d.key, "left_anti") for d, ids in named.items() for name in d.tables}
    touched = tables.with_tables(
        **{name: tables[name].join(ids, d.key, "left_semi").checkpoint() for d, ids in named.items() for name in d.tables}
    )

    def whole(part: ShopTables) -> ShopTables:
        return part.with_tables(**{name: rest[name].unionByName(part[name]) for name in BY_MONTH})

    for kind, step in APPLY_ORDER:
        if kind not in present:
            continue
        given = whole(touched) if kind in NEED_ALL_DOCUMENTS else touched
        applied = step(given, batch)
        applied.rejects.write.mode("append").parquet(rejects)
        changed = applied.tables.changed_since(given)
        if kind == "purchase_delete":  # the report names the deleted purchases, all of them among the touched ones
            gone = applied.output.select("purchase_id").checkpoint()
            changed |= {name: touched[name].join(gone, "purchase_id", "left_anti") for name in PURCHASES.tables}
        touched = touched.with_tables(**{name: frame.checkpoint() for name, frame in changed.items()}).with_highest(
            name for name in changed if name in NUMBERED
        )
    edits = [Edits(d, *(touched[name] for name in d.tables), ids) for d, ids in named.items()]
    rejected = tables.spark.read.schema(maintenance.REJECTS_SCHEMA).parquet(rejects).distinct()
    return Outcome(whole(touched), edits, rejected, batch.join(rejected, "change_id", "left_anti"))


@dataclass
class Version:
    """A complete set of tables as written: documents by month, the other tables whole."""

    tables: ShopTables
    store: MonthlyStore | None = None
    states: DataFrame | None = None


def write_version(before: Version, after: ShopTables, edits: list[Edits], folder: str, recost: Recost | None = None) -> str:
    """Write the tables after a batch and return the version's place, which ``open_version`` reads.

    Of orders and purchases only the months that the batch touches are written, once a version keeps them by month. With
    ``recost`` the cost ledgers are brought up to date from the written documents.
    """
    store = before.store
    if store is None:
        store = MonthlyStore.create(after.spark, f"{folder}/by-month", after)
    else:
        for edit in edits:
            store = store.updated(edit)
    states = None  # a version that isn't recosted ends them, as its documents may have changed
    if recost:
        after = after.with_tables(**{name: store.read(name) for name in BY_MONTH})
        after, states = recosted(after, store, before.states, recost)
    run, _ = write_tables(after, [name for name in STORED if name not in BY_MONTH], folder)
    (states if recost else after.spark.createDataFrame([], STATE_SCHEMA)).write.parquet(f"{run}/states")
    store.save(f"{run}/months")
    highest = [(name, store.folder, top) for name, top in after.highest.items()]
    after.spark.createDataFrame(highest, VERSION_SCHEMA).coalesce(1).write.parquet(f"{run}/version")
    return run


def open_version(spark: SparkSession, run: str) -> Version:
    rows = spark.read.schema(VERSION_SCHEMA).parquet(f"{run}/version").collect()
    store = MonthlyStore.open(spark, rows[0].store, f"{run}/months")
    frames = {name: store.read(name) if name in BY_MONTH else read_table(spark, run, name) for name in STORED}
    states = spark.read.schema(STATE_SCHEMA).parquet(f"{run}/states")
    return Version(ShopTables(spark, None, frames, {r.table_name: r.highest_id for r in rows}), store, states)


def stale_from(before: ShopTables, after: ShopTables, accepted: DataFrame, today: date) -> date:
    """The earliest business day whose costs the accepted changes alter, else today."""

    def of(*kinds: str) -> DataFrame:
        return accepted.filter(F.col("kind").isin(*kinds))

    orders = of("order_edit", "order_delete", "order_status").select("order_id").distinct()
    purchases = of("purchase_edit", "purchase_delete").select("purchase_id").distinct()
    days = [
        of("new_purchase").select(parse_day(F.col("purchase_date")).alias("day")),
        of("recipe_revision").select(F.to_date("made_at").alias("day")),
        before["purchases"].join(purchases, "purchase_id", "left_semi").select(F.col("purchase_date").alias("day")),
        *[t["shop_orders"].join(orders, "order_id", "left_semi").select(F.to_date("order_timestamp").alias("day"))
          for t in (before, after)],
    ]
    earliest = reduce(DataFrame.unionByName, days).agg(F.min("day")).first()[0]
    return min(earliest or today, today)


@dataclass
class Recost:
    """The days to replay: from the earliest one that a batch made stale."""

    start: date
    today: date
    recorded_at: datetime


def recosted(tables: ShopTables, store: MonthlyStore, states: DataFrame | None, days: Recost) -> tuple[ShopTables, DataFrame]:
    """The tables with the material ledger replayed and products costed today, and the replay's monthly states.

    With the ``states`` of the replay before, only the months from the stale one on are read.
    """
    month = None if states is None else latest_month(states, days.start)
    recent = tables if month is None else tables.with_tables(**{name: store.read(name, store.months(name, f"{month:%Y-%m}")) for name in BY_MONTH})
    ledger, _, reached = replay_ledger(recent, days.start, days.today, days.recorded_at, True, states)
    costed = tables.with_tables(material_costs=ledger)
    products = upsert_cost_rows_of(tables["product_costs"], product_cost_rows(costed, days.today), days.recorded_at)
    return costed.with_tables(product_costs=products), reached


def nightly_update(spark: SparkSession, source, as_of: datetime = params.AS_OF) -> DataFrame:
    """Apply the whole change feed, recost from the stale date, and report every product.

    A complete new set of tables and the rejected changes are written to a
    fresh folder; the report reads those tables.  New products show id 0.
    """
    before = tables_from(spark, source)
    today = as_of.date()
    done = apply_changes(before, before["change_feed"])
    start = stale_from(before, done.tables, done.accepted, today)
    folder = fresh_folder(spark, "nightly")
    done.rejects.write.parquet(f"{folder}/rejects")
    run = write_version(Version(before), done.tables, done.edits, folder, Recost(start, today, as_of))
    return product_report(open_version(spark, run).tables, before["products"], start)


def product_report(tables: ShopTables, known: DataFrame, start: date) -> DataFrame:
    """Price, unit cost, margin and units sold of every product; products not in ``known`` show id 0."""
    prices = latest_by(tables["product_prices"], "product_id", "effective_timestamp", ["price"])
    completed = tables["shop_orders"].filter(F.col("order_status") == F.lit(COMPLETED)).select("order_id")
    sold = distinct_order_lines(tables["order_details"]).join(completed, "order_id", "left_semi")
    units = sold.groupBy("product_id").agg(F.sum("quantity").alias("_sold"))
    old = known.select("product_id", F.col("product_id").alias("_known"))
    return (
        tables["products"]
        .join(tables["uom"].select("uom_id", "uom_name"), "uom_id", "left")
        .join(prices.select("product_id", "price"), "product_id", "left")
        .join(recipe_costs(tables, 24), "product_id", "left")
        .join(units, "product_id", "left")
        .join(old, "product_id", "left")
        .select(
            F.coalesce("_known", F.lit(0)).cast("bigint").alias("product_id"),
            "product_name",
            "uom_name",
            "price",
            F.col("recipe_cost").alias("unit_cost"),
            (F.col("price") - F.col("recipe_cost")).cast("decimal(25,5)").alias("margin"),
            F.coalesce("_sold", F.lit(0)).cast("decimal(20,2)").alias("units_sold"),
            F.lit(start).alias("stale_from"),
        )
    )
