"""What a batch of changes restates: daily totals of past orders, and the costs of the materials it touches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timeparts import ntz
from ..operators.changes import distinct_changes
from ..operators.ledger import LEDGER, START, fold_inputs, run_fold
from ..operators.lines import distinct_purchase_lines
from ..operators.temporal import latest_by
from ..session import fresh_folder, work_folder
from ..sources.monthly import Edits
from ..sources.tables import ShopTables, committed_run, tables_from, write_tables
from . import params
from .costing import LEDGER_COLUMNS, product_cost_rows, purchases_daily, upsert_cost_rows_of, usage_daily
from .nightly import apply_changes
from .reports import completed_order_totals

TOTALS = ("orders", "completed", "revenue", "known_cost", "unknown")


def changed_totals(stored: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Daily totals after some orders change: their old share is taken off, their new one added.

    All three have the columns of ``completed_order_totals``; days left without orders disappear.
    """
    taken = before.select("order_date", *[(-F.col(c)).alias(c) for c in TOTALS])
    sums = [F.sum(c).cast(stored.schema[c].dataType).alias(c) for c in TOTALS]
    return stored.unionByName(taken).unionByName(after).groupBy("order_date").agg(*sums).filter(F.col("orders") > 0)


def restate_daily_totals(spark: SparkSession, source, as_of: datetime = params.AS_OF) -> DataFrame:
    """Order days up to today whose completed orders, revenue or cost the submitted changes restate, and by how much.

    Only the orders that the changes name or add are costed again. The new totals of all days are written to a fresh folder.
    """
    before = tables_from(spark, source)
    orders = apply_changes(before, before["change_feed"]).edits[0]

    def totals(headers: DataFrame, lines: DataFrame) -> DataFrame:
        return completed_order_totals(before.with_tables(shop_orders=headers, order_details=lines), as_of)

    stored = totals(before["shop_orders"], before["order_details"]).checkpoint()
    old = totals(*(before[name].join(orders.ids, "order_id", "left_semi") for name in orders.documents.tables))
    folder = fresh_folder(spark, "daily-totals")
    changed_totals(stored, old, totals(orders.headers, orders.lines)).write.parquet(folder)

    cost = F.when((F.col("completed") > 0) & (F.col("unknown") == 0), F.col("known_cost"))
    sides = [
        frame.select("order_date", F.col("completed").alias(f"completed_{side}"), F.col("revenue").alias(f"revenue_{side}"), cost.alias(f"cost_{side}"))
        for side, frame in (("before", stored), ("after", spark.read.parquet(folder)))
    ]
    completed, revenue = (F.coalesce(f"{c}_after", F.lit(0)) - F.coalesce(f"{c}_before", F.lit(0)) for c in ("completed", "revenue"))
    differs = (completed != 0) | (revenue != 0) | ~F.col("cost_before").eqNullSafe(F.col("cost_after"))
    return sides[0].join(sides[1], "order_date", "full").filter(differs).select(
        "order_date", completed.alias("completed_change"), revenue.alias("revenue_change"), "cost_before", "cost_after"
    )


def stale_materials(before: ShopTables, purchases: Edits, today) -> DataFrame:
    """Per material the earliest business date up to today of a purchase line that was added, removed or altered."""

    def dated(headers: DataFrame, lines: DataFrame, side: str) -> DataFrame:
        return distinct_purchase_lines(lines).join(headers.select("purchase_id", "purchase_date"), "purchase_id").select(
            "purchase_id", "material_id", *[F.col(c).alias(f"{c}_{side}") for c in ("purchase_date", "quantity", "price_total")]
        )

    old = dated(*(before[name].join(purchases.ids, "purchase_id", "left_semi") for name in purchases.documents.tables), "old")
    both = old.join(dated(purchases.headers, purchases.lines, "new"), ["purchase_id", "material_id"], "full")
    same = F.col("quantity_old").eqNullSafe(F.col("quantity_new")) & F.col("price_total_old").eqNullSafe(F.col("price_total_new"))
    day = F.coalesce("purchase_date_old", "purchase_date_new")
    return both.filter(~same & (day <= F.lit(today))).groupBy("material_id").agg(F.min(day).alias("stale_from"))


def recosted_materials(tables: ShopTables, stale: DataFrame, as_of: datetime) -> DataFrame:
    """The material ledger with the materials in ``stale`` replayed, each from its own date.

    Only lines of these materials, and orders of products made from them, are read into the replay.
    """
    today, ids = as_of.date(), stale.select("material_id")
    recipes = tables["recipes"].join(ids, "material_id", "left_semi")
    narrow = tables.with_tables(
        recipes=recipes,
        purchase_details=tables["purchase_details"].join(ids, "material_id", "left_semi"),
        order_details=tables["order_details"].join(recipes.select("product_id").distinct(), "product_id", "left_semi"),
    )
    known = tables["material_costs"].join(stale, "material_id", "left")
    kept = known.filter(F.col("stale_from").isNull() | (F.col("cost_date") < F.col("stale_from"))).select(*LEDGER_COLUMNS)
    inputs = fold_inputs(purchases_daily(narrow, today), usage_daily(narrow, today), kept.join(ids, "material_id", "left_semi"))
    starts = stale.select("material_id", F.lit(START).alias("kind"), F.col("stale_from").alias("day"))
    folded = run_fold(inputs.unionByName(starts, allowMissingColumns=True), today, today).filter(F.col("kind") == LEDGER)
    return kept.unionByName(folded.withColumn("record_timestamp", ntz(as_of)).select(*LEDGER_COLUMNS))


def recost_purchases(spark: SparkSession, source, as_of: datetime = params.AS_OF) -> DataFrame:
    """Take in submitted, edited and deleted purchases and recost the materials they touch, each from its own stale date.

    The changed tables, both cost ledgers and the rejected changes are written to a fresh folder. Returns each touched
    material's stale date, its cost before, and its cost and stock after; a newly registered material shows id 0.
    """
    before, today = tables_from(spark, source), as_of.date()
    work_folder(spark)
    batch = distinct_changes(before["change_feed"], ["new_purchase", "purchase_edit", "purchase_delete"])
    done = apply_changes(before, batch)
    stale = stale_materials(before, done.edits[1], today).checkpoint()

    folder = fresh_folder(spark, "recosted")
    done.rejects.write.parquet(f"{folder}/rejects")
    ledger = recosted_materials(done.tables, stale, as_of).checkpoint()
    after = done.tables.with_tables(material_costs=ledger)
    products = upsert_cost_rows_of(after["product_costs"], product_cost_rows(after, today), as_of)
    changed = ["purchases", "purchase_details", "purveyors", "materials", "uom", "material_costs", "product_costs"]
    run, _ = write_tables(after.with_tables(product_costs=products), changed, folder)
    written = committed_run(spark, run)

    values = ("cost_per_unit", "stocked_quantity", "stocked_cost")
    old = latest_by(before["material_costs"], "material_id", "cost_date", ["cost_per_unit"], F.col("cost_date") <= F.lit(today))
    new = latest_by(written["material_costs"], "material_id", "cost_date", list(values))
    known = before["materials"].select("material_id", F.col("material_id").alias("known_id"))
    return (
        written["materials"].select("material_id", "material_name").join(stale, "material_id")
        .join(known, "material_id", "left")
        .join(old.select("material_id", F.col("cost_per_unit").alias("old_cost")), "material_id", "left")
        .join(new.select("material_id", *[F.col(c).alias(n) for c, n in zip(values, ("new_cost", "new_quantity", "new_value"), strict=True)]), "material_id", "left")
        .select(F.coalesce("known_id", F.lit(0)).cast("bigint").alias("material_id"), "material_name", "stale_from", "old_cost", "new_cost", "new_quantity", "new_value")
    )
