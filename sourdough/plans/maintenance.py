"""Applying batches of changes to the shop tables while keeping history.

Every operation takes the tables and a batch of distinct changes (by default
those of the change feed) and returns an ``Applied``: the changed tables (lazy,
nothing is written), the report the job shows, and the rejected changes with
their rule names.  Documents are accepted
or rejected whole; prices and recipes are never overwritten, only appended or
closed; deletes are refused where the shop's rules forbid them.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import (
    COMPLETED,
    DEFAULT_CUSTOMER_ID,
    DEFAULT_MATERIAL_UOM_ID,
    DEFAULT_PRODUCT_UNIT,
    PREPARING,
)
from ..functions.text import at_clock, blank, parse_clock, parse_day
from ..operators.changes import (
    change_lines,
    distinct_changes,
    latest_change,
    made_second,
    next_ids,
    resolve,
)
from ..operators.prices import APPENDED, price_outcomes
from ..sources.schema import SCHEMAS, VENDOR_FIELDS
from ..session import fresh_folder, work_folder
from ..sources.tables import ShopTables, read_table, tables_from, write_tables
from . import params, quality
from .catalog import orphans, without_orphans

NEW_DOC_ORDER = ("made_at", "change_seq", "change_id")


def _doc_order():
    """Order in which new documents receive ids."""
    return [F.col(c) for c in NEW_DOC_ORDER]


@dataclass
class Applied:
    tables: ShopTables
    output: DataFrame
    rejects: DataFrame
    source: ShopTables | None = None
    lines: DataFrame | None = None


@dataclass
class Committed:
    """Where a change batch was written, what it reported, and all tables as they stand after it."""

    location: str
    tables: ShopTables
    output: DataFrame
    rejects: DataFrame


def commit(
    applied: Applied,
    changed: tuple[str, ...],
    purpose: str,
    stale_kinds: tuple[str, ...] = (),
    as_of: datetime = params.AS_OF,
) -> Committed:
    """Write a batch's changed tables, rejects, report and stale date to a fresh folder.

    The tables go to a new committed run folder (manifest last) and are never
    written over the tables being read.  ``stale_kinds`` names the change kinds
    whose past business dates make the cost ledgers stale; their earliest such
    date (else today) is written as ``stale_from``.
    """
    spark = applied.tables.spark
    dest = fresh_folder(spark, purpose)
    run, _ = write_tables(applied.tables, list(changed), f"{dest}/tables")
    applied.rejects.write.parquet(f"{dest}/rejects")
    applied.output.write.parquet(f"{dest}/report")
    if stale_kinds:
        feed = applied.source["change_feed"].filter(F.col("kind").isin(list(stale_kinds)))
        days = quality.stale_dates(applied.source.with_tables(change_feed=feed), as_of)
        today = as_of.date()
        stale = days.filter(F.col("day") < F.lit(today)).agg(F.coalesce(F.min("day"), F.lit(today)).alias("stale_from"))
        stale.write.parquet(f"{dest}/stale_from")
    before = applied.source or applied.tables
    written = before.with_tables(**{n: read_table(spark, run, n) for n in changed})
    return Committed(
        location=dest,
        tables=written,
        output=spark.read.parquet(f"{dest}/report"),
        rejects=spark.read.parquet(f"{dest}/rejects"),
    )


def _committed(batch_op, spark: SparkSession, source, changed, purpose, stale_kinds) -> DataFrame:
    """Run a batch operation over the whole feed, commit its tables and return its report."""
    tables = tables_from(spark, source)
    applied = replace(batch_op(tables), source=tables)
    return commit(applied, changed, purpose, stale_kinds).output


def _rejects(failures: DataFrame, kind: str) -> DataFrame:
    return failures.select("change_id", F.lit(kind).alias("kind"), "rule").distinct()


REJECTS_SCHEMA = "change_id bigint, kind string, rule string"


def _no_rejects(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], REJECTS_SCHEMA)


def _accepted(changes: DataFrame, failures: DataFrame) -> DataFrame:
    return changes.join(failures.select("change_id"), "change_id", "left_anti")


def _once(frame: DataFrame) -> DataFrame:
    """``frame`` worked out now, for results that the report, the rejects and every changed table read."""
    work_folder(frame.sparkSession)
    return frame.checkpoint()


def _feed(tables, kind: str, batch: DataFrame | None) -> DataFrame:
    if batch is None:
        return distinct_changes(tables["change_feed"], [kind])
    return batch.filter(F.col("kind") == F.lit(kind))


def _replace(table: DataFrame, updates: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``table`` whose key is in ``updates`` replaced by the updates."""
    cols = table.columns
    return table.join(updates.select(*key), key, "left_anti").unionByName(updates.select(*cols))


# Orders and pre-orders


def _order_documents(tables, changes: DataFrame, kind: str, extra_failures: DataFrame | None) -> Applied:
    failures = quality.order_line_failures(changes, tables["products"])
    if extra_failures is not None:
        failures = failures.unionByName(extra_failures)
    failures = _once(failures)
    ok = _accepted(changes, failures)
    quotes = _once(quality.quoted_lines(tables, ok).select("change_id", "product_id", "quantity", "quote_total"))
    totals = quotes.groupBy("change_id").agg(F.first("quote_total").alias("quote_total"))
    preorder = kind == "new_preorder"
    due = at_clock(parse_day(F.col("due_date")), parse_clock(F.col("due_time"))).cast("timestamp_ntz")
    headers = next_ids(ok.drop("order_id"), tables.highest_id("shop_orders"), "order_id", _doc_order()).join(
        totals, "change_id", "left"
    )
    report = headers.select(
        "change_id",
        "order_id",
        F.lit(DEFAULT_CUSTOMER_ID).cast("bigint").alias("customer_id"),
        F.coalesce(F.col("quote_total"), F.lit(0)).cast("bigint").alias("price_total"),
        made_second().alias("order_timestamp"),
        (due if preorder else F.lit(None).cast("timestamp_ntz")).alias("completion_timestamp"),
        F.lit(PREPARING).alias("order_status"),
        F.lit(not preorder).alias("is_paid"),
        "note",
        F.size("lines").cast("int").alias("line_count"),
    )
    lines = quotes.join(headers.select("change_id", "order_id"), "change_id", "inner").select(
        "order_id", "product_id", "quantity"
    )
    new = tables.with_tables(
        shop_orders=tables["shop_orders"].unionByName(report.select(*SCHEMAS["shop_orders"].fieldNames())),
        order_details=tables["order_details"].unionByName(lines),
    )
    return Applied(new, report, _rejects(failures, kind), lines=lines)


def record_orders_batch(tables, batch: DataFrame | None = None) -> Applied:
    return _order_documents(tables, _feed(tables, "new_order", batch), "new_order", None)


def record_preorders_batch(tables, batch: DataFrame | None = None) -> Applied:
    changes = _feed(tables, "new_preorder", batch)
    return _order_documents(tables, changes, "new_preorder", quality.preorder_failures(changes))


def record_orders(spark: SparkSession, source) -> DataFrame:
    """Validated order drafts appended as new orders; failing documents rejected whole."""
    return _committed(record_orders_batch, spark, source, ('shop_orders', 'order_details'), "record_orders", ())


def record_preorders(spark: SparkSession, source) -> DataFrame:
    """Validated pre-order drafts appended as unpaid orders with their due time."""
    return _committed(record_preorders_batch, spark, source, ('shop_orders', 'order_details'), "record_preorders", ())


# Names, purchases and products


def _new_names(tables: ShopTables, candidates: DataFrame, table: str, name_col: str, kind: str) -> DataFrame:
    fresh = (
        candidates.filter(~blank(F.col("name")))
        .select("name")
        .distinct()
        .join(tables[table].select(F.col(name_col).alias("name")), "name", "left_anti")
    )
    return next_ids(fresh, tables.highest_id(table), "id", [F.col("name")]).select(F.lit(kind).alias("kind"), "name", "id")


def _purchase_candidates(tables, batch: DataFrame | None):
    changes = _feed(tables, "new_purchase", batch)
    failures = _once(quality.purchase_failures(changes, tables["purveyors"]))
    return changes, failures, _accepted(changes, failures)


def _product_candidates(tables, batch: DataFrame | None):
    changes = _feed(tables, "new_product", batch)
    failures = _once(quality.product_failures(changes, tables["products"]))
    return changes, failures, _accepted(changes, failures)


def name_registrations(tables, purchases: DataFrame | None = None, products: DataFrame | None = None) -> DataFrame:
    """(kind, name, id) for vendor, unit and material names first seen in these accepted purchases and products."""
    names, materials = [], []
    if purchases is not None:
        names.append(_new_names(tables, purchases.select(F.col("vendor_name").alias("name")), "purveyors", "vendor_name", "vendor"))
        materials.append(change_lines(purchases).select(F.col("item_name").alias("name")))
    if products is not None:
        units = products.select(F.coalesce(F.col("uom_name"), F.lit(DEFAULT_PRODUCT_UNIT)).alias("name"))
        names.append(_new_names(tables, units, "uom", "uom_name", "uom"))
        materials.append(change_lines(products).select(F.col("item_name").alias("name")))
    names.append(_new_names(tables, reduce(DataFrame.unionByName, materials), "materials", "material_name", "material"))
    return reduce(DataFrame.unionByName, names)


def _with_registered(tables, names: DataFrame) -> ShopTables:
    vendors = names.filter(F.col("kind") == "vendor").select(
        F.col("id").alias("vendor_id"),
        F.col("name").alias("vendor_name"),
        *[F.lit(None).cast("string").alias(f) for f in VENDOR_FIELDS],
    )
    units = names.filter(F.col("kind") == "uom").select(F.col("id").alias("uom_id"), F.col("name").alias("uom_name"))
    materials = names.filter(F.col("kind") == "material").select(
        F.col("id").alias("material_id"),
        F.col("name").alias("material_name"),
        F.lit(DEFAULT_MATERIAL_UOM_ID).cast("bigint").alias("uom_id"),
    )
    return tables.with_tables(
        purveyors=tables["purveyors"].unionByName(vendors),
        uom=tables["uom"].unionByName(units),
        materials=tables["materials"].unionByName(materials),
    )


def register_names_batch(tables, batch: DataFrame | None = None) -> Applied:
    _, _, purchases = _purchase_candidates(tables, batch)
    _, _, products = _product_candidates(tables, batch)
    names = name_registrations(tables, purchases, products)
    return Applied(_with_registered(tables, names), names, _no_rejects(tables.spark))


def register_names(spark: SparkSession, source) -> DataFrame:
    """New vendor, unit and material names from accepted documents, with new ids."""
    return _committed(register_names_batch, spark, source, ("purveyors", "uom", "materials"), "register_names", ())


def record_purchases_batch(tables, batch: DataFrame | None = None) -> Applied:
    changes, failures, ok = _purchase_candidates(tables, batch)
    named = _with_registered(tables, name_registrations(tables, purchases=ok))
    vendor_ids = named["purveyors"].select(F.col("vendor_name").alias("_vn"), "vendor_id")
    headers = next_ids(ok.drop("vendor_id", "purchase_id"), tables.highest_id("purchases"), "purchase_id", _doc_order()).join(
        vendor_ids, F.col("vendor_name") == F.col("_vn"), "inner"
    )
    lines = resolve(change_lines(headers, "purchase_id"), named["materials"], "material_name", "material_id")
    report = headers.select(
        "change_id",
        "purchase_id",
        "vendor_name",
        parse_day(F.col("purchase_date")).alias("purchase_date"),
        made_second().alias("record_timestamp"),
        F.size("lines").cast("int").alias("line_count"),
        F.aggregate("lines", F.lit(0).cast("bigint"), lambda acc, x: acc + x["amount"]).alias("total"),
        "vendor_id",
    )
    details = lines.select(
        "purchase_id", F.col("resolved_id").alias("material_id"), "quantity", F.col("amount").alias("price_total")
    )
    new = named.with_tables(
        purchases=named["purchases"].unionByName(report.select(*SCHEMAS["purchases"].fieldNames())),
        purchase_details=named["purchase_details"].unionByName(details),
    )
    return Applied(new, report.drop("vendor_id"), _rejects(failures, "new_purchase"))


def record_purchases(spark: SparkSession, source) -> DataFrame:
    """Validated purchase drafts appended, unseen vendor and material names registered."""
    return _committed(record_purchases_batch, spark, source, ('purchases', 'purchase_details', 'purveyors', 'materials'), "record_purchases", ('new_purchase',))


def register_products_batch(tables, batch: DataFrame | None = None) -> Applied:
    changes, failures, ok = _product_candidates(tables, batch)
    named = _with_registered(tables, name_registrations(tables, products=ok))
    unit = F.coalesce(F.col("uom_name"), F.lit(DEFAULT_PRODUCT_UNIT))
    units = named["uom"].select(F.col("uom_name").alias("_un"), "uom_id")
    products = (
        next_ids(ok.drop("product_id"), tables.highest_id("products"), "product_id", _doc_order())
        .withColumn("_unit", unit)
        .join(units, F.col("_unit") == F.col("_un"), "left")
    )
    report = products.select(
        "change_id",
        "product_id",
        "product_name",
        F.col("_unit").alias("uom_name"),
        "price",
        made_second().alias("effective_from"),
        F.size("lines").cast("int").alias("recipe_rows"),
        "uom_id",
    )
    lines = resolve(change_lines(products, "product_id", "made_at"), named["materials"], "material_name", "material_id")
    recipes = lines.select(
        "product_id",
        F.col("resolved_id").alias("material_id"),
        "quantity",
        made_second().alias("start_timestamp"),
        F.lit(None).cast("timestamp_ntz").alias("end_timestamp"),
    )
    new = named.with_tables(
        products=named["products"].unionByName(report.select("product_id", "product_name", "uom_id")),
        product_prices=named["product_prices"].unionByName(
            report.select("product_id", "price", F.col("effective_from").alias("effective_timestamp"))
        ),
        recipes=named["recipes"].unionByName(recipes),
    )
    return Applied(new, report.drop("uom_id"), _rejects(failures, "new_product"))


def register_products(spark: SparkSession, source) -> DataFrame:
    """New products with their first price and recipe, effective when submitted."""
    return _committed(register_products_batch, spark, source, ('products', 'product_prices', 'recipes', 'uom', 'materials'), "register_products", ())


# Vendors


def upsert_vendors_batch(tables, batch: DataFrame | None = None) -> Applied:
    changes = _feed(tables, "vendor_upsert", batch)
    failures = _once(quality.vendor_failures(changes, tables["purveyors"]))
    ok = _accepted(changes, failures)
    fields = [F.col(f"vendor.{f}").alias(f) for f in VENDOR_FIELDS]
    inserts = next_ids(ok.filter(F.col("vendor_id").isNull()).drop("vendor_id"), tables.highest_id("purveyors"), "vendor_id", _doc_order())
    updates = latest_change(ok.filter(F.col("vendor_id").isNotNull()), "vendor_id").drop("vendor_name").join(
        tables["purveyors"].select("vendor_id", "vendor_name"), "vendor_id", "inner"
    )
    report = inserts.select("change_id", "vendor_id", "vendor_name", *fields).unionByName(
        updates.select("change_id", "vendor_id", "vendor_name", *fields)
    )
    vendors = _replace(tables["purveyors"], report.drop("change_id"), ["vendor_id"])
    return Applied(tables.with_tables(purveyors=vendors), report, _rejects(failures, "vendor_upsert"))


def upsert_vendors(spark: SparkSession, source) -> DataFrame:
    """Inserted vendors and replaced vendor attributes, last change winning."""
    return _committed(upsert_vendors_batch, spark, source, ('purveyors',), "upsert_vendors", ())


# Edits of stored documents


def edit_orders_batch(tables, batch: DataFrame | None = None) -> Applied:
    """Per order the latest valid edit applies; a rejected edit changes nothing."""
    changes = _feed(tables, "order_edit", batch)
    failures = _once(quality.order_edit_failures(changes, tables["shop_orders"], tables["products"]))
    ok = latest_change(_accepted(changes, failures), "order_id")
    lines = resolve(change_lines(ok, "order_id"), tables["products"], "product_name", "product_id").select(
        "order_id", F.col("resolved_id").alias("product_id"), "quantity"
    )
    due = at_clock(parse_day(F.col("due_date")), parse_clock(F.col("due_time"))).cast("timestamp_ntz")
    edits = ok.select(
        "order_id",
        F.col("order_total").alias("_total"),
        F.col("note").alias("_note"),
        due.alias("_due"),
        F.lit(True).alias("_hit"),
    )
    matched = tables["shop_orders"].join(edits, "order_id", "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    new_orders = matched.select(
        "order_id",
        "customer_id",
        F.when(hit, F.col("_total")).otherwise(F.col("price_total")).alias("price_total"),
        "order_timestamp",
        F.when(hit & F.col("completion_timestamp").isNotNull() & F.col("_due").isNotNull(), F.col("_due"))
        .otherwise(F.col("completion_timestamp"))
        .alias("completion_timestamp"),
        "order_status",
        "is_paid",
        F.when(hit, F.col("_note")).otherwise(F.col("note")).alias("note"),
    )
    details = tables["order_details"].join(ok.select("order_id"), "order_id", "left_anti").unionByName(lines)
    new = tables.with_tables(shop_orders=new_orders, order_details=details)
    return Applied(new, lines, _rejects(failures, "order_edit"))


def edit_orders(spark: SparkSession, source) -> DataFrame:
    """Lines of every accepted order edit after it is applied."""
    return _committed(edit_orders_batch, spark, source, ('shop_orders', 'order_details'), "edit_orders", ('order_edit',))


def edit_purchases_batch(tables, batch: DataFrame | None = None) -> Applied:
    feed = _feed(tables, "purchase_edit", batch)
    changes = latest_change(feed, "purchase_id").unionByName(feed.filter(F.col("purchase_id").isNull()))  # the latter are rejected
    unknown = quality._unknown(changes, tables["purchases"], "purchase_id", "unknown_purchase")
    failures = _once(quality.material_line_failures(changes, tables["materials"], with_amount=True).unionByName(unknown))
    ok = _accepted(changes, failures)
    lines = resolve(change_lines(ok, "purchase_id"), tables["materials"], "material_name", "material_id").select(
        "purchase_id", F.col("resolved_id").alias("material_id"), "quantity", F.col("amount").alias("price_total")
    )
    details = tables["purchase_details"].join(ok.select("purchase_id"), "purchase_id", "left_anti").unionByName(lines)
    return Applied(tables.with_tables(purchase_details=details), lines, _rejects(failures, "purchase_edit"))


def edit_purchases(spark: SparkSession, source) -> DataFrame:
    """Lines of every accepted purchase edit after it is applied; vendor and date locked."""
    return _committed(edit_purchases_batch, spark, source, ('purchase_details',), "edit_purchases", ('purchase_edit',))


# Prices and recipes


def reprice_batch(tables, batch: DataFrame | None = None) -> Applied:
    """Append a price row where the price in force changes; overwrite units when given.

    Stored price rows never change, so a change that would set a second price
    for the same product and second is rejected with its unit.
    """
    changes = _feed(tables, "reprice", batch)
    failures = _once(quality.reprice_failures(changes, tables["products"], tables["uom"]))
    valid = _accepted(changes, failures)
    outcomes = _once(price_outcomes(tables["product_prices"], valid))
    failures = failures.unionByName(quality.reprice_time_failures(outcomes))
    appended = outcomes.filter(F.col("outcome") == APPENDED).select("product_id", "price", "effective_timestamp")
    units = latest_change(_accepted(valid, failures).filter(F.col("uom_name").isNotNull()), "product_id").join(
        tables["uom"].select("uom_name", F.col("uom_id").alias("_uid")), "uom_name", "inner"
    )
    products = tables["products"].join(units.select("product_id", "_uid"), "product_id", "left").select(
        "product_id", "product_name", F.coalesce(F.col("_uid"), F.col("uom_id")).alias("uom_id")
    )
    new = tables.with_tables(product_prices=tables["product_prices"].unionByName(appended), products=products)
    return Applied(new, appended, _rejects(failures, "reprice"))


def reprice_products(spark: SparkSession, source) -> DataFrame:
    """Price rows appended by accepted reprice changes."""
    return _committed(reprice_batch, spark, source, ('product_prices', 'products'), "reprice_products", ())


def revise_recipes_batch(tables, batch: DataFrame | None = None) -> Applied:
    changes = _feed(tables, "recipe_revision", batch)
    static = _once(quality.revision_static_failures(tables, changes))
    folded = _once(quality.revision_fold(tables, changes, static))  # decides both acceptance and the new rows
    failures = static.unionByName(quality.revision_order_failures(folded))
    rows = folded.filter(F.col("kind") == "row").select(
        "product_id", "material_id", "start_timestamp", "end_timestamp", "quantity"
    )
    recipes = _replace(tables["recipes"], rows, ["product_id", "material_id", "start_timestamp"])
    return Applied(tables.with_tables(recipes=recipes), rows, _rejects(failures, "recipe_revision"))


def revise_recipes(spark: SparkSession, source) -> DataFrame:
    """Recipe rows closed or opened by accepted revisions, in their final state."""
    return _committed(revise_recipes_batch, spark, source, ('recipes',), "revise_recipes", ())


# Order status and payment


def _winning_status(tables, batch: DataFrame | None):
    changes = _feed(tables, "order_status", batch)
    failures = _once(quality.status_failures(changes, tables["shop_orders"]))
    return latest_change(_accepted(changes, failures), "order_id"), failures


def set_order_status_batch(tables, batch: DataFrame | None = None) -> Applied:
    winners, failures = _winning_status(tables, batch)
    report = winners.select("order_id", "order_status")
    orders = tables["shop_orders"].join(report.withColumnRenamed("order_status", "_s"), "order_id", "left").select(
        *[F.coalesce(F.col("_s"), F.col(c)).alias(c) if c == "order_status" else F.col(c)
          for c in tables["shop_orders"].columns]
    )
    return Applied(tables.with_tables(shop_orders=orders), report, _rejects(failures, "order_status"))


def set_order_status(spark: SparkSession, source) -> DataFrame:
    """New status of every order with a valid status change, last change winning."""
    return _committed(set_order_status_batch, spark, source, ('shop_orders',), "set_order_status", ('order_status',))


def set_order_paid_batch(tables, batch: DataFrame | None = None) -> Applied:
    changes = _feed(tables, "order_paid", batch)
    failures = _once(quality.paid_failures(changes, tables["shop_orders"]))
    report = latest_change(_accepted(changes, failures), "order_id").select("order_id", "is_paid")
    orders = tables["shop_orders"].join(report.withColumnRenamed("is_paid", "_p"), "order_id", "left").select(
        *[F.coalesce(F.col("_p"), F.col(c)).alias(c) if c == "is_paid" else F.col(c)
          for c in tables["shop_orders"].columns]
    )
    return Applied(tables.with_tables(shop_orders=orders), report, _rejects(failures, "order_paid"))


def set_order_paid(spark: SparkSession, source) -> DataFrame:
    """New paid flag of every order with a valid change, last change winning."""
    return _committed(set_order_paid_batch, spark, source, ('shop_orders',), "set_order_paid", ())


def rebase_preorders_batch(tables, batch: DataFrame | None = None) -> Applied:
    """After status changes, pre-orders move to their due time (completed) or the change time."""
    winners, failures = _winning_status(tables, batch)
    pre = winners.select("order_id", F.col("order_status").alias("_s"), made_second().alias("_at")).join(
        tables["shop_orders"].filter(F.col("completion_timestamp").isNotNull()), "order_id", "inner"
    )
    report = pre.select(
        "order_id",
        F.col("_s").alias("order_status"),
        F.when(F.col("_s") == F.lit(COMPLETED), F.col("completion_timestamp")).otherwise(F.col("_at")).alias(
            "order_timestamp"
        ),
        "completion_timestamp",
    )
    moved = report.select("order_id", F.col("order_status").alias("_s"), F.col("order_timestamp").alias("_ts"))
    orders = tables["shop_orders"].join(moved, "order_id", "left").select(
        *[
            F.coalesce(F.col("_s"), F.col(c)).alias(c) if c == "order_status"
            else F.coalesce(F.col("_ts"), F.col(c)).alias(c) if c == "order_timestamp"
            else F.col(c)
            for c in tables["shop_orders"].columns
        ]
    )
    return Applied(tables.with_tables(shop_orders=orders), report, _rejects(failures, "order_status"))


def rebase_preorders(spark: SparkSession, source) -> DataFrame:
    """Pre-orders whose order time moves after a status change."""
    return _committed(rebase_preorders_batch, spark, source, ('shop_orders',), "rebase_preorders", ())


# Deletes


def _named_ids(tables, kind: str, id_col: str, batch: DataFrame | None) -> DataFrame:
    return _feed(tables, kind, batch).select(id_col).filter(F.col(id_col).isNotNull()).distinct()


def delete_orders_batch(tables, batch: DataFrame | None = None) -> Applied:
    named = _named_ids(tables, "order_delete", "order_id", batch)
    gone = tables["shop_orders"].join(named, "order_id", "left_semi")
    removed_lines = tables["order_details"].join(gone.select("order_id"), "order_id", "left_semi").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("deleted_lines")
    )
    report = gone.select("order_id", F.to_date("order_timestamp").alias("order_date")).join(
        removed_lines, "order_id", "left"
    ).select("order_id", "order_date", F.coalesce(F.col("deleted_lines"), F.lit(0)).cast("bigint").alias("deleted_lines"))
    gone_ids = gone.select("order_id")
    new = tables.with_tables(
        order_details=tables["order_details"].join(gone_ids, "order_id", "left_anti"),
        shop_orders=tables["shop_orders"].join(gone_ids, "order_id", "left_anti"),
    )
    return Applied(new, report, _no_rejects(tables.spark))


def delete_orders(spark: SparkSession, source) -> DataFrame:
    """Deleted orders with their order date and the number of lines removed."""
    return _committed(delete_orders_batch, spark, source, ('shop_orders', 'order_details'), "delete_orders", ('order_delete',))


def delete_purchases_batch(tables, batch: DataFrame | None = None) -> Applied:
    named = _named_ids(tables, "purchase_delete", "purchase_id", batch)
    gone = tables["purchases"].join(named, "purchase_id", "left_semi")
    removed = tables["purchase_details"].join(gone.select("purchase_id"), "purchase_id", "left_semi")
    gone_ids = gone.select("purchase_id")
    remaining = tables.with_tables(
        purchases=tables["purchases"].join(gone_ids, "purchase_id", "left_anti"),
        purchase_details=tables["purchase_details"].join(gone_ids, "purchase_id", "left_anti"),
    )
    touched = removed.select("material_id").distinct()
    pruned = orphans(remaining, materials=touched, units=remaining["uom"].limit(0))
    pruned_ids = pruned.filter(F.col("kind") == "material").select(F.col("id").alias("material_id"))
    per_purchase = (
        removed.groupBy("purchase_id").agg(F.count(F.lit(1)).alias("deleted_lines"))
        .join(
            removed.select("purchase_id", "material_id").distinct().join(pruned_ids, "material_id", "inner")
            .groupBy("purchase_id").agg(F.array_sort(F.collect_list("material_id")).alias("pruned_materials")),
            "purchase_id",
            "left",
        )
    )
    report = gone.select("purchase_id", "purchase_date").join(per_purchase, "purchase_id", "left").select(
        "purchase_id",
        "purchase_date",
        F.coalesce(F.col("deleted_lines"), F.lit(0)).cast("bigint").alias("deleted_lines"),
        F.coalesce(F.col("pruned_materials"), F.array().cast("array<bigint>")).alias("pruned_materials"),
    )
    new = without_orphans(remaining, pruned)
    return Applied(new, report, _no_rejects(tables.spark))


def delete_purchases(spark: SparkSession, source) -> DataFrame:
    """Deleted purchases with removed lines and the materials pruned because of them."""
    return _committed(delete_purchases_batch, spark, source, ('purchases', 'purchase_details', 'materials', 'uom'), "delete_purchases", ('purchase_delete',))


def _outcomes(named: DataFrame, existing: DataFrame, in_use: DataFrame, key: str) -> DataFrame:
    exists = existing.select(key).withColumn("_e", F.lit(True))
    used = in_use.select(key).distinct().withColumn("_u", F.lit(True))
    return named.join(exists, key, "left").join(used, key, "left").select(
        key,
        F.when(F.col("_e").isNull(), F.lit("unknown"))
        .when(F.col("_u").isNotNull(), F.lit("refused"))
        .otherwise(F.lit("deleted"))
        .alias("outcome"),
    )


def delete_products_batch(tables, batch: DataFrame | None = None) -> Applied:
    named = _named_ids(tables, "product_delete", "product_id", batch)
    report = _outcomes(named, tables["products"], tables["order_details"], "product_id")
    gone = report.filter(F.col("outcome") == "deleted").select("product_id")
    touched_units = tables["products"].join(gone, "product_id", "left_semi").select("uom_id").distinct()
    touched_materials = tables["recipes"].join(gone, "product_id", "left_semi").select("material_id").distinct()
    remaining = tables.with_tables(
        recipes=tables["recipes"].join(gone, "product_id", "left_anti"),
        product_prices=tables["product_prices"].join(gone, "product_id", "left_anti"),
        product_costs=tables["product_costs"].join(gone, "product_id", "left_anti"),
        products=tables["products"].join(gone, "product_id", "left_anti"),
    )
    pruned = orphans(remaining, materials=touched_materials, units=touched_units)
    return Applied(without_orphans(remaining, pruned), report, _no_rejects(tables.spark))


def delete_products(spark: SparkSession, source) -> DataFrame:
    """Outcome per named product: deleted, refused (ordered) or unknown."""
    return _committed(delete_products_batch, spark, source, ('products', 'product_prices', 'recipes', 'product_costs', 'materials', 'uom'), "delete_products", ())


def delete_vendors_batch(tables, batch: DataFrame | None = None) -> Applied:
    named = _named_ids(tables, "vendor_delete", "vendor_id", batch)
    report = _outcomes(named, tables["purveyors"], tables["purchases"], "vendor_id")
    gone = report.filter(F.col("outcome") == "deleted").select("vendor_id")
    vendors = tables["purveyors"].join(gone, "vendor_id", "left_anti")
    return Applied(tables.with_tables(purveyors=vendors), report, _no_rejects(tables.spark))


def delete_vendors(spark: SparkSession, source) -> DataFrame:
    """Outcome per named vendor: deleted, refused (has purchases) or unknown."""
    return _committed(delete_vendors_batch, spark, source, ('purveyors',), "delete_vendors", ())


# Reference SQL (DuckDB).  New ids follow the documented rule: the current
# maximum plus the rank in (made_at, change_seq, change_id) order.

_C = "c AS (SELECT DISTINCT ON (change_id) * FROM change_feed)"
_LATEST = "row_number() OVER (PARTITION BY {0} ORDER BY made_at DESC, change_seq DESC, change_id DESC) = 1"
_NEW_RANK = "row_number() OVER (ORDER BY made_at, change_seq, change_id)"
_DAY = (
    "CASE WHEN regexp_full_match(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(try_strptime(regexp_replace({0}, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d') AS DATE) END"
)
_CLOCK_OK = "(due_time IS NULL OR regexp_full_match(due_time, '([01][0-9]|2[0-3]):[0-5][0-9]'))"
_DUE = (
    "CAST(" + _DAY.format("due_date") + " AS TIMESTAMP) + CASE WHEN due_time IS NULL THEN INTERVAL 0 MINUTE "
    "ELSE to_minutes(CAST(substr(due_time, 1, 2) AS INTEGER) * 60 + CAST(substr(due_time, 4, 2) AS INTEGER)) END"
)


def _order_lines_bad(docs: str) -> str:
    return f"""l AS (SELECT change_id, made_at, unnest(lines) AS l FROM {docs}),
r AS (SELECT l.*, (SELECT max(product_id) FROM products p WHERE p.product_name = l.l.item_name) AS pid FROM l),
bad AS (SELECT change_id FROM {docs} WHERE lines IS NULL OR len(lines) = 0
        UNION SELECT change_id FROM r WHERE pid IS NULL OR l.quantity IS NULL OR l.quantity <= 0 OR l.amount < 0
        UNION SELECT change_id FROM r WHERE pid IS NOT NULL GROUP BY change_id, pid HAVING count(*) > 1)"""


def _record_orders_sql(kind: str) -> str:
    pre = kind == "new_preorder"
    extra = (
        f" OR {_DAY.format('due_date')} IS NULL OR NOT {_CLOCK_OK} OR {_DAY.format('due_date')} < CAST(made_at AS DATE)"
        if pre
        else ""
    )
    return f"""
WITH {_C}, d AS (SELECT * FROM c WHERE kind = '{kind}'),
{_order_lines_bad('d')},
ok AS (SELECT * FROM d WHERE change_id NOT IN (SELECT change_id FROM bad){' AND NOT (FALSE' + extra + ')' if pre else ''}),
q AS (SELECT r.change_id,
             COALESCE(r.l.amount, CASE WHEN pp.price IS NOT NULL AND pp.price <> 0 AND r.l.quantity IS NOT NULL
                                       THEN pp.price * floor(r.l.quantity) END) AS amount
      FROM r LEFT JOIN product_prices pp ON pp.product_id = r.pid AND pp.effective_timestamp = (
        SELECT max(x.effective_timestamp) FROM product_prices x
        WHERE x.product_id = r.pid AND x.effective_timestamp <= r.made_at))
SELECT change_id, (SELECT max(order_id) FROM shop_orders) + {_NEW_RANK} AS order_id,
       CAST(1 AS BIGINT) AS customer_id,
       CAST(COALESCE((SELECT sum(amount) FROM q WHERE q.change_id = ok.change_id), 0) AS BIGINT) AS price_total,
       date_trunc('second', made_at) AS order_timestamp,
       {_DUE if pre else 'CAST(NULL AS TIMESTAMP)'} AS completion_timestamp,
       '準備中' AS order_status, {'false' if pre else 'true'} AS is_paid, note,
       CAST(len(lines) AS INTEGER) AS line_count
FROM ok
"""


RECORD_ORDERS_SQL = _record_orders_sql("new_order")
RECORD_PREORDERS_SQL = _record_orders_sql("new_preorder")

_PURCHASES_OK = f"""pd AS (SELECT * FROM c WHERE kind = 'new_purchase'),
pl AS (SELECT change_id, unnest(lines) AS l FROM pd),
pbad AS (SELECT change_id FROM pd
         WHERE {_DAY.format('purchase_date')} IS NULL OR vendor_name IS NULL OR vendor_name = ''
            OR lines IS NULL OR len(lines) = 0
            OR (SELECT count(*) FROM purveyors v WHERE v.vendor_name = pd.vendor_name) > 1
         UNION SELECT change_id FROM pl
         WHERE l.item_name IS NULL OR l.item_name = '' OR l.quantity IS NULL OR l.quantity <= 0
            OR l.amount IS NULL OR l.amount < 0
         UNION SELECT change_id FROM pl WHERE l.item_name IS NOT NULL GROUP BY change_id, l.item_name
         HAVING count(*) > 1),
pok AS (SELECT * FROM pd WHERE change_id NOT IN (SELECT change_id FROM pbad))"""

_PRODUCTS_OK = """nd AS (SELECT * FROM c WHERE kind = 'new_product'),
nl AS (SELECT change_id, unnest(lines) AS l FROM nd),
nbad AS (SELECT change_id FROM nd
         WHERE product_name IS NULL OR product_name = '' OR product_name IN (SELECT product_name FROM products)
            OR (SELECT count(*) FROM nd y WHERE y.product_name = nd.product_name) > 1
            OR price IS NULL OR price < 0 OR lines IS NULL OR len(lines) = 0
         UNION SELECT change_id FROM nl
         WHERE l.item_name IS NULL OR l.item_name = '' OR l.quantity IS NULL OR l.quantity <= 0
         UNION SELECT change_id FROM nl WHERE l.item_name IS NOT NULL GROUP BY change_id, l.item_name
         HAVING count(*) > 1),
nok AS (SELECT * FROM nd WHERE change_id NOT IN (SELECT change_id FROM nbad))"""

_NEW_NAMES = f"""{_PURCHASES_OK},
{_PRODUCTS_OK},
cand AS (SELECT 'vendor' AS kind, vendor_name AS name FROM pok
         UNION SELECT 'uom', COALESCE(uom_name, '個') FROM nok
         UNION SELECT 'material', l.item_name FROM (SELECT unnest(lines) AS l FROM pok)
         UNION SELECT 'material', l.item_name FROM (SELECT unnest(lines) AS l FROM nok)),
fresh AS (SELECT DISTINCT kind, name FROM cand
          WHERE name IS NOT NULL AND name <> ''
            AND NOT (kind = 'vendor' AND name IN (SELECT vendor_name FROM purveyors))
            AND NOT (kind = 'uom' AND name IN (SELECT uom_name FROM uom))
            AND NOT (kind = 'material' AND name IN (SELECT material_name FROM materials))),
names AS (SELECT kind, name,
                 CASE kind WHEN 'vendor' THEN (SELECT max(vendor_id) FROM purveyors)
                           WHEN 'uom' THEN (SELECT max(uom_id) FROM uom)
                           ELSE (SELECT max(material_id) FROM materials) END
                 + row_number() OVER (PARTITION BY kind ORDER BY name) AS id
          FROM fresh)"""

REGISTER_NAMES_SQL = f"""
WITH {_C}, {_NEW_NAMES}
SELECT kind, name, id FROM names
"""

RECORD_PURCHASES_SQL = f"""
WITH {_C}, {_PURCHASES_OK}
SELECT change_id, (SELECT max(purchase_id) FROM purchases) + {_NEW_RANK} AS purchase_id, vendor_name,
       {_DAY.format('purchase_date')} AS purchase_date, date_trunc('second', made_at) AS record_timestamp,
       CAST(len(lines) AS INTEGER) AS line_count,
       CAST(list_sum(list_transform(lines, lambda x: x.amount)) AS BIGINT) AS total
FROM pok
"""

REGISTER_PRODUCTS_SQL = f"""
WITH {_C}, {_PRODUCTS_OK}
SELECT change_id, (SELECT max(product_id) FROM products) + {_NEW_RANK} AS product_id, product_name,
       COALESCE(uom_name, '個') AS uom_name, price, date_trunc('second', made_at) AS effective_from,
       CAST(len(lines) AS INTEGER) AS recipe_rows
FROM nok
"""

_VENDOR_FIELDS_SQL = ", ".join(f"vendor.{f} AS {f}" for f in VENDOR_FIELDS)

UPSERT_VENDORS_SQL = f"""
WITH {_C}, v AS (SELECT * FROM c WHERE kind = 'vendor_upsert'),
ins AS (SELECT * FROM v WHERE vendor_id IS NULL AND vendor_name IS NOT NULL AND vendor_name <> ''),
upd AS (SELECT * FROM v WHERE vendor_id IN (SELECT vendor_id FROM purveyors) QUALIFY {_LATEST.format('vendor_id')})
SELECT change_id, (SELECT max(vendor_id) FROM purveyors) + {_NEW_RANK} AS vendor_id, vendor_name,
       {_VENDOR_FIELDS_SQL}
FROM ins
UNION ALL
SELECT u.change_id, u.vendor_id, p.vendor_name, {', '.join(f'u.vendor.{f} AS {f}' for f in VENDOR_FIELDS)}
FROM upd u JOIN purveyors p USING (vendor_id)
"""

EDIT_ORDERS_SQL = f"""
WITH {_C}, w AS (SELECT * FROM c WHERE kind = 'order_edit'),
l AS (SELECT change_id, order_id, unnest(lines) AS l FROM w),
r AS (SELECT l.*, (SELECT max(product_id) FROM products p WHERE p.product_name = l.l.item_name) AS pid FROM l),
bad AS (SELECT change_id FROM w WHERE lines IS NULL OR len(lines) = 0 OR order_id IS NULL OR order_total IS NULL
          OR order_id NOT IN (SELECT order_id FROM shop_orders)
        UNION SELECT change_id FROM r WHERE pid IS NULL OR l.quantity IS NULL OR l.quantity <= 0 OR l.amount < 0
        UNION SELECT change_id FROM r WHERE pid IS NOT NULL GROUP BY change_id, pid HAVING count(*) > 1),
won AS (SELECT change_id FROM w WHERE change_id NOT IN (SELECT change_id FROM bad) QUALIFY {_LATEST.format('order_id')})
SELECT order_id, pid AS product_id, l.quantity AS quantity FROM r WHERE change_id IN (SELECT change_id FROM won)
"""

EDIT_PURCHASES_SQL = f"""
WITH {_C}, w AS (SELECT * FROM c WHERE kind = 'purchase_edit' QUALIFY {_LATEST.format('purchase_id')}),
l AS (SELECT change_id, purchase_id, unnest(lines) AS l FROM w),
r AS (SELECT l.*, (SELECT max(material_id) FROM materials m WHERE m.material_name = l.l.item_name) AS mid FROM l),
bad AS (SELECT change_id FROM w WHERE lines IS NULL OR len(lines) = 0 OR purchase_id IS NULL
          OR purchase_id NOT IN (SELECT purchase_id FROM purchases)
        UNION SELECT change_id FROM r
        WHERE mid IS NULL OR l.quantity IS NULL OR l.quantity <= 0 OR l.amount IS NULL OR l.amount < 0
        UNION SELECT change_id FROM r WHERE mid IS NOT NULL GROUP BY change_id, mid HAVING count(*) > 1)
SELECT purchase_id, mid AS material_id, l.quantity AS quantity, l.amount AS price_total FROM r
WHERE change_id NOT IN (SELECT change_id FROM bad)
"""

REPRICE_PRODUCTS_SQL = f"""
WITH RECURSIVE {_C},
v AS (SELECT *, date_trunc('second', made_at) AS t FROM c
      WHERE kind = 'reprice' AND product_id IN (SELECT product_id FROM products) AND price IS NOT NULL AND price >= 0
        AND (uom_name IS NULL OR uom_name IN (SELECT uom_name FROM uom))),
steps AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY t, made_at NULLS FIRST, change_seq, change_id) AS n
          FROM (SELECT product_id, price, effective_timestamp AS t, NULL AS made_at, NULL AS change_seq, NULL AS change_id
                FROM product_prices WHERE product_id IN (SELECT product_id FROM v)
                UNION ALL SELECT product_id, price, t, made_at, change_seq, change_id FROM v)),
walk AS (
  SELECT product_id, n, price AS in_force, t AS since, change_id IS NOT NULL AS appended FROM steps WHERE n = 1
  UNION ALL
  SELECT s.product_id, s.n,
         CASE WHEN s.change_id IS NULL OR s.t > w.since THEN s.price ELSE w.in_force END,
         CASE WHEN s.change_id IS NULL OR (s.price <> w.in_force AND s.t > w.since) THEN s.t ELSE w.since END,
         s.change_id IS NOT NULL AND s.price <> w.in_force AND s.t > w.since
  FROM walk w JOIN steps s ON s.product_id = w.product_id AND s.n = w.n + 1)
SELECT product_id, in_force AS price, since AS effective_timestamp FROM walk WHERE appended
"""

_VALID_STATUS = f"""w AS (SELECT * FROM c WHERE kind = 'order_status'
      AND order_id IN (SELECT order_id FROM shop_orders) AND order_status IN ('準備中', '已完成', '已取消')
      QUALIFY {_LATEST.format('order_id')})"""

SET_ORDER_STATUS_SQL = f"""
WITH {_C}, {_VALID_STATUS}
SELECT order_id, order_status FROM w
"""

SET_ORDER_PAID_SQL = f"""
WITH {_C}, w AS (SELECT * FROM c WHERE kind = 'order_paid' AND order_id IN (SELECT order_id FROM shop_orders)
                 AND is_paid IS NOT NULL QUALIFY {_LATEST.format('order_id')})
SELECT order_id, is_paid FROM w
"""

REBASE_PREORDERS_SQL = f"""
WITH {_C}, {_VALID_STATUS}
SELECT w.order_id, w.order_status,
       CASE WHEN w.order_status = '已完成' THEN o.completion_timestamp ELSE date_trunc('second', w.made_at) END
         AS order_timestamp,
       o.completion_timestamp
FROM w JOIN shop_orders o USING (order_id) WHERE o.completion_timestamp IS NOT NULL
"""

DELETE_ORDERS_SQL = f"""
WITH {_C}, n AS (SELECT DISTINCT order_id FROM c WHERE kind = 'order_delete')
SELECT o.order_id, CAST(o.order_timestamp AS DATE) AS order_date,
       (SELECT count(*) FROM order_details d WHERE d.order_id = o.order_id) AS deleted_lines
FROM shop_orders o WHERE o.order_id IN (SELECT order_id FROM n)
"""

DELETE_VENDORS_SQL = f"""
WITH {_C}, n AS (SELECT DISTINCT vendor_id FROM c WHERE kind = 'vendor_delete' AND vendor_id IS NOT NULL)
SELECT vendor_id, CASE WHEN vendor_id NOT IN (SELECT vendor_id FROM purveyors) THEN 'unknown'
                       WHEN vendor_id IN (SELECT vendor_id FROM purchases) THEN 'refused'
                       ELSE 'deleted' END AS outcome
FROM n
"""

DELETE_PRODUCTS_SQL = f"""
WITH {_C}, n AS (SELECT DISTINCT product_id FROM c WHERE kind = 'product_delete' AND product_id IS NOT NULL)
SELECT product_id, CASE WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown'
                        WHEN product_id IN (SELECT product_id FROM order_details) THEN 'refused'
                        ELSE 'deleted' END AS outcome
FROM n
"""

DELETE_PURCHASES_SQL = f"""
WITH {_C}, n AS (SELECT DISTINCT purchase_id FROM c WHERE kind = 'purchase_delete'),
g AS (SELECT * FROM purchases WHERE purchase_id IN (SELECT purchase_id FROM n)),
removed AS (SELECT * FROM purchase_details WHERE purchase_id IN (SELECT purchase_id FROM g)),
pruned AS (SELECT DISTINCT material_id FROM removed
           WHERE material_id IN (SELECT material_id FROM materials)
             AND material_id NOT IN (SELECT material_id FROM purchase_details
                                     WHERE purchase_id NOT IN (SELECT purchase_id FROM g))
             AND material_id NOT IN (SELECT material_id FROM recipes)
             AND material_id NOT IN (SELECT material_id FROM material_costs))
SELECT g.purchase_id, g.purchase_date,
       (SELECT count(*) FROM removed r WHERE r.purchase_id = g.purchase_id) AS deleted_lines,
       COALESCE((SELECT list_sort(list(DISTINCT r.material_id)) FROM removed r
                 WHERE r.purchase_id = g.purchase_id AND r.material_id IN (SELECT material_id FROM pruned)),
                []::BIGINT[]) AS pruned_materials
FROM g
"""
