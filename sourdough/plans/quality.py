"""Validation of submitted changes and of the stored tables.

Submitted documents are accepted or rejected whole: every failing rule of a
change is reported as a (change_id, rule) row, and a change is accepted when
it has none.  ``audit_constraints`` checks the stored tables against the
shop's schema rules.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import STORED_STATUSES, WEEKDAYS
from ..functions.text import blank, parse_clock, parse_day, strip_space
from ..operators.changes import (
    ORDER_KINDS,
    change_lines,
    distinct_changes,
    made_second,
    no_lines,
    resolve,
)
from ..operators.lines import lines_among
from ..operators.ordering import global_position
from ..operators.prices import TIME_TAKEN, price_outcomes
from ..operators.recipes import NOT_AFTER_OPEN_ROWS, run_revisions
from ..operators.temporal import asof_join
from ..session import fresh_folder
from ..sources.schema import FOREIGN_KEYS, PRIMARY_KEYS, REQUIRED, TEXT_LIMITS
from ..sources.tables import tables_from
from . import params


def _flags(changes: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """(change_id, rule) for each header rule that a change fails."""
    out = None
    for rule, failed in rules.items():
        part = changes.filter(failed).select("change_id", F.lit(rule).alias("rule"))
        out = part if out is None else out.unionByName(part)
    return out


def _line_flags(lines: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """(change_id, rule) for each line rule failed by at least one line of a change."""
    names = {rule: f"_rule{i}" for i, rule in enumerate(rules)}
    agg = lines.groupBy("change_id").agg(*[F.max(c.cast("int")).alias(names[r]) for r, c in rules.items()])
    return _flags(agg, {r: F.col(names[r]) == 1 for r in rules})


def _repeated(lines: DataFrame, item: str, rule: str = "repeated_item") -> DataFrame:
    return (
        lines.filter(F.col(item).isNotNull())
        .groupBy("change_id", item)
        .count()
        .filter(F.col("count") > 1)
        .select("change_id", F.lit(rule).alias("rule"))
        .distinct()
    )


def _union(*frames: DataFrame) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def order_line_failures(changes: DataFrame, products: DataFrame) -> DataFrame:
    """Line rules of order documents: lines present, known products once each, positive
    quantities, no negative override amounts."""
    lines = resolve(change_lines(changes), products, "product_name", "product_id")
    return _union(
        _flags(changes, {"no_lines": no_lines()}),
        _line_flags(
            lines,
            {
                "quantity_not_positive": F.col("quantity").isNull() | (F.col("quantity") <= 0),
                "unknown_item": F.col("resolved_id").isNull(),
                "amount_negative": F.coalesce(F.col("amount") < 0, F.lit(False)),
            },
        ),
        _repeated(lines, "resolved_id"),
    )


def preorder_failures(changes: DataFrame) -> DataFrame:
    due = parse_day(F.col("due_date"))
    return _flags(
        changes,
        {
            "bad_due_date": due.isNull(),
            "bad_due_time": parse_clock(F.col("due_time")).isNull(),
            "due_in_past": F.coalesce(due < F.to_date("made_at"), F.lit(False)),
        },
    )


def purchase_failures(changes: DataFrame, vendors: DataFrame) -> DataFrame:
    lines = change_lines(changes)
    name_count = vendors.groupBy(F.col("vendor_name").alias("_vn")).count()
    ambiguous = changes.join(name_count, changes["vendor_name"] == name_count["_vn"], "inner").filter(
        F.col("count") > 1
    )
    return _union(
        _flags(
            changes,
            {
                "bad_purchase_date": parse_day(F.col("purchase_date")).isNull(),
                "missing_vendor": blank(F.col("vendor_name")),
                "no_lines": no_lines(),
            },
        ),
        _line_flags(
            lines,
            {
                "missing_item": blank(F.col("item_name")),
                "quantity_not_positive": F.col("quantity").isNull() | (F.col("quantity") <= 0),
                "amount_invalid": F.col("amount").isNull() | (F.col("amount") < 0),
            },
        ),
        _repeated(lines, "item_name"),
        ambiguous.select("change_id", F.lit("ambiguous_vendor").alias("rule")),
    )


def product_failures(changes: DataFrame, products: DataFrame) -> DataFrame:
    lines = change_lines(changes)
    named = changes.filter(~blank(F.col("product_name")))
    exists = named.join(
        products.select(F.col("product_name").alias("_pn")), F.col("product_name") == F.col("_pn"), "left_semi"
    )
    proposed = named.groupBy("product_name").agg(F.count(F.lit(1)).alias("_n"))
    repeated = named.join(proposed.filter(F.col("_n") > 1), "product_name", "left_semi")
    return _union(
        _flags(
            changes,
            {
                "missing_name": blank(F.col("product_name")),
                "price_invalid": F.col("price").isNull() | (F.col("price") < 0),
                "no_lines": no_lines(),
            },
        ),
        exists.select("change_id", F.lit("name_exists").alias("rule")),
        repeated.select("change_id", F.lit("name_repeated").alias("rule")),
        _line_flags(
            lines,
            {
                "missing_item": blank(F.col("item_name")),
                "quantity_not_positive": F.col("quantity").isNull() | (F.col("quantity") <= 0),
            },
        ),
        _repeated(lines, "item_name"),
    )


def vendor_failures(changes: DataFrame, vendors: DataFrame) -> DataFrame:
    known = changes.join(vendors.select("vendor_id"), "vendor_id", "left_semi")
    unknown = changes.filter(F.col("vendor_id").isNotNull()).join(known, "change_id", "left_anti")
    return _union(
        _flags(changes, {"missing_name": F.col("vendor_id").isNull() & blank(F.col("vendor_name"))}),
        unknown.select("change_id", F.lit("unknown_vendor").alias("rule")),
    )


def _unknown(changes: DataFrame, table: DataFrame, key: str, rule: str) -> DataFrame:
    return changes.join(table.select(key), key, "left_anti").select("change_id", F.lit(rule).alias("rule"))


def order_edit_failures(changes: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    return _union(
        _unknown(changes, orders, "order_id", "unknown_order"),
        _flags(changes, {"missing_total": F.col("order_total").isNull()}),
        order_line_failures(changes, products),
    )


def material_line_failures(changes: DataFrame, materials: DataFrame, with_amount: bool) -> DataFrame:
    lines = resolve(change_lines(changes), materials, "material_name", "material_id")
    rules = {
        "unknown_item": F.col("resolved_id").isNull(),
        "quantity_not_positive": F.col("quantity").isNull() | (F.col("quantity") <= 0),
    }
    if with_amount:
        rules["amount_invalid"] = F.col("amount").isNull() | (F.col("amount") < 0)
    return _union(_flags(changes, {"no_lines": no_lines()}), _line_flags(lines, rules), _repeated(lines, "resolved_id"))


def reprice_failures(changes: DataFrame, products: DataFrame, units: DataFrame) -> DataFrame:
    unit_known = changes.join(
        units.select(F.col("uom_name").alias("_un")), F.col("uom_name") == F.col("_un"), "left_semi"
    )
    bad_unit = changes.filter(F.col("uom_name").isNotNull()).join(unit_known, "change_id", "left_anti")
    return _union(
        _unknown(changes, products, "product_id", "unknown_product"),
        _flags(changes, {"price_invalid": F.col("price").isNull() | (F.col("price") < 0)}),
        bad_unit.select("change_id", F.lit("unknown_uom").alias("rule")),
    )


def reprice_time_failures(outcomes: DataFrame) -> DataFrame:
    """Price changes that would set a second price for one product and second."""
    return outcomes.filter(F.col("outcome") == TIME_TAKEN).select("change_id", F.col("outcome").alias("rule"))


def all_reprice_failures(tables, changes: DataFrame) -> DataFrame:
    static = reprice_failures(changes, tables["products"], tables["uom"])
    valid = changes.join(static, "change_id", "left_anti")
    return static.unionByName(reprice_time_failures(price_outcomes(tables["product_prices"], valid)))


def revision_lines(changes: DataFrame, materials: DataFrame) -> DataFrame:
    lines = resolve(change_lines(changes, "product_id", "made_at", "change_seq"), materials, "material_name", "material_id")
    return lines.select(
        "product_id",
        "change_id",
        "made_at",
        "change_seq",
        made_second().alias("t"),
        F.col("resolved_id").alias("material_id"),
        "quantity",
    )


def revision_static_failures(tables, changes: DataFrame) -> DataFrame:
    """Rules of recipe revisions that do not depend on earlier revisions."""
    return _union(
        _unknown(changes, tables["products"], "product_id", "unknown_product"),
        material_line_failures(changes, tables["materials"], with_amount=False),
    )


def revision_fold(tables, changes: DataFrame, static: DataFrame) -> DataFrame:
    """Revisions passing the static rules, folded per product in change order."""
    passing = changes.join(static, "change_id", "left_anti")
    return run_revisions(
        tables["recipes"].filter(F.col("end_timestamp").isNull()), revision_lines(passing, tables["materials"])
    )


def revision_order_failures(folded: DataFrame) -> DataFrame:
    return folded.filter(F.col("kind") == "reject").select("change_id", F.lit(NOT_AFTER_OPEN_ROWS).alias("rule"))


def revision_failures(tables, changes: DataFrame) -> DataFrame:
    """Static rules of recipe revisions, then the per-product order rule."""
    static = revision_static_failures(tables, changes)
    return static.unionByName(revision_order_failures(revision_fold(tables, changes, static)))


def status_failures(changes: DataFrame, orders: DataFrame) -> DataFrame:
    return _union(
        _unknown(changes, orders, "order_id", "unknown_order"),
        _flags(changes, {"bad_status": ~F.coalesce(F.col("order_status").isin(list(STORED_STATUSES)), F.lit(False))}),
    )


def paid_failures(changes: DataFrame, orders: DataFrame) -> DataFrame:
    return _union(
        _unknown(changes, orders, "order_id", "unknown_order"),
        _flags(changes, {"missing_paid": F.col("is_paid").isNull()}),
    )


def change_failures(tables) -> DataFrame:
    """(change_id, kind, rule) for every rule failed by a submitted change."""
    feed = distinct_changes(tables["change_feed"])

    def of(*kinds: str) -> DataFrame:
        return feed.filter(F.col("kind").isin(list(kinds)))

    parts = [
        order_line_failures(of("new_order"), tables["products"]),
        order_line_failures(of("new_preorder"), tables["products"]),
        preorder_failures(of("new_preorder")),
        purchase_failures(of("new_purchase"), tables["purveyors"]),
        product_failures(of("new_product"), tables["products"]),
        vendor_failures(of("vendor_upsert"), tables["purveyors"]),
        order_edit_failures(of("order_edit"), tables["shop_orders"], tables["products"]),
        _unknown(of("purchase_edit"), tables["purchases"], "purchase_id", "unknown_purchase"),
        material_line_failures(of("purchase_edit"), tables["materials"], with_amount=True),
        all_reprice_failures(tables, of("reprice")),
        revision_failures(tables, of("recipe_revision")),
        status_failures(of("order_status"), tables["shop_orders"]),
        paid_failures(of("order_paid"), tables["shop_orders"]),
    ]
    rules = _union(*parts).distinct()
    return rules.join(feed.select("change_id", "kind"), "change_id", "inner")


def validate_change_feed(spark: SparkSession, source) -> DataFrame:
    """Every distinct change with whether it passes all rules of its kind.

    The rejected changes are written with their rules to a fresh ``quarantine`` folder.
    """
    t = tables_from(spark, source)
    folder = fresh_folder(spark, "quarantine")
    change_failures(t).write.parquet(folder)
    feed = distinct_changes(t["change_feed"]).select("change_id", "kind")
    failed = spark.read.parquet(folder).select("change_id").distinct().withColumn("_failed", F.lit(True))
    return feed.join(failed, "change_id", "left").select(
        "change_id", "kind", F.col("_failed").isNull().alias("accepted")
    )


def quarantine(spark: SparkSession, source) -> DataFrame:
    """Rejected changes with their rule names."""
    return change_failures(tables_from(spark, source))


def check_required(spark: SparkSession, source) -> DataFrame:
    """Missing required header or line fields of submitted documents."""
    t = tables_from(spark, source)
    feed = distinct_changes(t["change_feed"])
    kind = F.col("kind")
    order_like = kind.isin("new_order", "new_preorder")
    header = _flags(
        feed,
        {
            "lines": kind.isin("new_order", "new_preorder", "new_purchase", "new_product") & no_lines(),
            "due_date": (kind == "new_preorder") & blank(F.col("due_date")),
            "purchase_date": (kind == "new_purchase") & blank(F.col("purchase_date")),
            "vendor_name": kind.isin("new_purchase", "vendor_upsert") & blank(F.col("vendor_name")),
            "product_name": (kind == "new_product") & blank(F.col("product_name")),
            "price": (kind == "new_product") & F.col("price").isNull(),
        },
    ).withColumnRenamed("rule", "field")
    lines = change_lines(feed.filter(order_like | kind.isin("new_purchase", "new_product")))
    per_line = _line_flags(
        lines,
        {
            "lines.item_name": blank(F.col("item_name")),
            "lines.quantity": F.col("quantity").isNull(),
            "lines.amount": (F.col("kind") == "new_purchase") & F.col("amount").isNull(),
        },
    ).withColumnRenamed("rule", "field")
    return header.unionByName(per_line)


def check_ranges(spark: SparkSession, source) -> DataFrame:
    """Non-positive quantities, negative amounts or prices, and past due dates."""
    t = tables_from(spark, source)
    feed = distinct_changes(t["change_feed"])
    header = _flags(
        feed,
        {
            "price_negative": F.coalesce(F.col("price") < 0, F.lit(False)),
            "due_in_past": (F.col("kind") == "new_preorder")
            & F.coalesce(parse_day(F.col("due_date")) < F.to_date("made_at"), F.lit(False)),
        },
    )
    lines = _line_flags(
        change_lines(feed),
        {
            "quantity_not_positive": F.coalesce(F.col("quantity") <= 0, F.lit(False)),
            "amount_negative": F.coalesce(F.col("amount") < 0, F.lit(False)),
        },
    )
    return header.unionByName(lines)


def check_duplicate_lines(spark: SparkSession, source) -> DataFrame:
    """Items appearing more than once within one submitted document."""
    t = tables_from(spark, source)
    lines = change_lines(distinct_changes(t["change_feed"])).filter(F.col("item_name").isNotNull())
    return (
        lines.groupBy("change_id", "item_name")
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_new_names(spark: SparkSession, source) -> DataFrame:
    """New product or vendor names that already exist or repeat within the batch."""
    t = tables_from(spark, source)
    feed = distinct_changes(t["change_feed"])
    proposals = feed.filter(F.col("kind") == "new_product").select(
        "change_id", "kind", F.col("product_name").alias("name")
    ).unionByName(
        feed.filter((F.col("kind") == "vendor_upsert") & F.col("vendor_id").isNull()).select(
            "change_id", "kind", F.col("vendor_name").alias("name")
        )
    ).filter(~blank(F.col("name")))
    stored = t["products"].select(F.lit("new_product").alias("kind"), F.col("product_name").alias("name")).unionByName(
        t["purveyors"].select(F.lit("vendor_upsert").alias("kind"), F.col("vendor_name").alias("name"))
    )
    exists = proposals.join(stored, ["kind", "name"], "left_semi").select(
        "change_id", "name", F.lit("exists").alias("rule")
    )
    counts = proposals.groupBy("kind", "name").agg(F.count(F.lit(1)).alias("_n"))
    repeated = proposals.join(counts.filter(F.col("_n") > 1), ["kind", "name"], "left_semi").select(
        "change_id", "name", F.lit("repeated_in_batch").alias("rule")
    )
    return exists.unionByName(repeated)


def dedupe_changes(spark: SparkSession, source) -> DataFrame:
    """The feed without redeliveries, numbered in effective order, late arrivals flagged."""
    t = tables_from(spark, source)
    feed = distinct_changes(t["change_feed"]).select(
        "change_id", "doc_id", "kind", "made_at", "received_at", "change_seq"
    )
    numbered = global_position(feed, [F.col("made_at"), F.col("change_seq"), F.col("change_id")])
    late = F.col("received_at") > F.timestamp_add("HOUR", F.lit(24), F.col("made_at"))
    return numbered.select("change_id", "doc_id", "kind", "made_at", "received_at", "position", late.alias("late"))


def resolve_names(spark: SparkSession, source) -> DataFrame:
    """Item names of submitted lines resolved to product or material ids."""
    t = tables_from(spark, source)
    lines = change_lines(distinct_changes(t["change_feed"]))
    products = resolve(lines.filter(F.col("kind").isin(list(ORDER_KINDS))), t["products"], "product_name", "product_id")
    materials = resolve(
        lines.filter(F.col("kind").isin("new_purchase", "purchase_edit", "new_product", "recipe_revision")),
        t["materials"],
        "material_name",
        "material_id",
    )
    return products.unionByName(materials).select("change_id", "line_no", "item_name", "resolved_id")


def quoted_lines(tables, changes: DataFrame) -> DataFrame:
    """Order draft lines with their quoted amount and the document total."""
    lines = resolve(change_lines(changes, "made_at"), tables["products"], "product_name", "product_id")
    priced = asof_join(
        lines.withColumnRenamed("resolved_id", "product_id"),
        tables["product_prices"],
        "product_id",
        "made_at",
        "effective_timestamp",
        ["price"],
        fallback_earliest=False,
    )
    computed = F.when(
        F.col("price").isNotNull() & (F.col("price") != 0) & F.col("quantity").isNotNull(),
        F.col("price") * F.floor(F.col("quantity")),
    )
    amounts = priced.withColumn("amount", F.coalesce(F.col("amount"), computed).cast("bigint"))
    totals = amounts.groupBy("change_id").agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("bigint").alias("quote_total"))
    return amounts.join(totals, "change_id", "inner")


def quote_orders(spark: SparkSession, source) -> DataFrame:
    """Quoted line amounts and document totals of order and pre-order drafts."""
    t = tables_from(spark, source)
    drafts = distinct_changes(t["change_feed"], ["new_order", "new_preorder"])
    return quoted_lines(t, drafts).select("change_id", "line_no", "item_name", "amount", "quote_total")


def stale_dates(tables, as_of: datetime) -> DataFrame:
    """(change_id, date) for cost-relevant changes made up to ``as_of``."""
    feed = distinct_changes(tables["change_feed"]).filter(F.col("made_at") <= F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz"))
    new_purchases = feed.filter(F.col("kind") == "new_purchase").select(
        "change_id", parse_day(F.col("purchase_date")).alias("day")
    )
    purchase_changes = (
        feed.filter(F.col("kind").isin("purchase_edit", "purchase_delete"))
        .join(tables["purchases"].select("purchase_id", F.col("purchase_date").alias("day")), "purchase_id", "inner")
        .select("change_id", "day")
    )
    order_changes = (
        feed.filter(F.col("kind").isin("order_delete", "order_status", "order_edit"))
        .join(tables["shop_orders"].select("order_id", F.to_date("order_timestamp").alias("day")), "order_id", "inner")
        .select("change_id", "day")
    )
    return _union(new_purchases, purchase_changes, order_changes).filter(F.col("day").isNotNull())


def recompute_start(spark: SparkSession, source, as_of: datetime = params.AS_OF) -> DataFrame:
    """The earliest past business date made stale by the changes, else today."""
    t = tables_from(spark, source)
    today = as_of.date()
    past = stale_dates(t, as_of).filter(F.col("day") < F.lit(today))
    return past.agg(F.coalesce(F.min("day"), F.lit(today)).alias("stale_from"))


def _key_text(cols) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def audit_constraints(spark: SparkSession, source) -> DataFrame:
    """Every stored row breaking a key, unique, reference, not-null, label or length rule."""
    t = tables_from(spark, source)
    parts = []

    def add(df: DataFrame, table: str, key: Column, rule: str) -> None:
        parts.append(df.select(F.lit(table).alias("table_name"), key.alias("key"), F.lit(rule).alias("rule")))

    for table, keys in PRIMARY_KEYS.items():
        dupes = t[table].groupBy(*keys).count().filter(F.col("count") > 1)
        add(dupes, table, _key_text(keys), "primary_key")
    for table, col in (("products", "product_name"), ("materials", "material_name"), ("uom", "uom_name")):
        dupes = t[table].filter(F.col(col).isNotNull()).groupBy(col).count().filter(F.col("count") > 1)
        add(dupes, table, F.col(col), "unique")
    for (table, col), (ref, ref_col) in FOREIGN_KEYS.items():
        missing = t[table].filter(F.col(col).isNotNull()).join(
            t[ref].select(F.col(ref_col).alias(col)), col, "left_anti"
        )
        add(missing, table, _key_text(PRIMARY_KEYS[table]), "foreign_key")
    for table, cols in REQUIRED.items():
        nulls = t[table].filter(F.greatest(*[F.col(c).isNull() for c in cols]) if len(cols) > 1 else F.col(cols[0]).isNull())
        add(nulls, table, _key_text(PRIMARY_KEYS[table]), "not_null")
    bad_status = t["shop_orders"].filter(
        F.col("order_status").isNotNull() & ~F.col("order_status").isin(list(STORED_STATUSES))
    )
    add(bad_status, "shop_orders", _key_text(["order_id"]), "enum")
    labels = F.filter(F.split(F.col("open_days"), ","), lambda x: strip_space(x) != F.lit(""))
    bad_day = F.exists(labels, lambda x: ~strip_space(x).isin(list(WEEKDAYS)))
    add(t["purveyors"].filter(F.col("open_days").isNotNull() & bad_day), "purveyors", _key_text(["vendor_id"]), "set")
    for table, limits in TEXT_LIMITS.items():
        too_long = F.lit(False)
        for col, limit in limits.items():
            too_long = too_long | F.coalesce(F.char_length(col) > limit, F.lit(False))
        add(t[table].filter(too_long), table, _key_text(PRIMARY_KEYS[table]), "length")
    return _union(*parts).distinct()


def _edit_sides(tables) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Order edits of existing orders, their stored lines and their matched new lines."""
    edits = distinct_changes(tables["change_feed"], ["order_edit"]).join(
        tables["shop_orders"].select("order_id", "price_total"), "order_id", "inner"
    )
    old = edits.select("change_id", "order_id").join(
        lines_among(tables["order_details"], edits).dropDuplicates(["order_id", "product_id"]), "order_id", "inner"
    )
    lines = resolve(change_lines(edits), tables["products"], "product_name", "product_id").filter(
        F.col("resolved_id").isNotNull()
    )
    first = F.min_by(F.col("quantity"), F.col("line_no"))
    new = lines.groupBy("change_id", F.col("resolved_id").alias("product_id")).agg(first.alias("quantity"))
    return edits, old, new


def diff_lines(spark: SparkSession, source) -> DataFrame:
    """An order edit's lines against the stored ones: removed, changed, unchanged or added."""
    edits, old, new = _edit_sides(tables_from(spark, source))
    both = old.select("change_id", "product_id", F.col("quantity").alias("old_quantity"), F.lit(1).alias("_o")).join(
        new.select("change_id", "product_id", F.col("quantity").alias("new_quantity"), F.lit(1).alias("_n")),
        ["change_id", "product_id"],
        "full_outer",
    )
    status = (
        F.when(F.col("_n").isNull(), F.lit("removed"))
        .when(F.col("_o").isNull(), F.lit("added"))
        .when(F.col("old_quantity").eqNullSafe(F.col("new_quantity")), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return both.join(edits.select("change_id", "order_id"), "change_id", "inner").select(
        "change_id", "order_id", "product_id", "old_quantity", "new_quantity", status.alias("status")
    )


def edit_summary(spark: SparkSession, source) -> DataFrame:
    """Old and new line counts and order totals of each order edit."""
    edits, old, new = _edit_sides(tables_from(spark, source))
    old_n = old.groupBy("change_id").agg(F.count(F.lit(1)).alias("old_lines"))
    new_n = new.groupBy("change_id").agg(F.count(F.lit(1)).alias("new_lines"))
    return (
        edits.join(old_n, "change_id", "left")
        .join(new_n, "change_id", "left")
        .select(
            "change_id",
            "order_id",
            F.coalesce(F.col("old_lines"), F.lit(0)).alias("old_lines"),
            F.coalesce(F.col("new_lines"), F.lit(0)).alias("new_lines"),
            F.col("price_total").alias("old_total"),
            F.col("order_total").alias("new_total"),
        )
    )


# Reference SQL (DuckDB).

_C = "c AS (SELECT DISTINCT ON (change_id) * FROM change_feed)"
_TRIMMED = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"
_DAY = (
    "CASE WHEN regexp_full_match(" + _TRIMMED + ", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    "THEN CAST(try_strptime(" + _TRIMMED + ", '%Y-%m-%d') AS DATE) END"
)

CHECK_DUPLICATE_LINES_SQL = f"""
WITH {_C}, l AS (SELECT change_id, unnest(lines) AS l FROM c)
SELECT change_id, l.item_name AS item_name, count(*) AS occurrences
FROM l WHERE l.item_name IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
"""

CHECK_NEW_NAMES_SQL = f"""
WITH {_C},
p AS (SELECT change_id, kind, product_name AS name FROM c
      WHERE kind = 'new_product' AND product_name IS NOT NULL AND product_name <> ''
      UNION ALL
      SELECT change_id, kind, vendor_name FROM c
      WHERE kind = 'vendor_upsert' AND vendor_id IS NULL AND vendor_name IS NOT NULL AND vendor_name <> '')
SELECT change_id, name, 'exists' AS rule FROM p
WHERE (kind = 'new_product' AND name IN (SELECT product_name FROM products))
   OR (kind = 'vendor_upsert' AND name IN (SELECT vendor_name FROM purveyors))
UNION ALL
SELECT change_id, name, 'repeated_in_batch' FROM p x
WHERE (SELECT count(*) FROM p y WHERE y.kind = x.kind AND y.name = x.name) > 1
"""

CHECK_RANGES_SQL = f"""
WITH {_C}, l AS (SELECT change_id, unnest(lines) AS l FROM c)
SELECT DISTINCT change_id, 'quantity_not_positive' AS rule FROM l WHERE l.quantity <= 0
UNION ALL SELECT DISTINCT change_id, 'amount_negative' FROM l WHERE l.amount < 0
UNION ALL SELECT change_id, 'price_negative' FROM c WHERE price < 0
UNION ALL SELECT change_id, 'due_in_past' FROM c
  WHERE kind = 'new_preorder' AND {_DAY.format('due_date')} < CAST(made_at AS DATE)
"""

CHECK_REQUIRED_SQL = f"""
WITH {_C},
l AS (SELECT change_id, kind, unnest(lines) AS l FROM c
      WHERE kind IN ('new_order', 'new_preorder', 'new_purchase', 'new_product'))
SELECT change_id, 'lines' AS field FROM c
  WHERE kind IN ('new_order', 'new_preorder', 'new_purchase', 'new_product') AND (lines IS NULL OR len(lines) = 0)
UNION ALL SELECT change_id, 'due_date' FROM c WHERE kind = 'new_preorder' AND (due_date IS NULL OR due_date = '')
UNION ALL SELECT change_id, 'purchase_date' FROM c
  WHERE kind = 'new_purchase' AND (purchase_date IS NULL OR purchase_date = '')
UNION ALL SELECT change_id, 'vendor_name' FROM c
  WHERE kind IN ('new_purchase', 'vendor_upsert') AND (vendor_name IS NULL OR vendor_name = '')
UNION ALL SELECT change_id, 'product_name' FROM c
  WHERE kind = 'new_product' AND (product_name IS NULL OR product_name = '')
UNION ALL SELECT change_id, 'price' FROM c WHERE kind = 'new_product' AND price IS NULL
UNION ALL SELECT DISTINCT change_id, 'lines.item_name' FROM l WHERE l.item_name IS NULL OR l.item_name = ''
UNION ALL SELECT DISTINCT change_id, 'lines.quantity' FROM l WHERE l.quantity IS NULL
UNION ALL SELECT DISTINCT change_id, 'lines.amount' FROM l WHERE kind = 'new_purchase' AND l.amount IS NULL
"""

DEDUPE_CHANGES_SQL = f"""
WITH {_C}
SELECT change_id, doc_id, kind, made_at, received_at,
       row_number() OVER (ORDER BY made_at, change_seq, change_id) AS position,
       received_at > made_at + INTERVAL 24 HOUR AS late
FROM c
"""

RESOLVE_NAMES_SQL = f"""
WITH {_C},
l AS (SELECT change_id, kind, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS l FROM c)
SELECT change_id, CAST(line_no AS INTEGER) AS line_no, l.item_name AS item_name,
       CASE WHEN kind IN ('new_order', 'new_preorder', 'order_edit')
            THEN (SELECT max(product_id) FROM products p WHERE p.product_name = l.item_name)
            ELSE (SELECT max(material_id) FROM materials m WHERE m.material_name = l.item_name) END AS resolved_id
FROM l
WHERE kind IN ('new_order', 'new_preorder', 'order_edit', 'new_purchase', 'purchase_edit', 'new_product',
               'recipe_revision')
"""

QUOTE_ORDERS_SQL = f"""
WITH {_C},
l AS (SELECT change_id, made_at, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS l FROM c
      WHERE kind IN ('new_order', 'new_preorder')),
r AS (SELECT l.*, (SELECT max(product_id) FROM products p WHERE p.product_name = l.l.item_name) AS product_id FROM l),
pr AS (SELECT r.*, (SELECT pp.price FROM product_prices pp WHERE pp.product_id = r.product_id
                      AND pp.effective_timestamp = (SELECT max(x.effective_timestamp) FROM product_prices x
                                                    WHERE x.product_id = r.product_id
                                                      AND x.effective_timestamp <= r.made_at)) AS price FROM r),
a AS (SELECT change_id, line_no, l.item_name AS item_name,
             CAST(COALESCE(l.amount, CASE WHEN price IS NOT NULL AND price <> 0 AND l.quantity IS NOT NULL
                                          THEN price * floor(l.quantity) END) AS BIGINT) AS amount
      FROM pr)
SELECT change_id, CAST(line_no AS INTEGER) AS line_no, item_name, amount,
       CAST(COALESCE(sum(amount) OVER (PARTITION BY change_id), 0) AS BIGINT) AS quote_total
FROM a
"""

RECOMPUTE_START_SQL = f"""
WITH {_C},
d AS (
  SELECT {_DAY.format('purchase_date')} AS day FROM c
    WHERE kind = 'new_purchase' AND made_at <= TIMESTAMP '2025-12-20 12:00:00'
  UNION ALL SELECT p.purchase_date FROM c JOIN purchases p USING (purchase_id)
    WHERE c.kind IN ('purchase_edit', 'purchase_delete') AND made_at <= TIMESTAMP '2025-12-20 12:00:00'
  UNION ALL SELECT CAST(o.order_timestamp AS DATE) FROM c JOIN shop_orders o USING (order_id)
    WHERE c.kind IN ('order_delete', 'order_status', 'order_edit') AND made_at <= TIMESTAMP '2025-12-20 12:00:00')
SELECT COALESCE(min(day) FILTER (WHERE day < DATE '2025-12-20'), DATE '2025-12-20') AS stale_from FROM d
"""


def _audit_sql() -> str:
    def key(cols) -> str:
        return " || '|' || ".join(f"COALESCE(CAST({c} AS VARCHAR), '')" for c in cols)

    parts = []
    for table, cols in PRIMARY_KEYS.items():
        parts.append(
            f"SELECT '{table}' AS table_name, {key(cols)} AS key, 'primary_key' AS rule FROM {table} "
            f"GROUP BY {', '.join(cols)} HAVING count(*) > 1"
        )
    for table, col in (("products", "product_name"), ("materials", "material_name"), ("uom", "uom_name")):
        parts.append(
            f"SELECT '{table}', {col}, 'unique' FROM {table} WHERE {col} IS NOT NULL GROUP BY {col} HAVING count(*) > 1"
        )
    for (table, col), (ref, ref_col) in FOREIGN_KEYS.items():
        parts.append(
            f"SELECT '{table}', {key(PRIMARY_KEYS[table])}, 'foreign_key' FROM {table} "
            f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {ref_col} FROM {ref} WHERE {ref_col} IS NOT NULL)"
        )
    for table, cols in REQUIRED.items():
        cond = " OR ".join(f"{c} IS NULL" for c in cols)
        parts.append(f"SELECT '{table}', {key(PRIMARY_KEYS[table])}, 'not_null' FROM {table} WHERE {cond}")
    statuses = ", ".join(f"'{s}'" for s in STORED_STATUSES)
    parts.append(
        f"SELECT 'shop_orders', CAST(order_id AS VARCHAR), 'enum' FROM shop_orders "
        f"WHERE order_status IS NOT NULL AND order_status NOT IN ({statuses})"
    )
    days = ", ".join(f"'{d}'" for d in WEEKDAYS)
    parts.append(
        "SELECT 'purveyors', CAST(vendor_id AS VARCHAR), 'set' FROM purveyors WHERE open_days IS NOT NULL AND "
        f"len(list_filter(string_split(open_days, ','), lambda x: {_TRIMMED.format('x')} <> '' AND {_TRIMMED.format('x')} NOT IN ({days}))) > 0"
    )
    for table, limits in TEXT_LIMITS.items():
        cond = " OR ".join(f"length({c}) > {n}" for c, n in limits.items())
        parts.append(f"SELECT '{table}', {key(PRIMARY_KEYS[table])}, 'length' FROM {table} WHERE {cond}")
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


AUDIT_CONSTRAINTS_SQL = _audit_sql()

_EDITS = f"""{_C},
e AS (SELECT c.* FROM c JOIN shop_orders o USING (order_id) WHERE c.kind = 'order_edit'),
old AS (SELECT DISTINCT e.change_id, d.product_id, d.quantity FROM e JOIN order_details d USING (order_id)),
nl AS (SELECT change_id, generate_subscripts(lines, 1) AS i, unnest(lines) AS l FROM e),
nr AS (SELECT nl.*, (SELECT max(product_id) FROM products p WHERE p.product_name = nl.l.item_name) AS pid FROM nl),
new AS (SELECT change_id, pid AS product_id, l.quantity AS quantity FROM nr WHERE pid IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY change_id, pid ORDER BY i) = 1)"""

DIFF_LINES_SQL = f"""
WITH {_EDITS}
SELECT COALESCE(o.change_id, n.change_id) AS change_id,
       (SELECT order_id FROM e WHERE e.change_id = COALESCE(o.change_id, n.change_id)) AS order_id,
       COALESCE(o.product_id, n.product_id) AS product_id, o.quantity AS old_quantity, n.quantity AS new_quantity,
       CASE WHEN n.change_id IS NULL THEN 'removed' WHEN o.change_id IS NULL THEN 'added'
            WHEN o.quantity IS NOT DISTINCT FROM n.quantity THEN 'unchanged' ELSE 'changed' END AS status
FROM old o FULL OUTER JOIN new n ON o.change_id = n.change_id AND o.product_id = n.product_id
"""

EDIT_SUMMARY_SQL = f"""
WITH {_EDITS}
SELECT e.change_id, e.order_id,
       (SELECT count(*) FROM old WHERE old.change_id = e.change_id) AS old_lines,
       (SELECT count(*) FROM new WHERE new.change_id = e.change_id) AS new_lines,
       (SELECT price_total FROM shop_orders o WHERE o.order_id = e.order_id) AS old_total,
       e.order_total AS new_total
FROM e
"""
