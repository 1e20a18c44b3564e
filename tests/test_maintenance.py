"""Applying change batches: recipes, deletes, new documents, validation."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from sourdough.plans import maintenance, quality
from sourdough.sources.schema import SCHEMAS

from .golden import golden_tables

FIELDS = SCHEMAS["change_feed"].fieldNames()


def changes(spark, *rows: dict):
    """Change feed rows made up for the tests; unspecified fields are NULL."""
    out = []
    for i, r in enumerate(rows, start=1):
        base = {f: None for f in FIELDS}
        base.update(change_id=i, doc_id=i, change_seq=i, received_at=r["made_at"])
        base.update(r)
        out.append(tuple(base[f] for f in FIELDS))
    return spark.createDataFrame(out, SCHEMAS["change_feed"])


def line(name, quantity=None, amount=None):
    return (name, None if quantity is None else D(str(quantity)), amount)


def test_revise_recipes_closes_changes_and_opens(spark):
    t = golden_tables(spark)
    at = datetime(2024, 1, 6, 9, 0, 0)
    feed = changes(
        spark,
        {"kind": "recipe_revision", "made_at": at, "product_id": 1,
         "lines": [line("flour", "120.00"), line("sugar", "12.00"), line("vanilla", "1.00")]},
        {"kind": "recipe_revision", "made_at": at.replace(microsecond=5), "product_id": 1, "lines": [line("flour", "1")]},
        {"kind": "recipe_revision", "made_at": at, "product_id": 99, "lines": [line("flour", "1")]},
    )
    applied = maintenance.revise_recipes_batch(t.with_tables(change_feed=feed))
    got = sorted((r.material_id, r.start_timestamp, r.end_timestamp, r.quantity) for r in applied.output.collect())
    assert got == [
        (2, datetime(2024, 1, 1), at, D("10.00")),
        (2, at, None, D("12.00")),
        (3, at, None, D("1.00")),
    ]
    rejected = {(r.change_id, r.rule) for r in applied.rejects.collect()}
    assert rejected == {(2, "not_after_open_rows"), (3, "unknown_product")}
    recipes = applied.tables["recipes"]
    open_rows = sorted((r.material_id, r.quantity) for r in recipes.filter("product_id = 1 AND end_timestamp IS NULL").collect())
    assert open_rows == [(1, D("120.00")), (2, D("12.00")), (3, D("1.00"))]


def test_delete_guards(spark):
    t = golden_tables(spark)
    at = datetime(2024, 1, 6, 9)
    feed = changes(
        spark,
        {"kind": "product_delete", "made_at": at, "product_id": 1},
        {"kind": "vendor_delete", "made_at": at, "vendor_id": 2},
        {"kind": "vendor_delete", "made_at": at, "vendor_id": 3},
        {"kind": "vendor_delete", "made_at": at, "vendor_id": 99},
    )
    t = t.with_tables(change_feed=feed)
    products = maintenance.delete_products_batch(t)
    assert [(r.product_id, r.outcome) for r in products.output.collect()] == [(1, "refused")]
    assert products.tables["recipes"].count() == t["recipes"].count()
    vendors = maintenance.delete_vendors_batch(t)
    assert sorted((r.vendor_id, r.outcome) for r in vendors.output.collect()) == [
        (2, "refused"), (3, "deleted"), (99, "unknown")
    ]
    assert sorted(r.vendor_id for r in vendors.tables["purveyors"].collect()) == [1, 2]


def test_delete_unordered_product_prunes_its_orphans(spark):
    t = golden_tables(spark)
    # Made-up: cake's only order is removed first, so cake may be deleted.
    t = t.with_tables(
        order_details=t["order_details"].filter("product_id <> 2"),
        change_feed=changes(spark, {"kind": "product_delete", "made_at": datetime(2024, 1, 6, 9), "product_id": 2}),
    )
    applied = maintenance.delete_products_batch(t)
    assert [(r.product_id, r.outcome) for r in applied.output.collect()] == [(2, "deleted")]
    assert sorted(r.material_id for r in applied.tables["materials"].collect()) == [1, 2, 4]


def test_record_orders_quotes_and_appends(spark):
    t = golden_tables(spark)
    at = datetime(2024, 1, 6, 9, 30, 15, 123456)
    feed = changes(
        spark,
        {"kind": "new_order", "made_at": at, "note": "made-up note", "lines": [line("bun", "2.5"), line("cake", "1", 150)]},
        {"kind": "new_order", "made_at": at, "lines": [line("bun", "1"), line("bun", "2")]},
        {"kind": "new_order", "made_at": at, "lines": [line("bread", "1")]},
        {"kind": "new_order", "made_at": at, "lines": []},
    )
    applied = maintenance.record_orders_batch(t.with_tables(change_feed=feed))
    out = applied.output.collect()
    assert [(r.change_id, r.order_id, r.price_total, r.order_timestamp, r.line_count) for r in out] == [
        (1, 8, 35 * 2 + 150, at.replace(microsecond=0), 2)
    ]
    rules = {(r.change_id, r.rule) for r in applied.rejects.collect()}
    assert rules == {(2, "repeated_item"), (3, "unknown_item"), (4, "no_lines")}
    assert applied.tables["order_details"].filter("order_id = 8").count() == 2


def test_validation_flags_match_quarantine(spark, sf001):
    accepted = quality.validate_change_feed(spark, sf001)
    rejected = quality.quarantine(spark, sf001).select("change_id").distinct()
    flagged = accepted.filter(~F.col("accepted")).select("change_id")
    assert flagged.exceptAll(rejected).count() == 0 and rejected.exceptAll(flagged).count() == 0


def test_audit_is_clean_on_golden_and_after_changes(spark):
    t = golden_tables(spark)
    assert quality.audit_constraints(spark, t).count() == 0
    feed = changes(
        spark,
        {"kind": "new_purchase", "made_at": datetime(2024, 1, 6, 9), "purchase_date": "2024-01-05",
         "vendor_name": "New Mill", "lines": [line("rye", "10", 30), line("flour", "5", 2)]},
    )
    applied = maintenance.record_purchases_batch(t.with_tables(change_feed=feed))
    assert [(r.purchase_id, r.vendor_name, r.total) for r in applied.output.collect()] == [(3, "New Mill", 32)]
    assert quality.audit_constraints(spark, applied.tables).count() == 0
