"""Documents stored by month: a batch writes only the months it touches, and its restatements equal a full recount."""

from __future__ import annotations

import tempfile
from datetime import date, datetime
from decimal import Decimal as D
from pathlib import Path

from pyspark.sql import functions as F

from sourdough.plans import nightly, order_store
from sourdough.sources.monthly import NO_MONTH, ORDERS, Edits, MonthlyStore
from sourdough.sources.tables import frame

from .golden import AS_OF, DONE, TODAY, golden_tables
from .test_maintenance import changes, line


def files(store: MonthlyStore) -> dict[str, float]:
    return {str(p): p.stat().st_mtime_ns for p in Path(store.folder).rglob("part-*")}


def orders(spark, *rows):
    return frame(spark, [(i, 1, 10, datetime(2024, month, 5), None, DONE, True, None) for i, month in rows], "shop_orders")


def lines(spark, *rows):
    return frame(spark, [(i, product, D(1)) for i, product in rows], "order_details")


def content(store: MonthlyStore) -> tuple[list, list]:
    stored = store.read("shop_orders").collect(), store.read("order_details").collect()
    return sorted((r.order_id, r.order_timestamp.month) for r in stored[0]), sorted((r.order_id, r.product_id) for r in stored[1])


def test_a_batch_leaves_other_months_alone(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    tables = {"shop_orders": orders(spark, (1, 1), (2, 2), (3, 2), (4, 3)), "order_details": lines(spark, (1, 1), (2, 1), (3, 1), (3, 2), (9, 1))}
    first = MonthlyStore.create(spark, f"{folder}/store", tables, (ORDERS,))
    assert first.months("order_details") == ["2024-01", "2024-02", NO_MONTH]  # line 9 has no order, order 4 no lines
    before = files(first)

    added = first.updated(Edits(ORDERS, orders(spark, (5, 1)), lines(spark, (5, 2))))
    after = files(added)
    assert before.items() <= after.items()
    assert {p.split("month=")[1][:7] for p in after.keys() - before.keys()} == {"2024-01"}
    assert added.read("shop_orders", ["2024-02", "2024-03"]).count() == 3

    # Order 3 moves to March, order 2 is deleted: February is written anew, March only gets a file.
    ids = spark.createDataFrame([(2,), (3,)], "order_id long")
    edited = added.updated(Edits(ORDERS, orders(spark, (3, 3)), lines(spark, (3, 7)), ids))
    assert files(added).items() <= files(edited).items()
    assert edited.pieces["shop_orders", "2024-01"] == added.pieces["shop_orders", "2024-01"]
    assert edited.months("shop_orders") == ["2024-01", "2024-03"]
    edited.save(f"{folder}/version")
    again = MonthlyStore.open(spark, edited.folder, f"{folder}/version")
    assert content(again) == ([(1, 1), (3, 3), (4, 3), (5, 1)], [(1, 1), (3, 7), (5, 2), (9, 1)])
    assert content(first) == ([(1, 1), (2, 2), (3, 2), (4, 3)], [(1, 1), (2, 1), (3, 1), (3, 2), (9, 1)])


def test_new_orders_are_recorded_in_monthly_batches(spark):
    # Made-up orders received in two months, one of them late, and one that is refused.
    feed = changes(
        spark,
        {"kind": "new_order", "made_at": datetime(2024, 1, 6, 9), "received_at": datetime(2024, 1, 6, 9), "lines": [line("bun", "2")]},
        {"kind": "new_order", "made_at": datetime(2024, 1, 6, 10), "received_at": datetime(2024, 2, 1), "lines": [line("bun", "2"), line("cake", "1")]},
        {"kind": "new_preorder", "made_at": datetime(2024, 2, 6, 10), "received_at": datetime(2024, 2, 7), "due_date": "2024-02-09", "lines": [line("cake", "1")]},
        {"kind": "new_order", "made_at": datetime(2024, 3, 6, 10), "received_at": datetime(2024, 3, 6), "lines": [line("bread", "1")]},
    )
    tables = golden_tables(spark).with_tables(change_feed=feed.unionByName(feed.limit(1)))
    found = sorted(map(tuple, order_store.store_orders_by_month(spark, tables).select("month", "orders", "lines", "added", "batches").collect()))
    assert found == [(date(2024, 1, 1), 9, 10, 2, 2), (date(2024, 2, 1), 1, 1, 1, 1)]


def test_ids_of_deleted_orders_are_not_given_out_again(spark):
    tables = golden_tables(spark)
    gone = changes(spark, {"kind": "order_delete", "made_at": datetime(2024, 1, 6, 9), "order_id": 7})
    done = nightly.apply_changes(tables, gone)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    version = nightly.open_version(spark, nightly.write_version(nightly.Version(tables), done.tables, done.edits, folder))
    before = files(version.store)
    new = changes(spark, {"kind": "new_order", "made_at": datetime(2024, 2, 6, 9), "lines": [line("bun", "2")]})
    done = nightly.apply_changes(version.tables, new)
    later = nightly.open_version(spark, nightly.write_version(version, done.tables, done.edits, folder))
    assert sorted(r.order_id for r in later.tables["shop_orders"].collect()) == [1, 2, 3, 4, 5, 6, 8]
    written = files(later.store).keys() - before.keys()
    assert {p.split("month=")[1][:7] for p in written} == {"2024-02"}
    assert later.tables["order_details"].filter(F.col("order_id") == 8).count() == 1
