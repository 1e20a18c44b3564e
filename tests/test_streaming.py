"""The change stream survives a stop: a restarted run equals an uninterrupted one."""

from __future__ import annotations

import tempfile
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from sourdough.plans.nightly import STORED
from sourdough.sources.schema import SCHEMAS
from sourdough.sources.tables import table_path
from sourdough.streaming.changes import ChangeStream

from .golden import AS_OF, TODAY, golden_tables
from .test_maintenance import changes, line


def first_arrivals(spark):
    # Made-up submissions: an order and a purchase.
    return changes(
        spark,
        {"kind": "new_order", "made_at": datetime(2024, 1, 6, 9), "lines": [line("bun", "2")]},
        {"kind": "new_purchase", "made_at": datetime(2024, 1, 6, 9, 5), "purchase_date": "2024-01-05",
         "vendor_name": "Mill Trading", "lines": [line("flour", "100", 12)]},
    )


def later_arrivals(spark):
    # Made-up follow-ups, including a redelivery of an already applied change.
    rows = changes(
        spark,
        {"kind": "order_status", "made_at": datetime(2024, 1, 6, 10), "order_id": 8, "order_status": "已完成"},
        {"kind": "reprice", "made_at": datetime(2024, 1, 6, 10, 5), "product_id": 2, "price": 210},
    )
    renumbered = rows.withColumn("change_id", rows["change_id"] + 100)
    return renumbered.unionByName(first_arrivals(spark).limit(1))


def make_source(spark, folder: str) -> None:
    tables = golden_tables(spark)
    for name in STORED:
        tables[name].write.parquet(table_path(folder, name))


def snapshot(tables):
    return {name: sorted(map(tuple, tables[name].collect())) for name in ("shop_orders", "order_details", "purchases", "product_prices")}


def test_restart_equals_uninterrupted_run(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = table_path(f"{root}/src", "change_feed")
    make_source(spark, f"{root}/src")

    first_arrivals(spark).write.parquet(feed)
    stopped = ChangeStream(spark, f"{root}/src", f"{root}/stopped")
    stopped.run()
    later_arrivals(spark).write.mode("append").parquet(feed)
    restarted = ChangeStream(spark, f"{root}/src", f"{root}/stopped")
    restarted.run()
    after_restart = snapshot(restarted.latest())
    restarted.run()
    assert snapshot(restarted.latest()) == after_restart

    straight = ChangeStream(spark, f"{root}/src", f"{root}/straight")
    straight.run(max_files_per_trigger=1)
    assert snapshot(straight.latest()) == after_restart

    orders = {r.order_id: r for r in restarted.latest()["shop_orders"].collect()}
    assert orders[8].order_status == "已完成"
    log = restarted.log().collect()
    assert sorted(r.change_id for r in log) == [1, 2, 101, 102]
    assert SCHEMAS["shop_orders"].fieldNames() == restarted.latest()["shop_orders"].columns


class Stopped(Exception):
    pass


class StopsBeforeCommit(ChangeStream):
    """A stream whose process ends after a batch's log and before its commit."""

    def write_log(self, batch, refused, batch_id):
        super().write_log(batch, refused, batch_id)
        raise Stopped


def status_change(spark, change_id, hour, status):
    # A made-up status change of order 1.
    row = changes(spark, {"kind": "order_status", "made_at": datetime(2024, 1, 6, hour), "order_id": 1, "order_status": status})
    return row.withColumn("change_id", F.lit(change_id).cast("bigint"))


def order_status(stream):
    return stream.latest()["shop_orders"].filter("order_id = 1").first().order_status


def test_no_change_is_lost_and_the_newest_wins(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    make_source(spark, f"{root}/src")
    newest = status_change(spark, 1, 10, "已取消")
    with pytest.raises(Stopped):
        StopsBeforeCommit(spark, f"{root}/src", f"{root}/out").apply_batch(newest, 0)
    stream = ChangeStream(spark, f"{root}/src", f"{root}/out")
    assert stream.log().isEmpty()
    stream.apply_batch(newest, 0)
    assert order_status(stream) == "已取消"

    stream.apply_batch(status_change(spark, 2, 8, "準備中"), 1)
    assert order_status(stream) == "已取消"
    assert {(r.change_id, r.accepted) for r in stream.log().collect()} == {(1, True), (2, True)}
