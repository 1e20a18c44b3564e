"""Recording new orders in a store that keeps orders by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.changes import distinct_changes
from ..operators.lines import distinct_order_lines
from ..session import fresh_folder, work_folder
from ..sources.monthly import ORDERS, Edits, MonthlyStore, month_of
from ..sources.tables import ShopTables, tables_from
from .maintenance import record_orders_batch, record_preorders_batch


def accepted_orders(tables: ShopTables, feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Headers and lines of the orders and pre-orders in ``feed`` that pass their rules, with new ids and ``change_id``."""
    work_folder(tables.spark)
    headers, lines = [], []
    for step in (record_orders_batch, record_preorders_batch):
        applied = step(tables, feed)
        headers.append(applied.output.checkpoint())
        lines.append(applied.lines.join(headers[-1].select("order_id", "change_id"), "order_id").checkpoint())
        recorded = tables["shop_orders"].unionByName(headers[-1].select(*tables["shop_orders"].columns))
        tables = tables.with_tables(shop_orders=recorded).with_highest([ORDERS.header])
    return headers[0].unionByName(headers[1]), lines[0].unionByName(lines[1])


def store_orders_by_month(spark: SparkSession, source) -> DataFrame:
    """Store all orders by month, record the submitted ones in monthly batches, and count what each month holds.

    A batch holds the orders received in one month, the earliest first. It writes files only for the months of its orders'
    times. ``added`` counts the recorded orders of a month and ``batches`` those that brought any.
    """
    tables = tables_from(spark, source)
    folder = fresh_folder(spark, "orders-by-month")
    store = MonthlyStore.create(spark, folder, tables, (ORDERS,))
    feed = distinct_changes(tables["change_feed"], ["new_order", "new_preorder"])
    received = feed.select("change_id", month_of("received_at").alias("batch"))
    headers, lines = (rows.join(received, "change_id").checkpoint() for rows in accepted_orders(tables, feed))
    for (batch,) in headers.select("batch").distinct().orderBy("batch").collect():
        new = (rows.filter(F.col("batch") == batch) for rows in (headers, lines))
        store = store.updated(Edits(ORDERS, *(rows.select(*tables[name].columns) for rows, name in zip(new, ORDERS.tables, strict=True))))
    store.save(f"{folder}/version")
    return month_counts(MonthlyStore.open(spark, folder, f"{folder}/version"), headers)


def month_counts(store: MonthlyStore, recorded: DataFrame) -> DataFrame:
    month = F.trunc("order_timestamp", "month").alias("month")
    orders = store.read(ORDERS.header).select("order_id", month)
    lines = distinct_order_lines(store.read(ORDERS.lines)).join(orders, "order_id").groupBy("month").agg(F.count("*").alias("lines"))
    added = recorded.groupBy(month).agg(F.count("*").alias("added"), F.count_distinct("batch").alias("batches"))
    counts = orders.groupBy("month").agg(F.count("*").alias("orders")).join(lines, "month", "left").join(added, "month", "left")
    return counts.fillna(0, ["lines", "added", "batches"])
