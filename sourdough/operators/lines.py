"""Order and purchase lines: deduplication, headers and recipe explosion.

Detail tables may hold exact redelivered copies of a line; every job counts a
line once.  Copies share their key, so deduplication is a keyed aggregation
whose partial step runs before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import COMPLETED
from .temporal import in_force

# Order ids shipped to every task at most: some 30 MB.
FEW_ORDERS = 1_000_000
# Lines that one task holds, about: under 1 GB with the copies that joining, sorting and grouping make of them.
LINES_PER_TASK = 500_000


def _by_document(details: DataFrame, key: str) -> DataFrame:
    """Lines hash-partitioned by document, in partitions that fit a task's memory however many lines there are.

    Spark sizes partitions by their compressed bytes. Lines compress so well that such a partition would hold millions.
    """
    partitions = details.count() // LINES_PER_TASK
    if partitions <= details.sparkSession.sparkContext.defaultParallelism:
        return details.repartition(key)
    return details.repartition(partitions, key)


def distinct_order_lines(details: DataFrame) -> DataFrame:
    """Lines counted once, hash-partitioned by order id.

    Partitioning by the order id alone satisfies the deduplication, the join to
    the order header and any later per-order aggregation, so the lines are
    shuffled once for all three.
    """
    return _by_document(details, "order_id").dropDuplicates(["order_id", "product_id"])


def lines_among(details: DataFrame, orders: DataFrame) -> DataFrame:
    """The lines of ``orders`` only; few orders are applied at the scan, before any line is shuffled.

    Table statistics cannot tell how many orders a filter leaves, so the ids are counted first.
    """
    ids = orders.select("order_id").distinct()
    few = ids.limit(FEW_ORDERS + 1).count() <= FEW_ORDERS
    return details.join(F.broadcast(ids) if few else ids, "order_id", "left_semi")


def distinct_purchase_lines(details: DataFrame) -> DataFrame:
    """Purchase lines counted once, hash-partitioned by purchase id."""
    return _by_document(details, "purchase_id").dropDuplicates(["purchase_id", "material_id"])


def order_lines(tables: Mapping[str, DataFrame], header_cols: tuple[str, ...] = ()) -> DataFrame:
    """Distinct order lines joined to their order header (inner: orphans drop).

    Always carries ``order_timestamp``, ``order_status`` and ``order_date``.
    """
    cols = {"order_id", "order_timestamp", "order_status", *header_cols}
    headers = tables["shop_orders"].select(*sorted(cols))
    return (
        distinct_order_lines(tables["order_details"])
        .join(headers, "order_id", "inner")
        .withColumn("order_date", F.to_date("order_timestamp"))
    )


def completed(df: DataFrame) -> DataFrame:
    return df.filter(F.col("order_status") == F.lit(COMPLETED))


def recipe_usage(lines: DataFrame, recipes: DataFrame) -> DataFrame:
    """Each line times every recipe row of its product in force at order time.

    Adds ``material_id``, ``recipe_quantity`` and the exact ``used_quantity``
    (line quantity x recipe quantity, decimal(21,4)).  Lines older than every
    recipe row of their product, or without a recipe, produce no rows.
    """
    rec = recipes.select(
        "product_id",
        "material_id",
        F.col("quantity").alias("recipe_quantity"),
        "start_timestamp",
        "end_timestamp",
    )
    return (
        in_force(lines, rec, "product_id", "order_timestamp")
        .withColumn("used_quantity", (F.col("quantity") * F.col("recipe_quantity")).cast("decimal(21,4)"))
        .drop("start_timestamp", "end_timestamp")
    )


def purchase_lines_dated(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct purchase lines with their business date; lines without a header drop."""
    headers = tables["purchases"].select("purchase_id", "vendor_id", "purchase_date")
    return distinct_purchase_lines(tables["purchase_details"]).join(headers, "purchase_id", "inner")
