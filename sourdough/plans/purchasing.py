"""Buying decisions: what each vendor charged over time, and what open pre-orders still need."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.labels import PREPARING
from ..functions.numeric import quotient5, round2
from ..functions.timeparts import ntz
from ..operators.lines import distinct_order_lines, lines_among, purchase_lines_dated
from ..operators.temporal import in_force
from ..sources.tables import tables_from
from . import params
from .reports import stock_levels


def unit_prices(tables) -> DataFrame:
    """Purchase lines with the price paid per unit; NULL at quantity 0."""
    price = quotient5(F.col("price_total").cast("decimal(20,0)"), F.col("quantity"), 20)
    return purchase_lines_dated(tables).withColumn("unit_price", price)


def vendor_price_history(spark: SparkSession, source) -> DataFrame:
    """Unit price of every purchase line and its change from the vendor's previous sale of that material.

    Each month is ordered on its own and its first line looks back to the
    month before, so a vendor with very many lines is not ordered in one task.
    """
    pair = ["vendor_id", "material_id"]
    lines = unit_prices(tables_from(spark, source)).withColumn("_month", F.trunc("purchase_date", "month"))
    order = F.struct("purchase_date", "purchase_id")
    months = lines.groupBy(*pair, "_month").agg(F.max_by("unit_price", order).alias("_closing"))
    carried = months.select(
        *pair, "_month", F.lag("_closing").over(Window.partitionBy(*pair).orderBy("_month")).alias("_carried")
    )
    in_month = Window.partitionBy(*pair, "_month").orderBy("purchase_date", "purchase_id")
    previous = F.when(F.row_number().over(in_month) == 1, F.col("_carried")).otherwise(F.lag("unit_price").over(in_month))
    return (
        lines.join(carried, [*pair, "_month"])
        .withColumn("previous_unit_price", previous)
        .select(
            *pair,
            "purchase_id",
            "purchase_date",
            "unit_price",
            "previous_unit_price",
            (F.col("unit_price") - F.col("previous_unit_price")).alias("price_change"),
        )
    )


def plan_purchases(spark: SparkSession, source, as_of: datetime = params.AS_OF) -> DataFrame:
    """Materials that open pre-orders need, against stock, with the last vendor and the expected cost."""
    t = tables_from(spark, source)
    due = t["shop_orders"].filter(
        (F.col("order_status") == F.lit(PREPARING)) & (F.col("completion_timestamp") >= ntz(as_of))
    ).select("order_id", "completion_timestamp")
    lines = distinct_order_lines(lines_among(t["order_details"], due)).join(due, "order_id")
    recipes = t["recipes"].withColumnRenamed("quantity", "_per_unit")
    needs = in_force(lines, recipes, "product_id", "completion_timestamp").groupBy("material_id").agg(
        F.sum(F.col("quantity") * F.col("_per_unit")).cast("decimal(24,4)").alias("needed"),
        F.min("completion_timestamp").alias("first_due"),
    )
    last = unit_prices(t).groupBy("material_id").agg(
        F.max_by(F.struct("vendor_id", "unit_price"), F.struct("purchase_date", "purchase_id")).alias("_last")
    )
    missing = F.greatest(F.col("needed") - F.col("material_stocked"), F.lit(0)).cast("decimal(25,4)")
    # These widths keep every decimal of the product, so it is rounded only once.
    cost = F.col("shortage").cast("decimal(20,4)") * F.col("_last.unit_price").cast("decimal(17,5)")
    return (
        stock_levels(t, needs)
        .join(last, "material_id", "left")
        .withColumn("shortage", missing)
        .select(
            "material_id",
            "needed",
            "first_due",
            F.col("material_stocked").alias("stocked"),
            "shortage",
            "_last.vendor_id",
            "_last.unit_price",
            round2(cost, 24).alias("expected_cost"),
        )
    )


# Reference SQL (DuckDB).  HUGEINT quotients round unit prices exactly.

_BOUGHT = """bought AS (
  SELECT *, CASE WHEN quantity <> 0 THEN
              CAST((2 * CAST(price_total AS HUGEINT) * 10000000 + CAST(quantity * 100 AS HUGEINT))
                   // (2 * CAST(quantity * 100 AS HUGEINT)) AS DECIMAL(38,0)) * 0.00001 END AS unit_price
  FROM (SELECT DISTINCT purchase_id, material_id, quantity, price_total FROM purchase_details) JOIN purchases USING (purchase_id))"""

VENDOR_PRICE_HISTORY_SQL = f"""
WITH {_BOUGHT}
SELECT vendor_id, material_id, purchase_id, purchase_date, unit_price, lag(unit_price) OVER sales AS previous_unit_price,
       unit_price - lag(unit_price) OVER sales AS price_change
FROM bought WINDOW sales AS (PARTITION BY vendor_id, material_id ORDER BY purchase_date, purchase_id)
"""

PLAN_PURCHASES_SQL = f"""
WITH {_BOUGHT},
sold AS (SELECT DISTINCT d.order_id, d.product_id, d.quantity, o.order_timestamp, o.completion_timestamp, o.order_status
         FROM order_details d JOIN shop_orders o USING (order_id)),
need AS (SELECT r.material_id, sum(s.quantity * r.quantity) AS needed, min(s.completion_timestamp) AS first_due
         FROM sold s JOIN recipes r ON r.product_id = s.product_id AND r.start_timestamp <= s.completion_timestamp
          AND (r.end_timestamp > s.completion_timestamp OR r.end_timestamp IS NULL)
         WHERE s.order_status = '準備中' AND s.completion_timestamp >= TIMESTAMP '2025-12-20 12:00:00' GROUP BY 1),
spent AS (SELECT r.material_id, sum(s.quantity * r.quantity) AS used
          FROM sold s JOIN recipes r ON r.product_id = s.product_id AND r.start_timestamp <= s.order_timestamp
           AND (r.end_timestamp > s.order_timestamp OR r.end_timestamp IS NULL)
          WHERE s.order_status = '已完成' GROUP BY 1),
held AS (SELECT material_id, sum(quantity) AS total
             FROM (SELECT DISTINCT purchase_id, material_id, quantity, price_total FROM purchase_details) GROUP BY 1),
final AS (SELECT material_id, vendor_id, unit_price FROM bought
          QUALIFY row_number() OVER (PARTITION BY material_id ORDER BY purchase_date DESC, purchase_id DESC) = 1),
level AS (SELECT n.*, CAST(COALESCE(h.total, 0) - COALESCE(s.used, 0) AS DECIMAL(20,2)) AS stocked
          FROM need n LEFT JOIN held h USING (material_id) LEFT JOIN spent s USING (material_id))
SELECT material_id, needed, first_due, stocked, greatest(needed - stocked, 0) AS shortage, vendor_id, unit_price,
       CAST(CAST(greatest(needed - stocked, 0) AS DECIMAL(20,4)) * CAST(unit_price AS DECIMAL(17,5)) AS DECIMAL(24,2)) AS expected_cost
FROM level LEFT JOIN final USING (material_id)
"""
