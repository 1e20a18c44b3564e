"""Loading, seeding and persisting the shop tables; reference checks for deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import PLACEHOLDER_VENDOR_ID, PLACEHOLDER_VENDOR_NAME, SEED_UNITS, status_name, weekday_numbers
from ..operators.lines import distinct_order_lines, lines_among
from ..session import fresh_folder
from ..sources.schema import SCHEMAS, SHOP_TABLES
from ..sources.tables import ShopTables, read_table, tables_from, write_tables

STORED_TABLES = tuple(t for t in SHOP_TABLES if t != "change_feed")


def load_tables(spark: SparkSession, location: str) -> ShopTables:
    """Every shop table read with its declared schema; a mismatch fails at once."""
    return ShopTables(spark, None, {name: read_table(spark, location, name) for name in SCHEMAS})


def typed_tables(spark: SparkSession, source) -> ShopTables:
    """Every table, schema-checked, with order statuses by name and vendors' opening days as weekday numbers."""
    tables = load_tables(spark, source) if isinstance(source, str) else tables_from(spark, source)
    return tables.with_tables(
        shop_orders=tables["shop_orders"].withColumn("order_status", status_name(F.col("order_status"))),
        purveyors=tables["purveyors"].withColumn("open_days", weekday_numbers(F.col("open_days"))),
    )


def load_shop_tables(spark: SparkSession, source) -> DataFrame:
    """Orders as typed on load; all other tables are loaded and checked with them."""
    return typed_tables(spark, source)["shop_orders"]


def seed_units(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(SEED_UNITS), SCHEMAS["uom"])


def seed_vendor(spark: SparkSession) -> DataFrame:
    row = (PLACEHOLDER_VENDOR_ID, PLACEHOLDER_VENDOR_NAME) + (None,) * 8
    return spark.createDataFrame([row], SCHEMAS["purveyors"])


def with_defaults(tables: ShopTables) -> ShopTables:
    """Add the seed units and the placeholder vendor where their ids are absent."""
    spark = tables.spark
    uom = tables["uom"].unionByName(seed_units(spark).join(tables["uom"], "uom_id", "left_anti"))
    vendors = tables["purveyors"].unionByName(
        seed_vendor(spark).join(tables["purveyors"], "vendor_id", "left_anti")
    )
    return tables.with_tables(uom=uom, purveyors=vendors)


def apply_defaults(spark: SparkSession, source) -> DataFrame:
    """Write the unit and vendor tables with any missing seed rows; returns the units.

    Stored rows stay as they are.
    """
    seeded = with_defaults(tables_from(spark, source))
    run, _ = write_tables(seeded, ["uom", "purveyors"], fresh_folder(spark, "defaults"))
    return read_table(spark, run, "uom")


def write_tables_job(spark: SparkSession, source, dest: str | None = None) -> DataFrame:
    """Persist the stored tables to a fresh folder and report the rows read back."""
    tables = tables_from(spark, source)
    target = dest or fresh_folder(spark, "tables")
    _, manifest = write_tables(tables, list(STORED_TABLES), target)
    return manifest


def referenced_keys(tables) -> dict[str, DataFrame]:
    """Distinct ids per kind that some other table points to."""
    materials = (
        tables["purchase_details"].select("material_id")
        .unionByName(tables["recipes"].select("material_id"))
        .unionByName(tables["material_costs"].select("material_id"))
        .distinct()
    )
    units = tables["products"].select("uom_id").unionByName(tables["materials"].select("uom_id")).distinct()
    return {
        "product": tables["order_details"].select(F.col("product_id").alias("id")).distinct(),
        "vendor": tables["purchases"].select(F.col("vendor_id").alias("id")).distinct(),
        "material": materials.select(F.col("material_id").alias("id")),
        "uom": units.select(F.col("uom_id").alias("id")),
    }


def is_referenced(spark: SparkSession, source) -> DataFrame:
    """Every product, material, vendor and unit flagged as referenced or not."""
    t = tables_from(spark, source)
    refs = referenced_keys(t)
    ids = {
        "product": t["products"].select(F.col("product_id").alias("id")),
        "material": t["materials"].select(F.col("material_id").alias("id")),
        "vendor": t["purveyors"].select(F.col("vendor_id").alias("id")),
        "uom": t["uom"].select(F.col("uom_id").alias("id")),
    }
    out = None
    for kind, keys in ids.items():
        flagged = keys.join(refs[kind].withColumn("_ref", F.lit(True)), "id", "left").select(
            F.lit(kind).alias("kind"), "id", F.coalesce(F.col("_ref"), F.lit(False)).alias("referenced")
        )
        out = flagged if out is None else out.unionByName(flagged)
    return out


def orphans(tables, materials: DataFrame | None = None, units: DataFrame | None = None) -> DataFrame:
    """Orphaned materials, then units no product and no remaining material uses.

    ``materials`` and ``units`` narrow the candidates (for example to the rows a
    delete touched); by default every row is a candidate.
    """
    cand_m = tables["materials"] if materials is None else materials
    used_m = (
        tables["purchase_details"].select("material_id")
        .unionByName(tables["recipes"].select("material_id"))
        .unionByName(tables["material_costs"].select("material_id"))
    )
    gone_m = (
        cand_m.select("material_id")
        .distinct()
        .join(tables["materials"].select("material_id"), "material_id", "left_semi")
        .join(used_m, "material_id", "left_anti")
    )
    remaining = tables["materials"].join(gone_m, "material_id", "left_anti")
    used_u = tables["products"].select("uom_id").unionByName(remaining.select("uom_id"))
    cand_u = tables["uom"] if units is None else units
    gone_u = (
        cand_u.select("uom_id")
        .distinct()
        .join(tables["uom"].select("uom_id"), "uom_id", "left_semi")
        .join(used_u, "uom_id", "left_anti")
    )
    return gone_m.select(F.lit("material").alias("kind"), F.col("material_id").alias("id")).unionByName(
        gone_u.select(F.lit("uom").alias("kind"), F.col("uom_id").alias("id"))
    )


def without_orphans(tables: ShopTables, found: DataFrame) -> ShopTables:
    gone_m = found.filter(F.col("kind") == "material").select(F.col("id").alias("material_id"))
    gone_u = found.filter(F.col("kind") == "uom").select(F.col("id").alias("uom_id"))
    return tables.with_tables(
        materials=tables["materials"].join(gone_m, "material_id", "left_anti"),
        uom=tables["uom"].join(gone_u, "uom_id", "left_anti"),
    )


def prune_orphans(spark: SparkSession, source) -> DataFrame:
    """Units and materials that nothing references any more, removed in a new table set."""
    tables = tables_from(spark, source)
    dest = fresh_folder(spark, "prune-orphans")
    found = orphans(tables)
    found.write.parquet(f"{dest}/orphans")
    listed = spark.read.parquet(f"{dest}/orphans")
    write_tables(without_orphans(tables, listed), ["uom", "materials"], f"{dest}/tables")
    return listed


def lookup_affected(spark: SparkSession, source) -> DataFrame:
    """Business date, unit and materials affected by changes aimed at existing rows."""
    t = tables_from(spark, source)
    changes = t["change_feed"].dropDuplicates(["change_id"]).select(
        "change_id", "order_id", "purchase_id", "product_id"
    )
    orders = t["shop_orders"].select("order_id", F.to_date("order_timestamp").alias("_odate"))
    purchases = t["purchases"].select("purchase_id", "purchase_date")
    products = t["products"].join(t["uom"], "uom_id", "left").select("product_id", "uom_name")
    recipe_materials = t["recipes"].select("product_id", "material_id").distinct()

    hit = (
        changes.join(orders, "order_id", "left")
        .join(purchases, "purchase_id", "left")
        .join(products.withColumn("_prod", F.lit(True)), "product_id", "left")
    )
    hit = hit.filter(F.col("_odate").isNotNull() | F.col("purchase_date").isNotNull() | F.col("_prod").isNotNull())

    by_purchase = (
        changes.join(purchases, "purchase_id", "inner")
        .join(t["purchase_details"].select("purchase_id", "material_id"), "purchase_id", "inner")
        .select("change_id", "material_id")
    )
    by_product = changes.join(recipe_materials, "product_id", "inner").select("change_id", "material_id")
    order_products = distinct_order_lines(
        lines_among(t["order_details"], changes.where("order_id is not null"))
    ).select("order_id", "product_id")
    by_order = (
        changes.select("change_id", "order_id")
        .join(order_products, "order_id", "inner")
        .join(recipe_materials, "product_id", "inner")
        .select("change_id", "material_id")
    )
    mats = (
        by_purchase.unionByName(by_product).unionByName(by_order)
        .groupBy("change_id")
        .agg(F.array_sort(F.collect_set("material_id")).alias("material_ids"))
    )
    return hit.join(mats, "change_id", "left").select(
        "change_id",
        F.coalesce(F.col("_odate"), F.col("purchase_date")).alias("business_date"),
        F.when(F.col("_prod"), F.col("uom_name")).alias("uom_name"),
        F.coalesce(F.col("material_ids"), F.array().cast("array<bigint>")).alias("material_ids"),
    )


LOAD_SHOP_TABLES_SQL = """
SELECT order_id, customer_id, price_total, order_timestamp, completion_timestamp,
       CASE order_status WHEN '準備中' THEN 'preparing' WHEN '已完成' THEN 'completed'
                         WHEN '已取消' THEN 'cancelled' END AS order_status, is_paid, note
FROM shop_orders
"""

APPLY_DEFAULTS_SQL = """
SELECT uom_id, uom_name FROM uom
UNION ALL
SELECT s.uom_id, s.uom_name FROM (VALUES (1, '未定'), (2, 'g'), (3, '粒'), (4, '個')) s(uom_id, uom_name)
WHERE s.uom_id NOT IN (SELECT uom_id FROM uom)
"""

IS_REFERENCED_SQL = """
SELECT 'product' AS kind, product_id AS id,
       product_id IN (SELECT product_id FROM order_details) AS referenced FROM products
UNION ALL
SELECT 'material', material_id,
       material_id IN (SELECT material_id FROM purchase_details UNION SELECT material_id FROM recipes
                       UNION SELECT material_id FROM material_costs) FROM materials
UNION ALL
SELECT 'vendor', vendor_id, vendor_id IN (SELECT vendor_id FROM purchases) FROM purveyors
UNION ALL
SELECT 'uom', uom_id, uom_id IN (SELECT uom_id FROM products UNION SELECT uom_id FROM materials) FROM uom
"""

PRUNE_ORPHANS_SQL = """
WITH gone AS (SELECT material_id FROM materials
              WHERE material_id NOT IN (SELECT material_id FROM purchase_details UNION SELECT material_id FROM recipes
                                        UNION SELECT material_id FROM material_costs))
SELECT 'material' AS kind, material_id AS id FROM gone
UNION ALL
SELECT 'uom', uom_id FROM uom
WHERE uom_id NOT IN (SELECT uom_id FROM products
                     UNION SELECT uom_id FROM materials WHERE material_id NOT IN (SELECT material_id FROM gone))
"""

LOOKUP_AFFECTED_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) change_id, order_id, purchase_id, product_id FROM change_feed),
dl AS (SELECT DISTINCT order_id, product_id FROM order_details),
hit AS (
  SELECT c.change_id, CAST(o.order_timestamp AS DATE) AS odate, p.purchase_date,
         pr.product_id AS prod, u.uom_name
  FROM c LEFT JOIN shop_orders o ON o.order_id = c.order_id
  LEFT JOIN purchases p ON p.purchase_id = c.purchase_id
  LEFT JOIN products pr ON pr.product_id = c.product_id LEFT JOIN uom u ON u.uom_id = pr.uom_id
  WHERE o.order_id IS NOT NULL OR p.purchase_id IS NOT NULL OR pr.product_id IS NOT NULL),
mats AS (
  SELECT c.change_id, pd.material_id FROM c JOIN purchases p ON p.purchase_id = c.purchase_id
    JOIN purchase_details pd ON pd.purchase_id = p.purchase_id
  UNION SELECT c.change_id, r.material_id FROM c JOIN recipes r ON r.product_id = c.product_id
  UNION SELECT c.change_id, r.material_id FROM c JOIN dl ON dl.order_id = c.order_id
    JOIN recipes r ON r.product_id = dl.product_id)
SELECT h.change_id, COALESCE(h.odate, h.purchase_date) AS business_date,
       CASE WHEN h.prod IS NOT NULL THEN h.uom_name END AS uom_name,
       COALESCE((SELECT list_sort(list(DISTINCT m.material_id)) FROM mats m WHERE m.change_id = h.change_id),
                []::BIGINT[]) AS material_ids
FROM hit h
"""

WRITE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows FROM {name}" for name in STORED_TABLES
)
