"""Declared schemas of the shop tables.

Every table is read with an explicit schema so that a renamed column or a
changed type fails loudly instead of silently turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T

_TS = T.TimestampNTZType()
_QTY = T.DecimalType(10, 2)
_TOTAL = T.DecimalType(18, 2)
_UNIT_COST = T.DecimalType(10, 5)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


VENDOR_FIELDS = (
    "office_phone",
    "mobile_phone",
    "address",
    "tax_id",
    "contact_name",
    "contact_mobile_phone",
    "open_days",
    "note",
)

LINE_TYPE = T.StructType(
    [
        T.StructField("item_name", T.StringType(), True),
        T.StructField("quantity", _QTY, True),
        T.StructField("amount", T.LongType(), True),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "uom": _schema(("uom_id", T.LongType()), ("uom_name", T.StringType())),
    "products": _schema(
        ("product_id", T.LongType()),
        ("product_name", T.StringType()),
        ("uom_id", T.LongType()),
    ),
    "product_prices": _schema(
        ("product_id", T.LongType()),
        ("price", T.LongType()),
        ("effective_timestamp", _TS),
    ),
    "materials": _schema(
        ("material_id", T.LongType()),
        ("material_name", T.StringType()),
        ("uom_id", T.LongType()),
    ),
    "recipes": _schema(
        ("product_id", T.LongType()),
        ("material_id", T.LongType()),
        ("quantity", _QTY),
        ("start_timestamp", _TS),
        ("end_timestamp", _TS),
    ),
    "purveyors": _schema(
        ("vendor_id", T.LongType()),
        ("vendor_name", T.StringType()),
        *((name, T.StringType()) for name in VENDOR_FIELDS),
    ),
    "material_costs": _schema(
        ("material_id", T.LongType()),
        ("cost_date", T.DateType()),
        ("stocked_quantity", _TOTAL),
        ("stocked_cost", _TOTAL),
        ("cost_per_unit", _UNIT_COST),
        ("record_timestamp", _TS),
    ),
    "product_costs": _schema(
        ("product_id", T.LongType()),
        ("cost_date", T.DateType()),
        ("cost_per_unit", _UNIT_COST),
        ("record_timestamp", _TS),
    ),
    "shop_orders": _schema(
        ("order_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("price_total", T.LongType()),
        ("order_timestamp", _TS),
        ("completion_timestamp", _TS),
        ("order_status", T.StringType()),
        ("is_paid", T.BooleanType()),
        ("note", T.StringType()),
    ),
    "order_details": _schema(
        ("order_id", T.LongType()),
        ("product_id", T.LongType()),
        ("quantity", _QTY),
    ),
    "purchases": _schema(
        ("purchase_id", T.LongType()),
        ("vendor_id", T.LongType()),
        ("purchase_date", T.DateType()),
        ("record_timestamp", _TS),
    ),
    "purchase_details": _schema(
        ("purchase_id", T.LongType()),
        ("material_id", T.LongType()),
        ("quantity", _QTY),
        ("price_total", T.LongType()),
    ),
    "change_feed": _schema(
        ("change_id", T.LongType()),
        ("doc_id", T.LongType()),
        ("change_seq", T.LongType()),
        ("kind", T.StringType()),
        ("made_at", _TS),
        ("received_at", _TS),
        ("order_id", T.LongType()),
        ("purchase_id", T.LongType()),
        ("product_id", T.LongType()),
        ("vendor_id", T.LongType()),
        ("product_name", T.StringType()),
        ("vendor_name", T.StringType()),
        ("uom_name", T.StringType()),
        ("price", T.LongType()),
        ("order_total", T.LongType()),
        ("order_status", T.StringType()),
        ("is_paid", T.BooleanType()),
        ("note", T.StringType()),
        ("due_date", T.StringType()),
        ("due_time", T.StringType()),
        ("purchase_date", T.StringType()),
        (
            "vendor",
            T.StructType([T.StructField(n, T.StringType(), True) for n in VENDOR_FIELDS]),
        ),
        ("lines", T.ArrayType(LINE_TYPE, True)),
    ),
}

# Primary keys of the stored tables.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "uom": ("uom_id",),
    "products": ("product_id",),
    "product_prices": ("product_id", "effective_timestamp"),
    "materials": ("material_id",),
    "recipes": ("product_id", "material_id", "start_timestamp"),
    "purveyors": ("vendor_id",),
    "material_costs": ("material_id", "cost_date"),
    "product_costs": ("product_id", "cost_date"),
    "shop_orders": ("order_id",),
    "order_details": ("order_id", "product_id"),
    "purchases": ("purchase_id",),
    "purchase_details": ("purchase_id", "material_id"),
}

# Maximum text lengths in characters, as the shop's schema declares them.
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "uom": {"uom_name": 10},
    "products": {"product_name": 100},
    "materials": {"material_name": 100},
    "purveyors": {
        "vendor_name": 255,
        "office_phone": 20,
        "mobile_phone": 20,
        "address": 255,
        "tax_id": 20,
        "contact_name": 100,
        "contact_mobile_phone": 20,
        "note": 255,
    },
    "shop_orders": {"note": 255},
}

# Foreign keys: (table, column) -> (referenced table, referenced column).
FOREIGN_KEYS: dict[tuple[str, str], tuple[str, str]] = {
    ("products", "uom_id"): ("uom", "uom_id"),
    ("product_prices", "product_id"): ("products", "product_id"),
    ("materials", "uom_id"): ("uom", "uom_id"),
    ("recipes", "product_id"): ("products", "product_id"),
    ("recipes", "material_id"): ("materials", "material_id"),
    ("material_costs", "material_id"): ("materials", "material_id"),
    ("product_costs", "product_id"): ("products", "product_id"),
    ("order_details", "order_id"): ("shop_orders", "order_id"),
    ("order_details", "product_id"): ("products", "product_id"),
    ("purchases", "vendor_id"): ("purveyors", "vendor_id"),
    ("purchase_details", "purchase_id"): ("purchases", "purchase_id"),
    ("purchase_details", "material_id"): ("materials", "material_id"),
}

# Columns the shop's schema declares NOT NULL.
REQUIRED: dict[str, tuple[str, ...]] = {
    "uom": ("uom_id", "uom_name"),
    "products": ("product_id", "product_name", "uom_id"),
    "product_prices": ("product_id", "price", "effective_timestamp"),
    "materials": ("material_id", "material_name", "uom_id"),
    "recipes": ("product_id", "material_id", "quantity", "start_timestamp"),
    "purveyors": ("vendor_id", "vendor_name"),
    "material_costs": (
        "material_id",
        "cost_date",
        "stocked_quantity",
        "stocked_cost",
        "cost_per_unit",
        "record_timestamp",
    ),
    "product_costs": ("product_id", "cost_date", "cost_per_unit", "record_timestamp"),
    "shop_orders": ("order_id", "customer_id", "price_total", "order_timestamp"),
    "order_details": ("order_id", "product_id", "quantity"),
    "purchases": ("purchase_id", "vendor_id", "purchase_date", "record_timestamp"),
    "purchase_details": ("purchase_id", "material_id", "quantity", "price_total"),
}

SHOP_TABLES = tuple(SCHEMAS)
