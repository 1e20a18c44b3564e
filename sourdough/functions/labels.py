"""Fixed labels the shop stores and shows, and column expressions over them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import strip_space

# Order status labels as stored, and the English names reports use for them.
PREPARING = "準備中"
COMPLETED = "已完成"
CANCELLED = "已取消"
STATUS_NAMES = {PREPARING: "preparing", COMPLETED: "completed", CANCELLED: "cancelled"}
STORED_STATUSES = (PREPARING, COMPLETED, CANCELLED)

# Weekday labels, Monday (0) to Sunday (6).
WEEKDAYS = ("星期一", "星期二", "星期三", "星期四", "星期五", "星期六", "星期日")

# Separator used when the shop joins names into one display string.
NAME_SEPARATOR = "、"

# Placeholder vendor for "unspecified" and its id.
PLACEHOLDER_VENDOR_ID = 1
PLACEHOLDER_VENDOR_NAME = "（未指定）"

# Seed units: undefined, gram, grain/piece, piece.
SEED_UNITS = ((1, "未定"), (2, "g"), (3, "粒"), (4, "個"))
DEFAULT_PRODUCT_UNIT = "個"

# Defaults for new rows: walk-in customer, status preparing, paid, material unit.
DEFAULT_CUSTOMER_ID = 1
DEFAULT_MATERIAL_UOM_ID = 3

# Summary label parts for a day's status counts: completed, preparing, cancelled.
COUNT_LABEL_PARTS = ("完成", "/準備", "/取消")


def status_name(stored: Column) -> Column:
    """Map a stored status label to its English name; anything else gives NULL."""
    expr = F.lit(None).cast("string")
    for label, name in STATUS_NAMES.items():
        expr = F.when(stored == F.lit(label), F.lit(name)).otherwise(expr)
    return expr


def weekday_numbers(text: Column) -> Column:
    """Comma-joined weekday labels -> distinct ascending weekday numbers.

    NULL text stays NULL and empty text gives an empty array.  Each label is
    trimmed; labels outside Monday..Sunday are dropped.
    """
    days = F.array(*[F.lit(d) for d in WEEKDAYS])
    parts = F.split(text, ",")
    numbers = F.transform(parts, lambda p: F.array_position(days, strip_space(p)).cast("int") - 1)
    kept = F.filter(numbers, lambda n: n >= 0)
    return F.when(text.isNull(), F.lit(None)).otherwise(F.array_sort(F.array_distinct(kept)))


def open_days_label(numbers: Column) -> Column:
    """Compact label: the first day in full, then the last character of the others."""
    days = F.array(*[F.lit(d) for d in WEEKDAYS])
    names = F.transform(
        numbers,
        lambda n, i: F.when(i == 0, F.element_at(days, n + 1)).otherwise(
            F.substring(F.element_at(days, n + 1), -1, 1)
        ),
    )
    return F.array_join(names, NAME_SEPARATOR)
