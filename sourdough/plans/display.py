"""Filters, orderings and display formatting, as column jobs over whole tables."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import open_days_label, status_name, weekday_numbers
from ..functions.text import (
    at_clock,
    mobile_display,
    office_display,
    parse_clock,
    parse_day,
)
from ..functions.timeparts import ntz
from ..operators.ordering import global_position
from ..sources.tables import tables_from
from . import params
from .reports import product_overview, purchase_overview

VISIBLE_TODAY = ("preparing", "cancelled")


def filter_status(spark: SparkSession, source, visible: Iterable[str] = VISIBLE_TODAY) -> DataFrame:
    """Orders whose status is switched on; NULL or unknown statuses never show."""
    t = tables_from(spark, source)
    mapped = t["shop_orders"].select("order_id", status_name(F.col("order_status")).alias("order_status"))
    return mapped.filter(F.col("order_status").isin(list(visible)))


def filter_date_range(
    spark: SparkSession,
    source,
    lo: date = params.PURCHASE_RANGE[0],
    hi: date = params.PURCHASE_RANGE[1],
) -> DataFrame:
    """Purchases whose business date lies in [lo, hi]."""
    t = tables_from(spark, source)
    return t["purchases"].filter(F.col("purchase_date").between(F.lit(lo), F.lit(hi)))


def filter_name_contains(
    spark: SparkSession, source, text: str = params.VENDOR_SEARCH, ignore_case: bool = True
) -> DataFrame:
    """Vendors whose name contains ``text``, optionally ignoring case."""
    t = tables_from(spark, source)
    name = F.col("vendor_name")
    cond = F.lower(name).contains(text.lower()) if ignore_case else name.contains(text)
    return t["purveyors"].filter(cond).select("vendor_id", "vendor_name")


# Display order of each report: (column, descending), ids breaking ties.
REPORT_ORDER = {
    "daily_overview": (("order_date", True),),
    "purchase_overview": (("purchase_date", True), ("purchase_id", True)),
    "order_history_details": (("order_timestamp", False), ("order_id", False), ("product_name", False)),
    "today_orders": (("order_id", False), ("product_name", False)),
    "future_orders": (("completion_timestamp", False), ("order_id", False), ("product_name", False)),
    "purchase_lines": (("purchase_id", True), ("material_name", False)),
}


def numbered(df: DataFrame, report: str, name: str = "position") -> DataFrame:
    """A report's rows numbered from 1 in the order the shop shows them."""
    order = [F.col(c).desc() if descending else F.col(c).asc() for c, descending in REPORT_ORDER[report]]
    return global_position(df, order, name)


def sort_report(spark: SparkSession, source) -> DataFrame:
    """The purchase overview numbered newest first, purchase id breaking ties."""
    overview = purchase_overview(spark, source).select("purchase_id", "purchase_date")
    return numbered(overview, "purchase_overview").select("purchase_id", "purchase_date", "position")


def due_status(spark: SparkSession, source, as_of: datetime = params.AS_OF) -> DataFrame:
    """Whole days left until each pre-order is due (floor), and its state."""
    t = tables_from(spark, source)
    seconds = F.timestamp_diff("SECOND", ntz(as_of), F.col("completion_timestamp"))
    days = F.floor(seconds / F.lit(86400)).cast("bigint")
    return (
        t["shop_orders"]
        .filter(F.col("completion_timestamp").isNotNull())
        .select("order_id", "completion_timestamp", days.alias("days_left"))
        .withColumn(
            "state",
            F.when(F.col("days_left") < 0, F.lit("overdue"))
            .when(F.col("days_left") == 0, F.lit("today"))
            .otherwise(F.lit("upcoming")),
        )
    )


def format_phones(spark: SparkSession, source) -> DataFrame:
    """Vendor phones formatted for display."""
    t = tables_from(spark, source)
    return t["purveyors"].select(
        "vendor_id",
        office_display(F.col("office_phone")).alias("office_phone"),
        mobile_display(F.col("mobile_phone")).alias("mobile_phone"),
        mobile_display(F.col("contact_mobile_phone")).alias("contact_mobile_phone"),
    )


def format_open_days(spark: SparkSession, source) -> DataFrame:
    """Opening days as ordered weekday numbers and a compact label."""
    t = tables_from(spark, source)
    days = t["purveyors"].select("vendor_id", weekday_numbers(F.col("open_days")).alias("open_days"))
    return days.withColumn("label", open_days_label(F.col("open_days")))


def vendors_open_on(spark: SparkSession, source, day: date = params.TODAY) -> DataFrame:
    """Whether each vendor is open on ``day``; NULL when it lists no days."""
    t = tables_from(spark, source)
    weekday = F.weekday(F.lit(day))
    days = weekday_numbers(F.col("open_days"))
    return t["purveyors"].select(
        "vendor_id",
        F.when(F.size(days) > 0, F.array_contains(days, weekday)).alias("is_open"),
    )


def present(value: Column) -> Column:
    """Display text of a value; NULL or empty shows as N/A."""
    return F.coalesce(F.nullif(value.cast("string"), F.lit("")), F.lit("N/A"))


def present_report(spark: SparkSession, source, as_of: datetime = params.AS_OF) -> DataFrame:
    """The product overview as display text, unknown costs shown as N/A."""
    overview = product_overview(spark, source, as_of)
    return overview.select(*[present(F.col(c)).alias(c) for c in overview.columns])


def parse_business_times(spark: SparkSession, source) -> DataFrame:
    """Business dates and due times parsed from submitted documents."""
    t = tables_from(spark, source)
    kinds = ["new_preorder", "new_purchase", "order_edit"]
    changes = t["change_feed"].filter(F.col("kind").isin(kinds)).dropDuplicates(["change_id"])
    is_purchase = F.col("kind") == F.lit("new_purchase")
    text = F.when(is_purchase, F.col("purchase_date")).otherwise(F.col("due_date"))
    day = F.when(text.isNull(), F.to_date("made_at")).otherwise(parse_day(text))
    due = F.when(~is_purchase, at_clock(F.col("business_date"), parse_clock(F.col("due_time"))))
    return changes.select("change_id", "kind", "due_time", day.alias("business_date")).select(
        "change_id", "kind", "business_date", due.cast("timestamp_ntz").alias("due_timestamp")
    )


FILTER_STATUS_SQL = """
SELECT order_id, CASE order_status WHEN '準備中' THEN 'preparing' WHEN '已完成' THEN 'completed'
                 WHEN '已取消' THEN 'cancelled' END AS order_status
FROM shop_orders WHERE order_status IN ('準備中', '已取消')
"""

FILTER_DATE_RANGE_SQL = """
SELECT * FROM purchases WHERE purchase_date BETWEEN DATE '2025-12-01' AND DATE '2025-12-20'
"""

FILTER_NAME_CONTAINS_SQL = """
SELECT vendor_id, vendor_name FROM purveyors WHERE contains(lower(vendor_name), 'trading')
"""

SORT_REPORT_SQL = """
WITH dpl AS (SELECT DISTINCT purchase_id FROM purchase_details)
SELECT p.purchase_id, p.purchase_date,
       row_number() OVER (ORDER BY p.purchase_date DESC, p.purchase_id DESC) AS position
FROM purchases p JOIN dpl USING (purchase_id) JOIN purveyors v ON v.vendor_id = p.vendor_id
"""

DUE_STATUS_SQL = """
SELECT order_id, completion_timestamp,
       CAST(floor(date_diff('second', TIMESTAMP '2025-12-20 12:00:00', completion_timestamp) / 86400) AS BIGINT)
         AS days_left,
       CASE WHEN floor(date_diff('second', TIMESTAMP '2025-12-20 12:00:00', completion_timestamp) / 86400) < 0
            THEN 'overdue'
            WHEN floor(date_diff('second', TIMESTAMP '2025-12-20 12:00:00', completion_timestamp) / 86400) = 0
            THEN 'today' ELSE 'upcoming' END AS state
FROM shop_orders WHERE completion_timestamp IS NOT NULL
"""

FORMAT_PHONES_SQL = """
SELECT vendor_id,
  CASE WHEN office_phone IS NULL OR office_phone = '' THEN office_phone
       WHEN starts_with(office_phone, '0') THEN '(' || substr(office_phone, 1, 2) || ')' || substr(office_phone, 3)
       ELSE office_phone END AS office_phone,
  CASE WHEN mobile_phone IS NULL OR mobile_phone = '' THEN mobile_phone
       ELSE substr(mobile_phone, 1, 4) || '-' || substr(mobile_phone, 5, 3) || '-' || substr(mobile_phone, 8) END
    AS mobile_phone,
  CASE WHEN contact_mobile_phone IS NULL OR contact_mobile_phone = '' THEN contact_mobile_phone
       ELSE substr(contact_mobile_phone, 1, 4) || '-' || substr(contact_mobile_phone, 5, 3) || '-'
            || substr(contact_mobile_phone, 8) END AS contact_mobile_phone
FROM purveyors
"""

_DAYS = """CASE WHEN open_days IS NULL THEN NULL ELSE
  list_sort(list_distinct(list_filter(list_transform(string_split(open_days, ','),
    lambda d: CAST(list_position(['星期一','星期二','星期三','星期四','星期五','星期六','星期日'], regexp_replace(d, '^\\s+|\\s+$', '', 'g')) - 1 AS INTEGER)),
    lambda n: n >= 0))) END"""

FORMAT_OPEN_DAYS_SQL = f"""
WITH v AS (SELECT vendor_id, {_DAYS} AS open_days FROM purveyors)
SELECT vendor_id, open_days,
  CASE WHEN open_days IS NULL THEN NULL ELSE array_to_string(list_transform(open_days,
    lambda n, i: CASE WHEN i = 1
      THEN ['星期一','星期二','星期三','星期四','星期五','星期六','星期日'][n + 1]
      ELSE right(['星期一','星期二','星期三','星期四','星期五','星期六','星期日'][n + 1], 1) END), '、') END AS label
FROM v
"""

VENDORS_OPEN_ON_SQL = f"""
WITH v AS (SELECT vendor_id, {_DAYS} AS open_days FROM purveyors)
SELECT vendor_id, CASE WHEN len(open_days) > 0 THEN list_contains(open_days, 5) END AS is_open FROM v
"""

PARSE_BUSINESS_TIMES_SQL = """
WITH c AS (SELECT DISTINCT ON (change_id) * FROM change_feed
           WHERE kind IN ('new_preorder', 'new_purchase', 'order_edit')),
p AS (SELECT change_id, kind, due_time,
        CASE WHEN kind = 'new_purchase' THEN purchase_date ELSE due_date END AS txt, made_at FROM c),
d AS (SELECT change_id, kind, due_time,
        CASE WHEN txt IS NULL THEN CAST(made_at AS DATE)
             WHEN regexp_full_match(regexp_replace(txt, '^\\s+|\\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(regexp_replace(txt, '^\\s+|\\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS business_date
      FROM p)
SELECT change_id, kind, business_date,
  CASE WHEN kind <> 'new_purchase' THEN
    CASE WHEN due_time IS NULL THEN CAST(business_date AS TIMESTAMP)
         WHEN regexp_full_match(due_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
         THEN CAST(business_date AS TIMESTAMP) + to_minutes(CAST(substr(due_time, 1, 2) AS INTEGER) * 60
                                                            + CAST(substr(due_time, 4, 2) AS INTEGER)) END
  END AS due_timestamp
FROM d
"""
