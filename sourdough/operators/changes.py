"""Change feed handling: dedupe, line explode, name resolution, winners, new ids.

A change is one edit made in the shop's forms.  Redelivered changes are exact
copies sharing a ``change_id``; ``made_at`` (then ``change_seq``) orders them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import truncate_second
from .ordering import global_position

ORDER_KINDS = ("new_order", "new_preorder", "order_edit")
MATERIAL_LINE_KINDS = ("new_purchase", "purchase_edit", "new_product", "recipe_revision")


def distinct_changes(feed: DataFrame, kinds: Sequence[str] | None = None) -> DataFrame:
    """One row per change_id, optionally of some kinds only."""
    if kinds is not None:
        feed = feed.filter(F.col("kind").isin(list(kinds)))
    return feed.dropDuplicates(["change_id"])


def change_lines(changes: DataFrame, *keep: str) -> DataFrame:
    """One row per lines element, numbered from 1 in array order (NULL lines give none)."""
    return changes.select(
        "change_id", "kind", *keep, F.posexplode("lines").alias("_pos", "_line")
    ).select(
        "change_id",
        "kind",
        *keep,
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        F.col("_line.item_name").alias("item_name"),
        F.col("_line.quantity").alias("quantity"),
        F.col("_line.amount").alias("amount"),
    )


def resolve(lines: DataFrame, names: DataFrame, name_col: str, id_col: str, as_col: str = "resolved_id") -> DataFrame:
    """Attach the id whose name equals ``item_name`` exactly; NULL when none does."""
    lookup = names.select(F.col(name_col).alias("_name"), F.col(id_col).alias(as_col))
    return lines.join(lookup, lines["item_name"] == lookup["_name"], "left").drop("_name")


def latest_change(changes: DataFrame, key: str) -> DataFrame:
    """Per ``key``, the change with the greatest (made_at, change_seq); ties by change_id."""
    order = F.struct("made_at", "change_seq", "change_id")
    best = changes.groupBy(key).agg(F.max(order).alias("_best"))
    return changes.join(
        best.select(key, F.col("_best.change_id").alias("change_id")), [key, "change_id"], "left_semi"
    )


def made_second(col: str = "made_at") -> Column:
    return truncate_second(F.col(col))


def next_ids(df: DataFrame, top: int, new_col: str, order: Sequence[Column]) -> DataFrame:
    """Give each row a new id above ``top``, following ``order``."""
    numbered = global_position(df, order, "_n")
    return numbered.withColumn(new_col, (F.lit(top) + F.col("_n")).cast("bigint")).drop("_n")


def empty_or_null(col: Column) -> Column:
    return col.isNull() | (col == F.lit(""))


def no_lines() -> Column:
    return F.col("lines").isNull() | (F.size("lines") == 0)
