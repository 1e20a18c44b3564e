"""Decides which price changes of a product become price rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import truncate_second
from .folds import fold_groups

APPENDED = "appended"
UNCHANGED = "unchanged"
TIME_TAKEN = "price_time_taken"
_ORDER = ("effective_timestamp", "submitted", "made_at", "change_seq", "change_id")
_SCHEMA = "change_id bigint, product_id bigint, price bigint, effective_timestamp timestamp_ntz, outcome string"


def price_outcomes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """The outcome of every valid price change, in the order in which the changes were made.

    A change is appended when its price differs from the one in force at its
    second.  Where that second already has a price row, a differing change has
    its time taken.  Each decision depends on the ones before, so a product's
    prices are walked in order; products are independent.
    """
    made = changes.select(
        "product_id",
        "price",
        truncate_second(F.col("made_at")).alias("effective_timestamp"),
        F.lit(True).alias("submitted"),
        "made_at",
        "change_seq",
        "change_id",
    )
    rows = stored.join(changes.select("product_id").distinct(), "product_id", "left_semi").select(
        "product_id",
        "price",
        "effective_timestamp",
        F.lit(False).alias("submitted"),
        F.col("effective_timestamp").alias("made_at"),
        F.lit(0).cast("bigint").alias("change_seq"),
        F.lit(0).cast("bigint").alias("change_id"),
    )
    return fold_groups(rows.unionByName(made), "product_id", _ORDER, _outcomes, _SCHEMA)


def _outcomes(ordered: Iterable[tuple]) -> Iterator[tuple]:
    in_force = since = None
    for row in ordered:
        if not row.submitted:
            in_force, since = row.price, row.effective_timestamp
            continue
        outcome = UNCHANGED if row.price == in_force else TIME_TAKEN if row.effective_timestamp == since else APPENDED
        if outcome == APPENDED:
            in_force, since = row.price, row.effective_timestamp
        yield row.change_id, row.product_id, row.price, row.effective_timestamp, outcome
