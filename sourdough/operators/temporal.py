"""Joins against history tables: as-of, interval and latest-version lookups.

PySpark has no as-of join, and a range condition on a plain key makes every
fact row test every version of its key.  ``asof_join`` turns the history into
validity intervals, copies each interval into one bucket per calendar month it
covers, and equi-joins facts on (key, month) with a range residual, so a fact
meets at most one month's versions however long the history grows.  The join
key includes the month, which also spreads a hot key over tasks.

Spark picks the join by size: histories of catalogue size are broadcast, larger
ones are shuffled with skewed keys split at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month(c: Column) -> Column:
    return F.trunc(F.to_date(c), "month")


def validity_intervals(history: DataFrame, key: str, valid_from: str) -> DataFrame:
    """Add ``_valid_to``: the next version's start for the same key (NULL for the last)."""
    w = Window.partitionBy(key).orderBy(valid_from)
    return history.withColumn("_valid_to", F.lead(valid_from).over(w))


def asof_join(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    at: str,
    valid_from: str,
    values: Sequence[str],
    *,
    strict: bool = False,
    fallback_earliest: bool = True,
    how: str = "left",
    prefix: str = "",
) -> DataFrame:
    """Attach to each fact the history version in force at ``facts[at]``.

    The version is the one with the greatest ``valid_from <= at`` (``< at`` when
    ``strict``; strict lookups are on dates).  With ``fallback_earliest`` a fact
    older than every version takes the earliest one.  ``values`` and the
    matched ``valid_from`` are added, renamed with ``prefix``; a fact whose key
    has no history gets NULLs (``how='left'``) or is dropped (``'inner'``).
    History keys must be unique per ``valid_from``.
    """
    hist_is_date = dict(history.dtypes)[valid_from] == "date"
    fact_is_date = dict(facts.dtypes)[at] == "date"

    versions = validity_intervals(
        history.select(key, valid_from, *values).filter(F.col(valid_from).isNotNull()),
        key,
        valid_from,
    )
    first = _month(F.col(valid_from))
    last = F.coalesce(_month(F.col("_valid_to")), first)
    months = F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    buckets = versions.withColumn("_bucket", F.explode(months)).select(
        F.col(key).alias("_bkey"),
        "_bucket",
        F.col(valid_from).alias("_vfrom"),
        "_valid_to",
        *[F.col(v).alias(f"_v_{v}") for v in values],
    )
    bounds = history.groupBy(key).agg(
        F.min(valid_from).alias("_first"), F.max(valid_from).alias("_last")
    )

    probe = F.col(at)
    if strict:
        probe = F.date_sub(probe, 1) if fact_is_date else probe - F.expr("INTERVAL 1 SECOND")
    if hist_is_date and not fact_is_date:
        probe = F.to_date(probe)
    if fallback_earliest:
        probe = F.greatest(probe, F.col("_first"))
    probe = F.least(probe, F.col("_last"))

    probed = (
        facts.join(bounds, key, "left")
        .withColumn("_probe", probe)
        .withColumn("_pbucket", _month(F.col("_probe")))
        .drop("_first", "_last")
    )
    cond = [
        probed[key] == F.col("_bkey"),
        F.col("_pbucket") == F.col("_bucket"),
        F.col("_vfrom") <= F.col("_probe"),
        F.col("_valid_to").isNull() | (F.col("_probe") < F.col("_valid_to")),
    ]
    joined = probed.join(buckets, cond, how)
    renamed = [F.col(f"_v_{v}").alias(f"{prefix}{v}") for v in values]
    return joined.select(
        *[probed[c] for c in facts.columns],
        *renamed,
        F.col("_vfrom").alias(f"{prefix}{valid_from}"),
    )


def in_force(
    facts: DataFrame,
    intervals: DataFrame,
    key: str,
    at: str,
    start: str = "start_timestamp",
    end: str = "end_timestamp",
    how: str = "inner",
) -> DataFrame:
    """Join each fact to the interval rows of its key valid at ``at``: [start, end).

    Like ``asof_join`` it copies each interval into the months it covers, so a fact meets one month's versions only. An
    open interval ends with the last month in which anything of its key begins or ends, and later facts look there.
    """
    bound = F.coalesce(end, start)
    iv = intervals.filter(F.col(start).isNotNull()).withColumn("_last", F.max(bound).over(Window.partitionBy(key)))
    first, last = _month(F.col(start)), _month(F.coalesce(end, "_last"))
    months = F.sequence(first, F.greatest(first, last), F.expr("INTERVAL 1 MONTH"))
    iv = iv.withColumn("_bucket", F.explode(months)).drop("_last").withColumnRenamed(key, "_ikey")
    ends = intervals.groupBy(F.col(key).alias("_ekey")).agg(_month(F.max(bound)).alias("_end"))
    probed = facts.join(ends, facts[key] == F.col("_ekey"), how).withColumn("_pbucket", F.least(_month(F.col(at)), "_end")).drop("_ekey", "_end")
    cond = [
        probed[key] == iv["_ikey"],
        F.col("_pbucket") == F.col("_bucket"),
        iv[start] <= probed[at],
        iv[end].isNull() | (probed[at] < iv[end]),
    ]
    return probed.join(iv, cond, how).drop("_ikey", "_bucket", "_pbucket")


def latest_by(
    history: DataFrame, key: str, order: str, values: Sequence[str], upto: Column | None = None
) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order``.

    ``upto`` optionally filters the history first (for example ``cost_date <=
    today``).  Partial aggregation runs before the shuffle, so a hot key costs
    one row per task.
    """
    h = history if upto is None else history.filter(upto)
    best = F.max_by(F.struct(F.col(order), *[F.col(v) for v in values]), F.col(order))
    return h.groupBy(key).agg(best.alias("_best")).select(
        key, F.col(f"_best.{order}").alias(order), *[F.col(f"_best.{v}").alias(v) for v in values]
    )
