"""Folds over the rows of each product run in many tasks, however few bytes the rows take."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from sourdough.functions.timeparts import ntz
from sourdough.operators import prices

PRODUCTS = 200
MADE = datetime(2025, 3, 1, 10)


def priced(spark):
    changes = spark.range(PRODUCTS).select(
        F.col("id").alias("product_id"), F.lit(30).cast("bigint").alias("price"), ntz(MADE).alias("made_at"),
        F.col("id").alias("change_seq"), F.col("id").alias("change_id"),
    )
    stored = changes.select("product_id", F.lit(20).cast("bigint").alias("price"), ntz(MADE - timedelta(days=1)).alias("effective_timestamp"))
    return prices.price_outcomes(stored, changes).filter(F.col("outcome") == prices.APPENDED)


@pytest.mark.parametrize("fold", [priced])
def test_groups_are_spread_over_tasks(spark, fold):
    held = [r["count"] for r in fold(spark).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == PRODUCTS
    assert max(held) <= PRODUCTS / 4
