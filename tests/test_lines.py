"""Lines are counted once, in partitions of bounded size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sourdough.operators import lines


@pytest.mark.parametrize(
    ("distinct", "document", "item"),
    [(lines.distinct_order_lines, "order_id", "product_id"), (lines.distinct_purchase_lines, "purchase_id", "material_id")],
)
def test_no_task_holds_many_more_lines_than_planned(spark, monkeypatch, distinct, document, item):
    monkeypatch.setattr(lines, "LINES_PER_TASK", 100)
    rows = spark.range(10_000).select((F.col("id") % 5_000).alias(document), F.lit(1).alias(item), F.lit(2).alias("quantity"))
    held = [r["count"] for r in distinct(rows).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 5_000
    assert max(held) <= 100
