"""Choosing the join by the measured size of its smaller side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of a side that may be sent to every executor.
BROADCAST_BYTES = 32 << 20


def sent_if_small(frame: DataFrame, row_bytes: Column, limit: int = BROADCAST_BYTES) -> DataFrame:
    """A stored ``frame``, marked for broadcast if its rows add up to at most ``limit`` bytes."""
    size = frame.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(frame) if size <= limit else frame
