"""Plan shape: no pairwise joins, filters reach the scan, Python only in the folds."""

from __future__ import annotations

import contextlib
import io
from datetime import date, datetime

import pytest
from sourdough.operators.temporal import in_force

from .conftest import data_root


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def location():
    return f"{data_root()}/sf0.01"


def test_intervals_are_found_before_within_and_after_their_months(spark):
    # Made-up versions of two keys; one is closed, one never was open, facts lie around all their bounds.
    rows = [(1, "a", 1, 3), (1, "b", 3, None), (1, "c", 2, 2), (2, "d", 1, 2), (2, "e", 5, 4)]
    versions = [(k, v, datetime(2024, a, 10), b and datetime(2024, b, 10)) for k, v, a, b in rows]
    intervals = spark.createDataFrame(versions, "k long, version string, start_timestamp timestamp_ntz, end_timestamp timestamp_ntz")
    times = [(k, datetime(2024, month, day)) for k in (1, 2, 3) for month in range(1, 9) for day in (9, 10, 11)]
    found = in_force(spark.createDataFrame(times, "k long, at timestamp_ntz"), intervals, "k", "at")
    expected = [(k, at, v) for k, at in times for i, v, a, b in versions if i == k and a <= at and (b is None or at < b)]
    assert sorted((r.k, r.at, r.version) for r in found.collect()) == sorted(expected)
