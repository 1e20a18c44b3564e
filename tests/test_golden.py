"""Reports on the small hand-checked shop, and edge cases of the rules."""

from __future__ import annotations

from datetime import date, datetime

from sourdough.plans import display

from .golden import AS_OF, golden_tables


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_phones_and_open_days(spark):
    t = golden_tables(spark)
    phones = {r.vendor_id: (r.office_phone, r.mobile_phone) for r in display.format_phones(spark, t).collect()}
    assert phones[2] == ("(02)00000001", "0900-000-001")
    assert phones[3] == ("20000001", None)
    days = {r.vendor_id: (r.open_days, r.label) for r in display.format_open_days(spark, t).collect()}
    assert days[2] == ([0, 2, 4], "星期一、三、五")
    assert days[3] == (None, None)
    is_open = {r.vendor_id: r.is_open for r in display.vendors_open_on(spark, t, date(2024, 1, 5)).collect()}
    assert is_open == {1: None, 2: True, 3: None}
