"""The ledger fold equals the day-by-day rule on random small histories."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from sourdough.operators.ledger import LEDGER, STATES, STOCK, WAITING, fold_material

from .ledger_model import model_ledger

START = date(2024, 1, 1)
DAYS = 12

purchase = st.tuples(st.integers(0, DAYS - 1), st.integers(1, 6), st.integers(0, 40))
use = st.tuples(st.integers(0, DAYS - 1), st.integers(1, 4))


@settings(max_examples=150, deadline=None)
@given(st.lists(purchase, min_size=1, max_size=6), st.lists(use, max_size=10), st.integers(0, 3))
def test_fold_equals_daily_rule(purchases, usage, start_offset):
    start = START + timedelta(days=start_offset)
    today = START + timedelta(days=DAYS - 1)
    buys = pd.DataFrame(
        [(1, START + timedelta(days=d), Decimal(q), p) for d, q, p in purchases],
        columns=["material_id", "purchase_date", "quantity", "price_total"],
    )
    used = pd.DataFrame(
        [(1, START + timedelta(days=d), Decimal(q)) for d, q in usage],
        columns=["material_id", "order_date", "used"],
    )
    rows, skips = model_ledger(buys, used, start, today)

    per_day: dict[date, list[int]] = {}
    for d, q, p in purchases:
        acc = per_day.setdefault(START + timedelta(days=d), [0, 0, 0])
        acc[0] += q * 10**4
        acc[1] += p * 10**9
        acc[2] += 1
    use_day: dict[date, int] = {}
    for d, q in usage:
        key = START + timedelta(days=d)
        use_day[key] = use_day.get(key, 0) + q * 10**4
    folded = list(
        fold_material(
            sorted((d, *v) for d, v in per_day.items()), sorted(use_day.items()), [], start, today
        )
    )
    got_rows = [
        (1, day, Decimal(q).scaleb(-2), Decimal(v).scaleb(-2), Decimal(c).scaleb(-5))
        for kind, day, _, q, v, c in folded
        if kind == LEDGER
    ]
    got_skips = sorted(
        (1, first + timedelta(days=i), kind)
        for kind, first, last, *_ in folded
        if kind != LEDGER and kind not in STATES
        for i in range((last - first).days + 1)
    )
    assert got_rows == rows
    assert got_skips == sorted(skips)


@settings(max_examples=300, deadline=None)
@given(st.lists(purchase, max_size=6), st.lists(use, max_size=10), st.lists(use, max_size=2), st.integers(6, DAYS - 1))
def test_a_saved_state_stands_for_all_older_days(purchases, usage, kept, resumed):
    """Days run from 26 January, so that the state of 1 February is on the sixth; ``kept`` are made-up older ledger rows."""
    first, month = date(2024, 1, 26), date(2024, 2, 1)
    start, today = first + timedelta(days=resumed), first + timedelta(days=DAYS - 1)
    buys = sorted((first + timedelta(days=d), q * 10**4, p * 10**9, 1) for d, q, p in purchases)
    used = sorted((first + timedelta(days=d), q * 10**4) for d, q in usage)
    old = sorted({first - timedelta(days=d + 1): (100, 100, c * 10**4) for d, c in kept}.items())
    old = [(day, *values) for day, values in old]
    whole = list(fold_material(buys, used, old, first, today))
    stored = old + [(day, *values) for kind, day, _, *values in whole if kind == LEDGER and day < start]

    states = {kind: values for kind, day, _, *values in whole if kind in STATES and day == month}
    waiting = [(month - timedelta(days=1), states.pop(WAITING)[0])] if WAITING in states else []
    ((kind, (quantity, value, _)),) = states.items()
    recent = [b for b in buys if b[0] >= month], waiting + [u for u in used if u[0] >= month]
    resumed_rows = list(fold_material(*recent, stored, start, today, (quantity, value, int(kind == STOCK))))
    assert resumed_rows == list(fold_material(buys, used, stored, start, today))
