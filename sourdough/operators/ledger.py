"""The moving-average material cost ledger as one grouped fold.

Each day's unit cost depends on earlier unit costs (usage is priced at the
ledger cost before the order), so no running-sum window can produce it.
Materials are independent, though, so the recurrence runs per material:

1. Spark totals purchases and recipe usage per (material, day).
2. One shuffle groups those totals by material; a group holds at most a few
   rows per calendar day however many orders there are.
3. ``fold_material`` walks the days in order with exact scaled integers and
   emits ledger rows and the days skipped because stock is exactly zero or the
   unit cost overflows.

The daily rule, for material m and day T, with L the ledger so far:

* PQ, PC: purchased quantity and spend of purchases dated <= T.
* UQ, UC: usage of completed orders dated before T, each order priced at m's
  ledger row with the greatest date before the order date, else m's earliest
  row.  While m has no ledger row at all, usage counts for nothing.
* q = PQ - UQ, v = PC - UC, c = round5(v / q), half away from zero.
* A row (T, round2(q), round2(v), c) is written when m has a purchase dated
  <= T, q != 0, c fits decimal(10,5), and the rounded values differ from m's
  latest earlier row (or there is none).

Between days where a purchase lands or usage enters, nothing changes, so the
fold only evaluates those days and reports skipped days as ranges.

For every month that begins during a replay, the fold also returns its state:
the exact stock and value of all purchases and usage before that month, and the
usage still waiting for a first ledger row. A later replay starts from such a
state and needs no older purchase or order.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterable, Iterator
from datetime import date, timedelta
from decimal import Context, Decimal
from itertools import islice, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .folds import fold_groups

# Scales of the exact integer arithmetic.
QTY_SCALE = 10**4  # purchase quantities (2 dp) times recipe quantities (2 dp)
VALUE_SCALE = 10**9  # used quantity (4 dp) times unit cost (5 dp)
COST_SCALE = 10**5
COST_LIMIT = 10**10  # decimal(10,5) holds |cost| < 100000
EXACT = Context(prec=38)

FOLD_COLUMNS = ("material_id", "kind", "day", "quantity", "amount", "unit_cost", "lines")
FOLD_OUTPUT = (
    "material_id bigint, kind string, cost_date date, last_date date, "
    "stocked_quantity decimal(18,2), stocked_cost decimal(18,2), cost_per_unit decimal(10,5), "
    "exact_quantity decimal(38,4), exact_value decimal(38,9)"
)

PURCHASE, USAGE, STORED, START = "purchase", "usage", "stored", "start"
LEDGER, ZERO_STOCK, COST_OVERFLOW = "ledger", "zero_stock", "cost_overflow"
#: Kinds of state rows: stock and value at the start of a month, the same without any purchase, and usage that no
#: ledger row has priced yet.
STOCK, UNBOUGHT, WAITING = STATES = "stock", "unbought", "waiting"
STATE_COLUMNS = ("material_id", "kind", "cost_date", "exact_quantity", "exact_value")


def _half_away(numerator: int, denominator: int) -> int:
    """numerator / denominator rounded half away from zero (denominator != 0)."""
    sign = -1 if (numerator < 0) != (denominator < 0) else 1
    n, d = abs(numerator), abs(denominator)
    return sign * ((2 * n + d) // (2 * d))


def _scaled(value: Decimal | None, scale: int) -> int:
    return 0 if value is None else int(Decimal(value).scaleb(len(str(scale)) - 1, EXACT))


def fold_material(
    purchases: list[tuple[date, int, int, int]],
    usage: list[tuple[date, int]],
    stored: list[tuple[date, int, int, int]],
    start: date,
    today: date,
    opening: tuple[int, int, int] = (0, 0, 0),
) -> Iterator[tuple[str, date, date, int, int, int]]:
    """Replay one material's ledger for days ``start..today``.

    ``purchases``: (day, quantity x 1e4, spend x 1e9, line count), ``usage``:
    (day, used quantity x 1e4), ``stored``: ledger rows kept from before
    ``start`` as (day, quantity x 1e2, value x 1e2, cost x 1e5).  All sorted by
    day.  Yields (kind, day, last_day, quantity x 1e2, value x 1e2, cost x 1e5);
    skip kinds cover every day from ``day`` to ``last_day``.  State kinds give the
    exact quantity x 1e4 and value x 1e9 at the start of ``day``.  ``opening`` is
    such a state (with 1 if anything was bought), in place of all purchases and
    usage before it.
    """
    row_days = [r[0] for r in stored]
    row_costs = [r[3] for r in stored]
    latest = stored[-1][1:] if stored else None

    def price(day: date) -> int:
        i = bisect.bisect_left(row_days, day)  # rows strictly before ``day``
        return row_costs[i - 1] if i > 0 else row_costs[0]

    events = {start}
    events.update(d for d, *_ in purchases if start < d <= today)
    events.update(u + timedelta(days=1) for u, _ in usage if start < u + timedelta(days=1) <= today)
    pending = sorted(events)

    pq, pc, n_lines = opening
    uq = uc = p_i = u_i = 0
    months = month_starts(start + timedelta(days=1), today + timedelta(days=1))

    def states(before: date) -> Iterator[tuple[str, date, date, int, int, int]]:
        while months and months[0] <= before:
            month = months.pop(0)
            since = list(takewhile(lambda entry: entry[0] < month, islice(usage, u_i, None)))
            used = sum(q for _, q in since)
            kind = STOCK if n_lines else UNBOUGHT
            if row_days:
                yield kind, month, month, pq - uq - used, pc - uc - sum(q * price(u) for u, q in since), 0
            else:
                yield kind, month, month, pq, pc, 0
                yield WAITING, month, month, used, 0, 0

    done: set[date] = set()
    while pending:
        day = pending.pop(0)
        if day in done:
            continue
        done.add(day)
        yield from states(day)
        while p_i < len(purchases) and purchases[p_i][0] <= day:
            _, q, v, n = purchases[p_i]
            pq, pc, n_lines = pq + q, pc + v, n_lines + n
            p_i += 1
        if row_days:
            while u_i < len(usage) and usage[u_i][0] < day:
                u_day, q = usage[u_i]
                uq += q
                uc += q * price(u_day)
                u_i += 1
        next_day = pending[0] if pending else today + timedelta(days=1)
        if n_lines == 0:
            continue
        q, v = pq - uq, pc - uc
        if q == 0:
            yield ZERO_STOCK, day, next_day - timedelta(days=1), 0, 0, 0
            continue
        cost = _half_away(v, q)
        if abs(cost) >= COST_LIMIT:
            yield COST_OVERFLOW, day, next_day - timedelta(days=1), 0, 0, 0
            continue
        values = (_half_away(q, 100), _half_away(v, 10**7), cost)
        if latest is None or values != latest:
            first_row = not row_days
            row_days.append(day)
            row_costs.append(cost)
            latest = values
            yield LEDGER, day, day, *values
            if first_row and day < today:
                follow = day + timedelta(days=1)
                if follow not in done and follow not in pending:
                    bisect.insort(pending, follow)
    yield from states(today + timedelta(days=1))


def month_starts(first: date, last: date) -> list[date]:
    """First days of months from ``first`` to ``last``."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [d for d in (date(m // 12, m % 12 + 1, 1) for m in months) if first <= d <= last]


def ledger_fold(start: date, today: date):
    """The function folding one material's daily totals, which come in order of their days."""

    def run(totals: Iterable[tuple]) -> Iterator[tuple]:
        purchases, usage, stored, first_day, opening = [], [], [], start, (0, 0, 0)
        for material, kind, day, qty, amount, cost, lines in totals:
            if kind == PURCHASE:
                purchases.append((day, _scaled(qty, QTY_SCALE), _scaled(amount, VALUE_SCALE), int(lines)))
            elif kind == USAGE:
                usage.append((day, _scaled(qty, QTY_SCALE)))
            elif kind == START:
                first_day = day
            elif kind in (STOCK, UNBOUGHT):
                opening = _scaled(qty, QTY_SCALE), _scaled(amount, VALUE_SCALE), int(kind == STOCK)
            elif kind == WAITING:
                usage.insert(0, (day - timedelta(days=1), _scaled(qty, QTY_SCALE)))
            else:
                stored.append((day, _scaled(qty, 100), _scaled(amount, 100), _scaled(cost, COST_SCALE)))
        for kind, first, last, q, v, c in fold_material(purchases, usage, stored, first_day, today, opening):
            if kind in STATES:
                yield material, kind, first, last, None, None, None, Decimal(q).scaleb(-4, EXACT), Decimal(v).scaleb(-9, EXACT)
            else:
                yield material, kind, first, last, Decimal(q).scaleb(-2), Decimal(v).scaleb(-2), Decimal(c).scaleb(-5), None, None

    return run


def fold_inputs(
    purchases_daily: DataFrame, usage_daily: DataFrame, stored: DataFrame | None, states: DataFrame | None = None
) -> DataFrame:
    """Union the per-(material, day) totals, kept ledger rows and states of one month into fold input rows."""
    parts = [
        purchases_daily.select(
            "material_id",
            F.lit(PURCHASE).alias("kind"),
            F.col("day"),
            F.col("quantity").cast("decimal(38,4)"),
            F.col("amount").cast("decimal(38,9)"),
            F.lit(None).cast("decimal(10,5)").alias("unit_cost"),
            F.col("lines").cast("bigint"),
        ),
        usage_daily.select(
            "material_id",
            F.lit(USAGE).alias("kind"),
            F.col("day"),
            F.col("quantity").cast("decimal(38,4)"),
            F.lit(None).cast("decimal(38,9)").alias("amount"),
            F.lit(None).cast("decimal(10,5)").alias("unit_cost"),
            F.lit(0).cast("bigint").alias("lines"),
        ),
    ]
    if stored is not None:
        parts.append(
            stored.select(
                "material_id",
                F.lit(STORED).alias("kind"),
                F.col("cost_date").alias("day"),
                F.col("stocked_quantity").cast("decimal(38,4)").alias("quantity"),
                F.col("stocked_cost").cast("decimal(38,9)").alias("amount"),
                F.col("cost_per_unit").alias("unit_cost"),
                F.lit(0).cast("bigint").alias("lines"),
            )
        )
    if states is not None:
        parts.append(
            states.select(
                "material_id",
                "kind",
                F.col("cost_date").alias("day"),
                F.col("exact_quantity").alias("quantity"),
                F.col("exact_value").alias("amount"),
                F.lit(None).cast("decimal(10,5)").alias("unit_cost"),
                F.lit(0).cast("bigint").alias("lines"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_fold(inputs: DataFrame, start: date, today: date) -> DataFrame:
    """Group the fold inputs by material and replay each material's ledger.

    A row of kind ``START`` gives its material a first day of its own.
    """
    return fold_groups(inputs.select(*FOLD_COLUMNS), "material_id", ("day",), ledger_fold(start, today), FOLD_OUTPUT)
