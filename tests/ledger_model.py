"""A literal, day-by-day model of the material cost rule, for checking the fold.

It evaluates every material on every day from ``start`` to ``today`` with
Python ``Decimal`` sums over all purchases and all usage, exactly as the rule
reads; it is slow on purpose and shares no code with the library.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pandas as pd

COMPLETED = "已完成"


def usage_lines(location: str) -> pd.DataFrame:
    """(material_id, order_date, used) for completed orders, from the raw Parquet files."""
    lines = pd.read_parquet(f"{location}/order_details.parquet").drop_duplicates(["order_id", "product_id"])
    orders = pd.read_parquet(f"{location}/shop_orders.parquet")
    recipes = pd.read_parquet(f"{location}/recipes.parquet")
    done = orders[orders["order_status"] == COMPLETED][["order_id", "order_timestamp"]]
    joined = lines.merge(done, on="order_id").merge(recipes, on="product_id", suffixes=("", "_r"))
    ts = joined["order_timestamp"]
    in_force = (joined["start_timestamp"] <= ts) & (joined["end_timestamp"].isna() | (ts < joined["end_timestamp"]))
    joined = joined[in_force]
    return pd.DataFrame(
        {
            "material_id": joined["material_id"].astype(int),
            "order_date": joined["order_timestamp"].dt.date,
            "used": [Decimal(a) * Decimal(b) for a, b in zip(joined["quantity"], joined["quantity_r"])],
        }
    )


def purchase_lines(location: str) -> pd.DataFrame:
    lines = pd.read_parquet(f"{location}/purchase_details.parquet").drop_duplicates(["purchase_id", "material_id"])
    heads = pd.read_parquet(f"{location}/purchases.parquet")[["purchase_id", "purchase_date"]]
    return lines.merge(heads, on="purchase_id")


def model_ledger(purchases: pd.DataFrame, usage: pd.DataFrame, start: date, today: date):
    """Rows (material_id, cost_date, q2, v2, c) and skips (material_id, day, reason)."""
    buys = defaultdict(list)
    for m, d, q, p in zip(purchases["material_id"], purchases["purchase_date"], purchases["quantity"], purchases["price_total"]):
        buys[int(m)].append((d, Decimal(q), int(p)))
    uses = defaultdict(lambda: defaultdict(Decimal))
    for m, d, u in zip(usage["material_id"], usage["order_date"], usage["used"]):
        uses[int(m)][d] += u
    ledger = defaultdict(list)
    row_days = defaultdict(list)
    rows, skips = [], []
    day = start
    while day <= today:
        for m in sorted(buys):
            bought = [(q, p) for d, q, p in buys[m] if d <= day]
            if not bought:
                continue
            pq = sum(q for q, _ in bought)
            pc = sum(p for _, p in bought)
            uq = uc = Decimal(0)
            if ledger[m]:
                for u_day, used in uses[m].items():
                    if u_day >= day:
                        continue
                    i = bisect.bisect_left(row_days[m], u_day)
                    cost = ledger[m][i - 1][3] if i > 0 else ledger[m][0][3]
                    uq += used
                    uc += used * cost
            q, v = pq - uq, pc - uc
            if q == 0:
                skips.append((m, day, "zero_stock"))
                continue
            with localcontext() as ctx:
                ctx.prec = 60
                c = (v / q).quantize(Decimal("0.00001"), rounding=ROUND_HALF_UP)
            if abs(c) >= 100000:
                skips.append((m, day, "cost_overflow"))
                continue
            q2 = q.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            v2 = v.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            if not ledger[m] or ledger[m][-1][1:] != (q2, v2, c):
                ledger[m].append((day, q2, v2, c))
                row_days[m].append(day)
                rows.append((m, day, q2, v2, c))
        day += timedelta(days=1)
    return rows, skips
