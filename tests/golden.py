"""A small hand-checked shop: two products, four materials, seven orders.

All rows are made up for the tests.  Dates are January 2024; the reporting
instant is 2024-01-06 10:00.  Materials: 1 flour, 2 sugar, 3 vanilla (never
bought), 4 salt (never referenced).  Products: 1 bun, 2 cake.
"""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

from sourdough.sources.tables import ShopTables, frame

AS_OF = datetime(2024, 1, 6, 10, 0)
TODAY = AS_OF.date()
DONE, PREP, CANCEL = "已完成", "準備中", "已取消"


def ts(day: int, hour: int = 0, minute: int = 0) -> datetime:
    return datetime(2024, 1, day, hour, minute)


def d(day: int) -> date:
    return date(2024, 1, day)


# Material ledger after one replay (consecutive equal rows dropped).
LEDGER = [
    (1, d(1), D("1000.00"), D("100.00"), D("0.10000")),
    (1, d(2), D("800.00"), D("80.00"), D("0.10000")),
    (1, d(3), D("1800.00"), D("280.00"), D("0.15556")),
    (1, d(4), D("1500.00"), D("250.00"), D("0.16667")),
    (1, d(5), D("1380.00"), D("231.33"), D("0.16763")),
    (1, d(6), D("1180.00"), D("198.00"), D("0.16780")),
    (2, d(1), D("300.00"), D("100.00"), D("0.33333")),
    (2, d(2), D("280.00"), D("93.33"), D("0.33333")),
    (2, d(4), D("250.00"), D("83.33"), D("0.33333")),
    (2, d(5), D("240.00"), D("80.00"), D("0.33333")),
]

# Bun's product cost history when costed at the end of each day.
BUN_COSTS = [(d(1), D("13.33330")), (d(3), D("18.88930")), (d(4), D("23.33370")), (d(5), D("23.44890")), (d(6), D("23.46930"))]


def golden_tables(spark, with_ledgers: bool = True) -> ShopTables:
    rows = {
        "uom": [(1, "未定"), (2, "g"), (3, "粒"), (4, "個")],
        "products": [(1, "bun", 4), (2, "cake", 4)],
        "product_prices": [(1, 30, ts(2, 9)), (1, 35, ts(4, 12)), (2, 200, ts(1))],
        "materials": [(1, "flour", 2), (2, "sugar", 2), (3, "vanilla", 2), (4, "salt", 2)],
        "recipes": [
            (1, 1, D("100.00"), ts(1), ts(4, 12)),
            (1, 1, D("120.00"), ts(4, 12), None),
            (1, 2, D("10.00"), ts(1), None),
            (2, 1, D("200.00"), ts(1), None),
            (2, 3, D("5.00"), ts(1), None),
        ],
        "purveyors": [
            (1, "（未指定）", None, None, None, None, None, None, None, None),
            (2, "Mill Trading", "0200000001", "0900000001", None, None, None, None, "星期五,星期一,星期三", None),
            (3, "Sugar House", "20000001", None, None, None, None, None, None, None),
        ],
        "purchases": [(1, 2, d(1), ts(1, 8)), (2, 2, d(3), ts(3, 8))],
        "purchase_details": [
            (1, 1, D("1000.00"), 100),
            (1, 2, D("300.00"), 100),
            (2, 1, D("1000.00"), 200),
        ],
        "shop_orders": [
            (1, 1, 60, ts(1, 10), None, DONE, True, None),
            (2, 1, 90, ts(3, 10), None, DONE, True, None),
            (3, 1, 35, ts(4, 12), None, DONE, True, None),
            (4, 1, 175, ts(4, 15), None, CANCEL, True, None),
            (5, 1, 200, ts(5, 9), None, DONE, True, None),
            (6, 1, 35, ts(6, 8), None, PREP, True, None),
            (7, 1, 140, ts(5, 11), ts(7, 9), PREP, False, None),
        ],
        "order_details": [
            (1, 1, D("2.00")),
            (2, 1, D("3.00")),
            (3, 1, D("1.00")),
            (4, 1, D("5.00")),
            (5, 2, D("1.00")),
            (6, 1, D("1.00")),
            (7, 1, D("4.00")),
        ],
        "material_costs": [(*r, datetime.combine(r[1], datetime.min.time())) for r in LEDGER] if with_ledgers else [],
        "product_costs": [(1, day, c, datetime.combine(day, datetime.min.time())) for day, c in BUN_COSTS]
        if with_ledgers
        else [],
        "change_feed": [],
    }
    return ShopTables(spark, None, {name: frame(spark, r, name) for name, r in rows.items()})
