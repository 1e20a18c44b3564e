"""The nightly update: changes applied, ledgers recosted from the stale date, products reported."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as D

from sourdough.plans.nightly import nightly_update

from .golden import AS_OF, golden_tables
from .test_maintenance import changes, line


def test_backdated_recipe_revision_and_purchase(spark):
    # Made-up submissions: a recipe for cake without the unpriced vanilla, a new product and a refused edit.
    feed = changes(
        spark,
        {"kind": "recipe_revision", "made_at": datetime(2024, 1, 5, 8), "product_id": 2, "lines": [line("flour", "100"), line("vanilla", "0")]},
        {"kind": "recipe_revision", "made_at": datetime(2024, 1, 5, 8, 30), "product_id": 2, "lines": [line("flour", "100")]},
        {"kind": "new_product", "made_at": datetime(2024, 1, 6, 9), "product_name": "roll", "price": 50, "lines": [line("sugar", "3")]},
        {"kind": "order_edit", "made_at": datetime(2024, 1, 6, 9), "order_id": 1, "lines": [line("bun", "9")]},
    )
    rows = {r.product_name: r for r in nightly_update(spark, golden_tables(spark).with_tables(change_feed=feed), AS_OF).collect()}
    assert {r.stale_from for r in rows.values()} == {date(2024, 1, 5)}
    assert rows["roll"].product_id == 0 and rows["roll"].price == 50
    # 3 g of sugar at 0.33333 each.
    assert rows["roll"].unit_cost == D("0.99999") and rows["roll"].margin == D("49.00001")
    assert rows["bun"].product_id == 1 and rows["bun"].units_sold == D("6.00")  # the refused edit would have made it 13
    assert rows["cake"].units_sold == D("1.00")
