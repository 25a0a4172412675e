"""Odd prices and days planted in small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlens.plans.deviations import price_deviations, revenue_anomalies
from orderlens.schema import ORDERS, PRODUCTS

MONDAY = dt.date(2024, 1, 1)


def _orders(spark, *rows):
    """(order_id, region, days after the first Monday, quantity, price)"""
    made = [
        (i, "c", "mug", region, None if day is None else MONDAY + dt.timedelta(day), q, None if p is None else Decimal(p), Decimal(0), Decimal(0), "Card", None)
        for i, region, day, q, p in rows
    ]
    return spark.createDataFrame(made, ORDERS)


def test_a_price_change_and_a_single_odd_price(spark):
    orders = _orders(
        spark,
        ("a", "N", 0, 1, "10.00"),
        ("b", "N", 1, 1, "100.00"),  # a slip
        ("c", "N", 1, 1, "10.20"),
        ("d", "N", 1, 1, "10.20"),
        ("e", "N", 4, 1, "12.00"),  # a new price
        ("f", "N", 5, 1, "12.10"),
        ("g", "N", 6, 1, "0.00"),
        ("h", "N", None, 1, "99.00"),
        ("i", "N", 3, 1, None),
    )
    found = {r.order_id: (r.last_price, r.next_price, r.lasted) for r in price_deviations(orders).collect()}
    assert found == {
        "b": (Decimal("10.00"), Decimal("12.00"), False),
        "e": (Decimal("10.20"), Decimal("12.10"), True),
        "g": (Decimal("12.10"), None, None),
    }
    assert price_deviations(orders.limit(0)).collect() == []


def test_planted_days_stand_out_and_weekends_do_not(spark):
    products = spark.createDataFrame([("mug", "Blue mug", "Kitchen")], PRODUCTS)
    rows = []
    for day in range(84):
        usual = 40 if day % 7 == 5 else 10 + day % 3  # Saturdays sell much more
        quantity = {30: 40, 47: 0}.get(day, usual)
        if quantity:
            rows.append((f"n{day}", "North", day, quantity, "1.00"))
        if day % 20 == 0:
            rows.append((f"s{day}", None, day, 500, "1.00"))  # too few days to have a usual revenue
    found = revenue_anomalies(_orders(spark, *rows), products).collect()
    assert {(r.region, (r.sale_date - MONDAY).days, r.score > 0) for r in found} == {("North", 30, True), ("North", 47, False)}
    assert revenue_anomalies(_orders(spark, *rows).limit(0), products).collect() == []
