"""Subtotals of revenue and journeys through categories, on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from orderlens.plans.journeys import category_journeys
from orderlens.plans.subtotals import revenue_subtotals
from samples import sample_orders, sample_products


def test_every_subtotal_is_its_direct_sum(spark):
    orders = sample_orders(spark).withColumn("region", F.when(F.col("order_id") != "s5", F.col("region")))
    found = revenue_subtotals(orders, sample_products(spark)).collect()
    assert len({r.level for r in found}) == 16
    assert len({r[:5] for r in found}) == len(found)
    lines = orders.join(sample_products(spark), "product_id").collect()
    for row in found:
        level = row.level.split(",") if row.level else []
        own = [
            line
            for line in lines
            if all(row[c] == (line.sale_date.replace(day=1) if c == "month" else line[c]) for c in level)
        ]
        revenue = sum((line.quantity * line.unit_price * (1 - line.discount) for line in own), Decimal(0))
        assert (row.orders, row.units, row.revenue) == (len(own), sum(line.quantity for line in own), revenue)
    assert [r.orders for r in found if r.level == "region" and r.region is None] == [1]
    assert revenue_subtotals(orders.limit(0), sample_products(spark)).count() == 0


@pytest.mark.parametrize(("min_customers", "max_steps"), [(1, 4), (3, 3), (2, 1)])
def test_journeys_by_definition(spark, min_customers, max_steps):
    pick = random.Random(3)
    products = [("p0", "A"), ("p1", "B"), ("p2", "C"), ("p3", "A"), ("p4", None)]
    bought = [(pick.choice(["u", "v", "w", "x", "y", None]), pick.choice(products)[0], pick.randrange(5)) for _ in range(45)]
    bought += [("hot", "p0", day) for day in range(200)] + [("v", "unknown", 0)]

    days = defaultdict(set)
    for customer, item, day in bought:
        if customer and dict(products).get(item):
            days[customer].add((day, dict(products)[item]))

    def goes_through(customer, journey):
        day = -1
        for category in journey:
            day = min((d for d, c in days[customer] if c == category and d > day), default=None)
            if day is None:
                return False
        return True

    counts = {j: sum(goes_through(c, j) for c in days) for n in range(1, max_steps + 1) for j in product("ABC", repeat=n)}
    expected = {j: (n, counts[j[:-1]]) for j, n in counts.items() if len(j) > 1 and n >= min_customers}
    rows = [(c, p, dt.date(2024, 1, 1) + dt.timedelta(days=d)) for c, p, d in bought]
    orders = spark.createDataFrame(rows, "customer_id string, product_id string, sale_date date")
    found = category_journeys(orders, spark.createDataFrame(products, "product_id string, category string"), min_customers, max_steps).collect()
    assert len(found) == len(expected)
    assert {tuple(r.journey): (r.customers, r.customers_before) for r in found} == expected
    assert all(r.share == r.customers / r.customers_before for r in found)
