"""Monthly publishing, product history and product pairs on small tables made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from orderlens.plans.baskets import products_bought_together, shared_pairs
from orderlens.plans.monthly_reports import monthly_documents, monthly_rankings, monthly_revenue, monthly_sums
from orderlens.plans.product_history import product_history, revenue_as_sold
from orderlens.schema import PRODUCTS
from samples import sample_orders, sample_products


@pytest.mark.parametrize("min_customers", [1, 2, 3])
@pytest.mark.parametrize("large_basket", [2, 5, 200])
def test_pairs_are_complete_whatever_counts_as_a_large_basket(spark, min_customers, large_basket):
    pick = random.Random(5)
    baskets = {f"c{i}": pick.sample(range(12), pick.choice([1, 2, 3, 4, 9, 12])) for i in range(14)}
    expected = Counter(pair for b in baskets.values() for pair in combinations(sorted(f"p{p:02}" for p in b), 2))
    bought = spark.createDataFrame([(c, f"p{p:02}") for c, b in baskets.items() for p in b], "customer_id string, product_id string")
    found = shared_pairs(bought, min_customers, large_basket).collect()
    assert len(found) == len({r[:2] for r in found})
    assert {r[:2]: r[2] for r in found} == {pair: n for pair, n in expected.items() if n >= min_customers}


def test_products_bought_together(spark):
    orders = sample_orders(spark).union(sample_orders(spark).where("order_id = 's2'").withColumn("customer_id", F.lit("buyer-a")))
    # lamp: buyers a and c; desk: a, b and c
    rows = products_bought_together(orders, sample_products(spark)).collect()
    assert [tuple(r) for r in rows] == [("desk", "lamp", 2, 3, 2, 1.0)]
    assert products_bought_together(orders.limit(0), sample_products(spark)).count() == 0


def _delivered(spark, *rows):
    return spark.createDataFrame(
        [(f, n, dt.datetime.fromisoformat(at), p, name, c) for f, n, at, p, name, c in rows],
        "feed_file string, record_no bigint, received_at timestamp, product_id string, product_name string, category string",
    )


def test_product_history_and_revenue_as_sold(spark):
    typed = _delivered(
        spark,
        ("b", 1, "2024-02-01T10:00:00", "lamp", "Reading lamp", "Office"),
        ("a", 1, "2024-03-01T10:00:00", "lamp", "Reading lamp", "Ignored: its path sorts first"),
        ("c", 1, "2024-03-25T23:59:59", "lamp", "Reading lamp", None),
        ("c", 2, "2024-03-25T23:59:59", "mug", "Blue mug", "Kitchen"),
        ("d", 1, "2024-05-01T00:00:00", "new", "New one", "Late"),
    )
    history = product_history(typed, sample_products(spark))
    lamp = history.where("product_id = 'lamp'").orderBy("version").select("version", "category", "first_day", "last_day").collect()
    assert [tuple(r) for r in lamp] == [
        (1, "Lighting", None, dt.date(2024, 1, 31)),
        (2, "Office", dt.date(2024, 2, 1), dt.date(2024, 3, 24)),
        (3, None, dt.date(2024, 3, 25), None),
    ]
    assert history.where("product_id = 'mug'").count() == 1

    early = sample_orders(spark).where("order_id = 's3'").withColumn("product_id", F.lit("new"))  # sold before it was known
    found = {r[0]: r[1:] for r in revenue_as_sold(sample_orders(spark).where("product_id = 'lamp'").union(early), history).collect()}
    assert found == {
        "Lighting": (Decimal("45.0000"), Decimal("0.0000")),
        "Office": (Decimal("25.0000"), Decimal("0.0000")),
        None: (Decimal("0.0000"), Decimal("70.0000")),
        "Late": (Decimal("43.5000"), Decimal("43.5000")),
    }


def test_monthly_documents(spark):
    orders = sample_orders(spark).where("order_id in ('s1', 's4')")
    orders = orders.withColumn("product_id", F.when(F.col("order_id") == "s4", "unknown").otherwise(F.col("product_id")))
    sums, products = monthly_sums(orders), spark.createDataFrame([("lamp", "Reading lamp", None)], PRODUCTS)
    documents = monthly_documents(monthly_revenue(sums, products), monthly_rankings(sums, products)).collect()
    stat = {"product_id": "lamp", "name": "Reading lamp", "category": None, "total_sold": 4, "total_revenue": 45.0}
    assert {(r.month.month, r.report): json.loads(r.document) for r in documents} == {
        (11, "revenue"): {"total_revenue": 45.0, "by_product": {"Reading lamp": 45.0}, "by_region": {"North": 45.0}},
        (11, "products"): {"top_overall": [stat], "top_by_region": {"North": [stat]}},
        (3, "revenue"): {"total_revenue": 0.0},
        (3, "products"): {},
    }
