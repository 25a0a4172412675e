"""Active customers, duplicates and segments. All customers are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.plans.customers import customer_duplicates, customer_segments, merge_customers
from orderlens.schema import CUSTOMERS
from samples import sample_customers, sample_orders, sample_products


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(rows):
    def key(text):
        text = "".join(c for c in unicodedata.normalize("NFD", text or "") if not unicodedata.category(c).startswith("M"))
        return re.sub(r"\s+", " ", text.lower()).strip()

    folded = [(i, *map(key, rest)) for i, *rest in rows]
    person = {i: i for i, *_ in rows}
    for (a, n1, e1, a1), (b, n2, e2, a2) in itertools.combinations(folded, 2):
        if n1 and n2 and distance(n1, n2) <= 1 and (e1 and e1 == e2 or a1 and a2 and distance(a1, a2) <= 2):
            old, new = max(person[a], person[b]), min(person[a], person[b])
            person = {i: new if p == old else p for i, p in person.items()}
    shared = [p for p in person.values() if list(person.values()).count(p) > 1]
    return sorted((i, p) for i, p in person.items() if p in shared)


def test_duplicates_by_definition(spark):
    rng = random.Random(6)

    def edit(text, times):
        for _ in range(times):
            k = rng.randint(0, len(text))
            text = rng.choice([text[:k] + "x" + text[k:], text[:k] + text[k + 1 :], text[:k] + "é" + text[k + 1 :], text.upper(), text.replace(" ", "  ")])
        return text

    rows = []
    for _ in range(60):
        name, street = "".join(rng.choices("aeiknorst ", k=rng.randint(3, 6))), "".join(rng.choices("0123456789 é", k=rng.choice([1, 6, 9, 14])))
        for _ in range(rng.randint(1, 4)):
            mail, place = rng.choice([None, "", f"{name}@example.invalid"]), rng.choice([None, " ", edit(street, rng.randint(0, 3)), street])
            rows.append((f"C{rng.randint(0, 10**9)}", edit(name, rng.choice([0, 0, 1])), mail, place))
    rows += [("D1", None, "same@example.invalid", "1 Way"), ("D2", None, "same@example.invalid", "1 Way")]
    found = customer_duplicates(spark.createDataFrame(rows, CUSTOMERS).repartition(3))
    expected = plain(rows)
    assert sorted(map(tuple, found.collect())) == expected
    assert len({p for _, p in expected}) > 15 and len(expected) < len(rows) - 20


def test_merged_tables(spark):
    customers, orders = sample_customers(spark), sample_orders(spark)
    ids = sorted(r.customer_id for r in customers.collect())
    persons = spark.createDataFrame([(ids[0], ids[0]), (ids[1], ids[0])], "customer_id string, person_id string")
    kept, moved = merge_customers(customers, orders, persons)
    assert sorted(r.customer_id for r in kept.collect()) == [ids[0], *ids[2:]]
    assert moved.count() == orders.count() and moved.where(F.col("customer_id") == ids[1]).count() == 0


def _orders(spark, rows):
    """rows: customer, days before the last day, lines, price of each."""
    start = np.datetime64("2024-06-30")
    data = [(c, str(start - age), price) for c, age, lines, price in rows for _ in range(lines)]
    orders = spark.createDataFrame(data, "customer_id string, day string, price double")
    return orders.select(
        "customer_id", F.lit("P1").alias("product_id"), F.col("day").cast("date").alias("sale_date"), F.lit("x").alias("region"),
        F.lit(1).alias("quantity"), F.col("price").cast("decimal(10,2)").alias("unit_price"), F.lit(0).cast("decimal(4,2)").alias("discount"),
    )


@pytest.fixture()
def one_product(spark):
    return spark.createDataFrame([("P1", "Lamp", "Home")], "product_id string, product_name string, category string")


def test_segments_are_near_the_optimum(spark, one_product):
    rng = random.Random(2)
    kinds = [(5, 20, 100.0), (40, 6, 30.0), (300, 1, 8.0), (200, 9, 500.0), (900, 2, 60.0)]
    rows = []
    for n in range(300):
        age, lines, price = rng.choice(kinds)
        rows.append((f"C{n:03}", rng.randint(age // 2, age), max(1, lines + rng.randint(-1, 1)), price * rng.uniform(0.8, 1.2)))
    orders = _orders(spark, [("C0", 0, 1, 5.0), *rows])
    customers = spark.createDataFrame([], CUSTOMERS)
    found = customer_segments(orders, one_product, customers).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, customer_segments(orders.repartition(7), one_product, customers).collect()))

    x = np.log1p(np.array([[float(v) for v in r[2:]] for r in found]))
    x = (x - x.mean(0)) / x.std(0)
    cost = lambda segment: sum(((x[segment == s] - x[segment == s].mean(0)) ** 2).sum() for s in np.unique(segment))
    best = np.inf
    generator = np.random.default_rng(5)
    for _ in range(300):
        centres = x[generator.choice(len(x), 5, replace=False)]
        for _ in range(30):
            near = ((x[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([x[near == s].mean(0) if (near == s).any() else centres[s] for s in range(5)])
        best = min(best, cost(near))
    segment = np.array([r.segment for r in found])
    assert cost(segment) <= 1.05 * best
    means = [np.mean([float(r.revenue) for r in found if r.segment == s]) for s in range(1, 6)]
    assert means == sorted(means, reverse=True)


def test_few_different_customers(spark, one_product):
    orders = _orders(spark, [("A", 0, 1, 5.0), ("B", 0, 1, 5.0), ("C", 10, 2, 50.0)])
    found = {r.customer_id: r.segment for r in customer_segments(orders, one_product, spark.createDataFrame([], CUSTOMERS)).collect()}
    assert found == {"A": 2, "B": 2, "C": 1}
    assert customer_segments(orders.limit(0), one_product, spark.createDataFrame([], CUSTOMERS)).collect() == []
