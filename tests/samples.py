"""Small tables built in the tests; every row is made up for them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlens.schema import CUSTOMERS, FEED_FIELDS, FEED_FILES, FEED_LINES, ORDERS, PRODUCTS

CREATED = dt.datetime(2024, 6, 1, 0, 0, 0)

SAMPLE_ORDERS = [
    # order, product, customer, region, date, qty, price, discount
    ("s1", "lamp", "buyer-a", "North", dt.date(2023, 11, 6), 4, "12.50", "0.10"),
    ("s2", "desk", "buyer-b", "South", dt.date(2024, 1, 17), 1, "240.00", "0.25"),
    ("s3", "mug", "buyer-a", "East", dt.date(2024, 2, 9), 6, "7.25", "0.00"),
    ("s4", "lamp", "buyer-c", "West", dt.date(2024, 3, 21), 2, "12.50", "0.00"),
    ("s5", "chair", "buyer-b", "North", dt.date(2024, 4, 2), 2, "85.00", "0.15"),
    ("s6", "desk", "buyer-c", "Northern", dt.date(2024, 5, 30), 5, "240.00", "0.05"),
]

SAMPLE_PRODUCTS = [
    ("lamp", "Reading lamp", "Lighting"),
    ("desk", "Oak desk", "Furniture"),
    ("mug", "Blue mug", "Kitchen"),
    ("chair", "Oak chair", "Furniture"),
]

SAMPLE_CUSTOMERS = [
    ("buyer-a", "Made-up Customer A", "a@example.invalid", "1 Test Way, Town"),
    ("buyer-b", "Made-up Customer B", "b@example.invalid", "2 Test Way, Town"),
    ("buyer-c", "Made-up Customer C", "c@example.invalid", "3 Test Way, Town"),
]


def sample_orders(spark):
    rows = [
        (o, c, p, r, d, q, Decimal(price), Decimal(disc), Decimal("5.00"), "Card", CREATED)
        for (o, p, c, r, d, q, price, disc) in SAMPLE_ORDERS
    ]
    return spark.createDataFrame(rows, ORDERS)


def sample_products(spark):
    return spark.createDataFrame(SAMPLE_PRODUCTS, PRODUCTS)


def sample_customers(spark):
    return spark.createDataFrame(SAMPLE_CUSTOMERS, CUSTOMERS)


HEADER15 = ",".join(FEED_FIELDS)


def record(order_id="9001", product_id="P1", customer_id="C1", product_name="Made-up Lamp", category="Home",
           region="Europe", sale_date="2024-07-01", quantity="1", unit_price="10.00", discount="0.10",
           shipping_cost="1.00", payment_method="Card", customer_name="Made-up Person",
           customer_email="p@example.invalid", customer_address="1 Made-up St, Town", extra=(), field_count=None):
    fields = [order_id, product_id, customer_id, product_name, category, region, sale_date, quantity, unit_price,
              discount, shipping_cost, payment_method, customer_name, customer_email, customer_address]
    count = field_count if field_count is not None else 15 + len(extra)
    fields = [f if i < count else None for i, f in enumerate(fields)]
    return fields, list(extra), count


def feed(spark, files):
    """files: list of (feed_file, received_at, header, [record(...), ...])."""
    lines, metas = [], []
    for name, received, header, records in files:
        metas.append((name, received, header))
        for no, (fields, extra, count) in enumerate(records, start=1):
            lines.append(tuple(fields) + (extra, count, name, no))
    return spark.createDataFrame(lines, FEED_LINES), spark.createDataFrame(metas, FEED_FILES)
