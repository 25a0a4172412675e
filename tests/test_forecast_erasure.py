"""Forecasts and the erasure of inactive customers. All products and customers are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from orderlens.plans import erasure
from orderlens.plans.erasure import inactive_customers
from orderlens.plans.forecast import demand_forecast, forecast_units
from orderlens.schema import CUSTOMERS
from orderlens.sources.tables import open_tables


def test_seasons_and_chance():
    year = np.array([5, 0, 3, 20, 40, 80, 90, 70, 30, 10, 4, 60.0])
    periodic = np.tile(year, 3)[None, :33]
    assert np.allclose(forecast_units(periodic), year[None, 9:12])
    noise = np.random.default_rng(0).poisson(50, (500, 36)).astype(float)
    error = lambda f: ((noise[:, 33:] - f) ** 2).sum()
    found = error(forecast_units(noise[:, :33]))
    assert found < 1.1 * error(noise[:, :33].mean(axis=1, keepdims=True)) and found < error(noise[:, 21:24])
    assert forecast_units(np.zeros((2, 0))).tolist() == [[0, 0, 0]] * 2


def test_forecast_rows(spark):
    days = [("P1", f"2024-{m:02}-10", 10) for m in range(1, 8)] + [("P2", "2024-07-01", 4), ("P3", "2024-06-30", None), ("P9", "2024-03-01", 1)]
    orders = spark.createDataFrame(days, "product_id string, day string, quantity int").select("product_id", F.to_date("day").alias("sale_date"), "quantity")
    products = spark.createDataFrame([("P1",), ("P2",), ("P3",)], "product_id string")
    found = sorted(map(tuple, demand_forecast(orders, products).collect()))
    months = [dt.date(2024, m, 1) for m in range(4, 10)]  # June is the last whole month
    assert found == [("P1", m, 10 if m.month < 7 else None, 10.0) for m in months] + [("P3", m, 0 if m.month < 7 else None, 0.0) for m in months]
    assert demand_forecast(orders.limit(0), products).collect() == []


def test_forecasts_of_the_sample_tables(spark, mid_dir):
    t = open_tables(spark, mid_dir)
    rows = demand_forecast(t.orders, t.products).toPandas()
    known = rows[rows.units.notna()]
    assert (rows.forecast >= 0).all() and len(known) * 2 == len(rows)
    sold = t.orders.join(t.products, "product_id").where("sale_date IS NOT NULL").groupBy("product_id", F.trunc("sale_date", "month").alias("month")).agg(F.sum("quantity").alias("n")).toPandas()
    units = sold.set_index(["product_id", "month"]).n.fillna(0)
    before = sold[sold.month < min(known.month)].fillna(0).groupby("product_id").n.sum() / sold[sold.month < min(known.month)].month.nunique()
    last_year = [units.get((p, m.replace(year=m.year - 1)), 0) for p, m in zip(known.product_id, known.month)]
    error = lambda forecast: float(((known.units.to_numpy(float) - np.asarray(forecast, float)) ** 2).sum())
    assert error(known.forecast) < error(last_year)
    assert error(known.forecast) <= 1.1 * error(known.product_id.map(before).fillna(0))


def test_who_is_inactive(spark):
    customers = spark.createDataFrame([(c, c, c, c) for c in ("old", "new", "none")], CUSTOMERS)
    orders = spark.createDataFrame([("old", "2022-07-01"), ("new", "2022-07-02"), ("new", None)], "customer_id string, day string")
    found = inactive_customers(customers, orders.withColumn("sale_date", F.to_date("day")), dt.date(2024, 6, 30), 730)
    assert {r.customer_id: r.erased for r in found.collect()} == {"old": True, "new": False, "none": True}
