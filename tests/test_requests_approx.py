"""Request parsing, batch answers against a brute force, and the approximate summaries' bounds."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from orderlens.plans import approx, ranking, revenue
from orderlens.plans.sales import sales_lines
from orderlens.sources.tables import open_tables
from samples import sample_orders, sample_products

T = dt.datetime(2024, 7, 1)


def _log(spark, rows):
    """A request log made up for the tests."""
    data = [(i + 1, T, method, path, query) for i, (method, path, query) in enumerate(rows)]
    return spark.createDataFrame(data, "request_id bigint, requested_at timestamp, method string, path string, query string")


@pytest.fixture(scope="module")
def mid(spark, mid_dir):
    return open_tables(spark, mid_dir)


def test_distinct_customers_within_five_percent(mid):
    approx_rows = {r["region"]: r["customers"] for r in approx.approx_distinct_customers_by_region(mid.orders).collect()}
    exact = {
        r["region"]: r["n"]
        for r in mid.orders.groupBy("region").agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    assert set(approx_rows) == set(exact)
    for region, n in exact.items():
        assert abs(approx_rows[region] - n) <= 0.05 * n, region


def test_quantiles_meet_rank_error(mid):
    result = {r["category"]: r for r in approx.approx_line_revenue_quantiles(mid.orders, mid.products).collect()}
    lines = sales_lines(mid.orders, mid.products).where(F.col("revenue").isNotNull())
    values = {}
    for row in lines.select("category", "revenue").collect():
        values.setdefault(row["category"], []).append(float(row["revenue"]))
    for category, vals in values.items():
        n = len(vals)
        assert result[category]["lines"] == n
        for p, key in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            q = result[category][key]
            assert sum(v <= q for v in vals) >= (p - 0.01) * n
            assert sum(v < q for v in vals) <= (p + 0.01) * n


def test_heavy_hitters_bounds(mid):
    share = 0.01
    found = {r["product_id"]: r["est_units"] for r in approx.approx_top_products(mid.orders, mid.products, "2021-01-01", "2024-12-31", share).collect()}
    stats = {r["product_id"]: r["total_sold"] or 0 for r in ranking.product_stats(mid.orders, mid.products, "2021-01-01", "2024-12-31").collect()}
    total = sum(stats.values())
    for pid, units in stats.items():
        if units >= share * total:
            assert pid in found
        if units < share * total / 2:
            assert pid not in found
    for pid, est in found.items():
        assert abs(est - stats[pid]) <= share * total / 2


def test_replay_answers_from_the_version_current_at_each_request(spark, scratch):
    from orderlens.plans.request_replay import api_request_replay
    from orderlens.sources.snapshots import SnapshotStore, Tables
    from samples import HEADER15, feed, record, sample_customers

    lines, files = feed(
        spark,
        [
            # A new order for a known product, arriving before the second refresh.
            ("a.csv", dt.datetime(2024, 7, 2), HEADER15, [record(order_id="9001", product_id="lamp", unit_price="100.00", discount="0.00", sale_date="2024-06-01")]),
            # A bad file arriving after it: every later refresh is rejected.
            ("b.csv", dt.datetime(2024, 7, 4), HEADER15, [record(order_id="9002", quantity="x")]),
        ],
    )
    rows = [
        (1, dt.datetime(2024, 7, 1), "GET", "/api/analysis/revenue", "start_date=2024-01-01&end_date=2024-12-31"),
        (2, dt.datetime(2024, 7, 3), "POST", "/api/data/refresh", ""),
        (3, dt.datetime(2024, 7, 3, 1), "GET", "/api/analysis/revenue", "start_date=2024-01-01&end_date=2024-12-31"),
        (4, dt.datetime(2024, 7, 5), "POST", "/api/data/refresh", ""),
        (5, dt.datetime(2024, 7, 6), "GET", "/api/analysis/products", "start_date=2024-01-01&end_date=2024-12-31&limit=3"),
    ]
    log = spark.createDataFrame(rows, "request_id bigint, requested_at timestamp, method string, path string, query string")
    base = Tables(sample_customers(spark), sample_products(spark), sample_orders(spark))
    out = {r["request_id"]: r for r in api_request_replay(SnapshotStore(spark, scratch), log, lines, files, base).collect()}
    before = revenue.revenue_total(base.orders, base.products, "2024-01-01", "2024-12-31").first()[0]
    assert (out[1]["store_version"], out[1]["total_revenue"]) == (0, before)
    assert (out[2]["status"], out[2]["store_version"]) == (200, 1)
    assert out[3]["total_revenue"] == before + 100
    assert (out[4]["status"], out[4]["store_version"]) == (500, 1)
    # Version 1 holds order 9001, so the lamp has three units in 2024, not two.
    assert [(s["rank"], s["product_id"], s["total_sold"]) for s in out[5]["top_overall"]] == [
        (1, "desk", 6),
        (2, "mug", 6),
        (3, "lamp", 3),
    ]


def test_replay_loads_only_for_refreshes_that_bring_files(spark):
    from orderlens.plans.request_replay import load_times

    day = [dt.datetime(2024, 7, d) for d in range(1, 12)]
    refreshes = spark.createDataFrame([(day[i],) for i in (0, 3, 4, 6, 6, 7)], "requested_at timestamp")
    files = spark.createDataFrame([(day[i],) for i in (1, 2, 6, 9)], "received_at timestamp")
    assert load_times(refreshes, files) == [day[3], day[6]]
    assert load_times(refreshes, files.limit(0)) == []


def test_replay_keeps_each_version_apart_and_writes_untouched_orders_once(spark, scratch, monkeypatch):
    from orderlens.plans import request_replay
    from orderlens.sources.snapshots import SnapshotStore, Tables
    from samples import HEADER15, feed, record, sample_customers

    day = [dt.datetime(2024, 7, d) for d in range(1, 12)]

    def sold(order_id, quantity, product_id="lamp"):
        return record(order_id=order_id, product_id=product_id, quantity=quantity, unit_price="10.00", discount="0.00", sale_date="2030-06-01")

    lines, files = feed(
        spark,
        [
            ("b.csv", day[1], HEADER15, [sold("9001", "1"), sold("9002", "5")]),
            # Earlier in feed order: its record of 9001 does not replace the one loaded before.
            ("a.csv", day[3], HEADER15, [sold("9001", "50"), sold("9003", "7", "new")]),
            ("c.csv", day[5], HEADER15, [sold("9002", "2"), sold("9001", "4", "mug")]),
        ],
    )
    asked = "start_date=2030-01-01&end_date=2030-12-31"
    rows = []
    for d in (0, 2, 4, 6):
        rows.append((10 * d, day[d], "POST", "/api/data/refresh", ""))
        rows.append((10 * d + 1, day[d] + dt.timedelta(hours=1), "GET", "/api/analysis/revenue", asked))
        rows.append((10 * d + 2, day[d] + dt.timedelta(hours=1), "GET", "/api/analysis/products", asked))
    log = spark.createDataFrame(rows, "request_id bigint, requested_at timestamp, method string, path string, query string")
    store = SnapshotStore(spark, scratch)
    base = Tables(sample_customers(spark), sample_products(spark), sample_orders(spark))
    writes = []
    write_orders = SnapshotStore.write_orders
    monkeypatch.setattr(SnapshotStore, "write_orders", lambda *a: writes.append(1) or write_orders(*a))
    out = {r["request_id"]: r for r in request_replay.api_request_replay(store, log, lines, files, base).collect()}
    assert [out[10 * d + 1]["store_version"] for d in (0, 2, 4, 6)] == [0, 1, 2, 3]
    assert [out[10 * d + 1]["total_revenue"] for d in (0, 2, 4, 6)] == [0, 60, 130, 130]
    assert [[(s["product_id"], s["total_sold"]) for s in out[10 * d + 2]["top_overall"]] for d in (0, 2, 4, 6)] == [
        [],
        [("lamp", 6)],
        [("new", 7), ("lamp", 6)],
        [("new", 7), ("mug", 4), ("lamp", 2)],
    ]
    assert len(writes) == 1
    left = {r["order_id"]: r for r in store.read().orders.collect()}
    assert len(left) == base.orders.count() + 3
    assert (left["9001"]["quantity"], left["9001"]["created_at"]) == (4, day[2])
    assert (left["9003"]["quantity"], left["9003"]["created_at"]) == (7, day[4])
