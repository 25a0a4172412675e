"""Physical plans: filters reach the scan, top-k operators are used, reports stay in the JVM."""

from __future__ import annotations

import pytest

from orderlens.plans import feed_audit, ranking, revenue
from orderlens.plans.sales import sales_lines
from orderlens.sources.tables import open_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    return open_tables(spark, small_dir)


def test_date_and_region_filters_are_pushed_to_the_scan(tables):
    plan = _plan(sales_lines(tables.orders, tables.products, "2022-01-01", "2022-12-31", "Europe"))
    assert "PushedFilters" in plan
    assert "GreaterThanOrEqual(sale_date,2022-01-01)" in plan
    assert "LessThanOrEqual(sale_date,2022-12-31)" in plan
    assert "EqualTo(region,Europe)" in plan


def test_scan_reads_only_needed_columns(tables):
    plan = _plan(revenue.revenue_by_category(tables.orders, tables.products, "2022-01-01", "2022-12-31"))
    orders_scan = [line for line in plan.splitlines() if "stored_orders" in line][0]
    assert "shipping_cost" not in orders_scan and "created_at" not in orders_scan


def test_rankings_use_top_k_operators(tables):
    plan = _plan(ranking.top_products_report(tables.orders, tables.products, "2021-01-01", "2024-12-31"))
    assert "TakeOrderedAndProject" in plan
    assert "WindowGroupLimit" in plan


def test_reports_run_without_python_workers(tables):
    for df in (
        revenue.revenue_report(tables.orders, tables.products, "2021-01-01", "2024-12-31"),
        ranking.top_products_report(tables.orders, tables.products, "2021-01-01", "2024-12-31"),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_report_expands_cells_not_fact_rows(tables):
    plan = _plan(revenue.revenue_report(tables.orders, tables.products, "2021-01-01", "2024-12-31"))
    assert "Expand" in plan
    assert plan.count("stored_orders") <= 2


def test_versions_of_orders_are_counted_without_their_texts(tables):
    plan = _plan(feed_audit.duplicate_order_ids(tables.feed_lines))
    grouped = [line for line in plan.splitlines() if "Aggregate" in line or "Exchange" in line]
    assert grouped and not any("customer_address" in line for line in grouped)
