"""The six-order sample: report figures worked out by hand from the revenue formula."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from orderlens.plans import documents, ranking, revenue
from orderlens.plans.sales import orders_in_range_count, parse_report_date, resolve_limit
from samples import sample_orders, sample_products

START, END = "2023-01-01", "2024-12-31"


@pytest.fixture(scope="module")
def tables(spark):
    return sample_orders(spark), sample_products(spark)


def _report(df):
    return {(r["dimension"], r["key"]): r["total_revenue"] for r in df.collect()}


def test_revenue_report(tables):
    # 4 x 12.50 x 0.90 = 45, 240 x 0.75 = 180, 6 x 7.25 = 43.50, 2 x 12.50 = 25,
    # 2 x 85 x 0.85 = 144.50, 5 x 240 x 0.95 = 1140
    report = _report(revenue.revenue_report(*tables, START, END))
    assert report[("total", None)] == Decimal("1578.0000")
    assert report[("product", "Reading lamp")] == Decimal("70.0000")
    assert report[("product", "Oak desk")] == Decimal("1320.0000")
    assert report[("category", "Furniture")] == Decimal("1464.5000")
    assert report[("region", "North")] == Decimal("189.5000")
    assert report[("region", "Northern")] == Decimal("1140.0000")
    assert len(report) == 1 + 4 + 3 + 5
    for dim in ("product", "category", "region"):
        assert sum(v for (d, _), v in report.items() if d == dim) == report[("total", None)]


def test_region_filter_and_edges(tables):
    total = revenue.revenue_total(*tables, START, END, region="North").first()[0]
    assert total == Decimal("189.5000")
    edge = revenue.revenue_total(*tables, "2024-01-17", "2024-03-21").first()[0]
    assert edge == Decimal("248.5000")
    assert orders_in_range_count(tables[0], "2024-01-17", "2024-03-21").first()[0] == 3


def test_empty_and_reversed_ranges(tables):
    for start, end in (("2030-01-01", "2030-12-31"), (END, START)):
        report = revenue.revenue_report(*tables, start, end).collect()
        assert [(r["dimension"], r["key"], r["total_revenue"]) for r in report] == [("total", None, Decimal(0))]
        assert ranking.top_products_report(*tables, start, end).count() == 0
    assert json.loads(documents.revenue_report_document(*tables, END, START).first()[0]) == {"total_revenue": 0}
    assert json.loads(documents.top_products_report_document(*tables, END, START).first()[0]) == {}


def test_unknown_region_totals_zero(tables):
    assert revenue.revenue_total(*tables, START, END, region="Atlantis").first()[0] == 0


def test_top_products(tables):
    overall = ranking.top_products_overall(*tables, START, END).collect()
    assert [(r["rank"], r["product_id"], r["total_sold"]) for r in overall] == [
        (1, "desk", 6),
        (2, "lamp", 6),
        (3, "mug", 6),
        (4, "chair", 2),
    ]
    by_cat = ranking.top_products_by_category(*tables, START, END).collect()
    assert {(r["category"], r["rank"], r["product_id"]) for r in by_cat} == {
        ("Kitchen", 1, "mug"),
        ("Furniture", 1, "desk"),
        ("Furniture", 2, "chair"),
        ("Lighting", 1, "lamp"),
    }
    by_region = ranking.top_products_by_region(*tables, START, END).collect()
    got = {(r["region"], r["rank"], r["product_id"], r["total_sold"]) for r in by_region}
    assert got == {
        ("East", 1, "mug", 6),
        ("South", 1, "desk", 1),
        ("North", 1, "lamp", 4),
        ("North", 2, "chair", 2),
        ("West", 1, "lamp", 2),
        ("Northern", 1, "desk", 5),
    }


def test_limit_applies_per_group_and_ties_never_add_rows(tables):
    top = ranking.top_products_report(*tables, START, END, limit=1).collect()
    overall = [r for r in top if r["scope"] == "overall"]
    assert [(r["rank"], r["product_id"]) for r in overall] == [(1, "desk")]
    furniture = [r for r in top if r["scope"] == "category" and r["scope_key"] == "Furniture"]
    assert [r["product_id"] for r in furniture] == ["desk"]


def test_top_n_is_prefix_of_top_n_plus_one(tables):
    two = [r["product_id"] for r in ranking.top_products_overall(*tables, START, END, limit=2).collect()]
    three = [r["product_id"] for r in ranking.top_products_overall(*tables, START, END, limit=3).collect()]
    assert three[:2] == two


def test_documents(tables):
    doc = json.loads(documents.revenue_report_document(*tables, START, END).first()[0])
    assert doc["total_revenue"] == pytest.approx(1578.0, rel=1e-12)
    assert doc["by_category"] == pytest.approx({"Kitchen": 43.5, "Furniture": 1464.5, "Lighting": 70.0})
    assert set(doc["by_region"]) == {"North", "South", "East", "West", "Northern"}
    top = json.loads(documents.top_products_report_document(*tables, START, END).first()[0])
    assert [s["product_id"] for s in top["top_overall"]] == ["desk", "lamp", "mug", "chair"]
    assert top["top_overall"][0] == {
        "product_id": "desk",
        "name": "Oak desk",
        "category": "Furniture",
        "total_sold": 6,
        "total_revenue": 1320.0,
    }
    assert [s["product_id"] for s in top["top_by_region"]["North"]] == ["lamp", "chair"]


def test_documents_keep_null_fields_of_a_product(tables):
    orders, products = tables
    unnamed = products.selectExpr("product_id", "CAST(NULL AS string) AS product_name", "CAST(NULL AS string) AS category")
    top = json.loads(documents.top_products_report_document(orders, unnamed, START, END).first()[0])
    assert set(top["top_overall"][0]) == {"product_id", "name", "category", "total_sold", "total_revenue"}
    assert top["top_overall"][0]["category"] is None


@pytest.mark.parametrize("bad", [None, "", "2024-1-3", "2024-02-30", "2024/01/03", "20240103"])
def test_bad_dates_raise_before_reading(tables, bad):
    with pytest.raises(ValueError):
        revenue.revenue_report(*tables, bad, END)
    with pytest.raises(ValueError):
        ranking.top_products_report(*tables, START, bad)
    with pytest.raises(ValueError):
        parse_report_date(bad)


@pytest.mark.parametrize("value, expected", [(None, 10), (0, 10), (-1, 10), ("abc", 10), ("2.5", 10), (" 7", 10), (3, 3), ("4", 4)])
def test_limit_resolution(value, expected):
    assert resolve_limit(value) == expected


def test_exact_decimal_sums(spark):
    from orderlens.schema import ORDERS
    import datetime as dt

    rows = [
        ("a", "c", "p", "X", dt.date(2024, 1, 1), 1, Decimal("0.10"), Decimal("0.00"), Decimal("0"), "m", None),
        ("b", "c", "p", "Y", dt.date(2024, 1, 2), 1, Decimal("0.20"), Decimal("0.00"), Decimal("0"), "m", None),
    ]
    orders = spark.createDataFrame(rows, ORDERS)
    products = spark.createDataFrame([("p", "n", "k")], "product_id string, product_name string, category string")
    assert revenue.revenue_total(orders, products, START, END).first()[0] == Decimal("0.3000")


def test_negative_quantity_and_large_discount(spark):
    from orderlens.schema import ORDERS
    import datetime as dt

    rows = [
        ("a", "c", "p", "X", dt.date(2024, 1, 1), -2, Decimal("10.00"), Decimal("0.00"), Decimal("999.00"), "m", None),
        ("b", "c", "p", "X", dt.date(2024, 1, 1), 1, Decimal("10.00"), Decimal("1.50"), Decimal("0"), "m", None),
    ]
    orders = spark.createDataFrame(rows, ORDERS)
    products = spark.createDataFrame([("p", "n", "k")], "product_id string, product_name string, category string")
    assert revenue.revenue_total(orders, products, START, END).first()[0] == Decimal("-25.0000")


def test_shared_names_merge_in_revenue_but_not_in_rankings(spark):
    from orderlens.schema import ORDERS
    import datetime as dt

    rows = [
        ("a", "c", "p1", "X", dt.date(2024, 1, 1), 5, Decimal("1.00"), Decimal("0"), Decimal("0"), "m", None),
        ("b", "c", "p2", "X", dt.date(2024, 1, 1), 1, Decimal("100.00"), Decimal("0"), Decimal("0"), "m", None),
    ]
    orders = spark.createDataFrame(rows, ORDERS)
    products = spark.createDataFrame(
        [("p1", "Same", "k"), ("p2", "Same", "k")], "product_id string, product_name string, category string"
    )
    by_name = revenue.revenue_by_product(orders, products, START, END).collect()
    assert [(r["product_name"], r["revenue"]) for r in by_name] == [("Same", Decimal("105.0000"))]
    top = ranking.top_products_overall(orders, products, START, END).collect()
    assert [r["product_id"] for r in top] == ["p1", "p2"]
