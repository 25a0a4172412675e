"""Order lines: stored orders in a date range joined to their product, with exact revenue.

Every revenue and ranking job starts here. The date bounds and the optional
region are plain column predicates, so Catalyst pushes them into the Parquet
scan (row-group statistics) and, on a month-partitioned snapshot, prunes
whole months. The product join is an equi-join on `product_id`; adaptive
execution turns it into a broadcast join when the products side is small and
splits the hot product's partition when it is not.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import line_revenue
from orderlens.sources.tables import open_tables

DEFAULT_LIMIT = 10

# Date range the folder-level runners report on: every date an order can have.
REPORT_START = "0001-01-01"
REPORT_END = "9999-12-31"

_DATE_ARGUMENT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def parse_report_date(value: object, name: str = "date") -> dt.date:
    """A required yyyy-MM-dd argument naming a real date, else ValueError."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if not isinstance(value, str) or not value:
        raise ValueError(f"{name} is required, as yyyy-MM-dd")
    if not _DATE_ARGUMENT.fullmatch(value):
        raise ValueError(f"{name} must be yyyy-MM-dd, got {value!r}")
    try:
        return dt.date.fromisoformat(value)
    except ValueError as exc:
        raise ValueError(f"{name} is not a real date: {value!r}") from exc


def resolve_limit(value: object = None) -> int:
    """The ranking limit: a positive integer, else the default of 10."""
    if isinstance(value, bool):
        return DEFAULT_LIMIT
    if isinstance(value, int):
        return value if value > 0 else DEFAULT_LIMIT
    if isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+", value):
        number = int(value)
        return number if number > 0 else DEFAULT_LIMIT
    return DEFAULT_LIMIT


def date_literal(day: dt.date) -> Column:
    """A date of any year; F.lit takes none before 1000."""
    return F.lit(day.isoformat()).cast("date")


def date_range_filter(start: dt.date | None, end: dt.date | None, column: str = "sale_date"):
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= date_literal(start))
    if end is not None:
        cond = cond & (F.col(column) <= date_literal(end))
    return cond


def orders_in_range(orders: DataFrame, start=None, end=None, region: str | None = None) -> DataFrame:
    """Stored orders with start <= sale_date <= end and, if given, the exact region."""
    start_date = parse_report_date(start, "start") if start is not None else None
    end_date = parse_report_date(end, "end") if end is not None else None
    kept = orders
    if start_date is not None or end_date is not None:
        kept = kept.where(date_range_filter(start_date, end_date))
    if region:
        kept = kept.where(F.col("region") == F.lit(region))
    return kept


def sales_lines(
    orders: DataFrame,
    products: DataFrame,
    start=None,
    end=None,
    region: str | None = None,
) -> DataFrame:
    """Order lines with product_name, category and exact line revenue.

    Orders whose product is unknown (or null) drop out of the inner join.
    """
    kept = orders_in_range(orders, start, end, region)
    product_cols = products.select("product_id", "product_name", "category")
    return kept.join(product_cols, "product_id", "inner").withColumn("revenue", line_revenue())


def order_lines_enriched(orders: DataFrame, products: DataFrame, start=None, end=None) -> DataFrame:
    """Stored orders with their product's current name and category and exact line revenue."""
    return sales_lines(orders, products, start, end).select(
        "order_id",
        "product_id",
        "product_name",
        "category",
        "region",
        "sale_date",
        "quantity",
        "revenue",
    )


def orders_in_range_count(orders: DataFrame, start, end) -> DataFrame:
    """Number of stored orders in the range, counted without the product join."""
    start_date = parse_report_date(start, "start")
    end_date = parse_report_date(end, "end")
    kept = orders.where(date_range_filter(start_date, end_date))
    return kept.agg(F.count(F.lit(1)).cast("bigint").alias("orders"))


ORDER_LINES_ENRICHED_SQL = """
SELECT o.order_id, o.product_id, p.product_name, p.category, o.region, o.sale_date, o.quantity,
       CAST(CAST(o.quantity AS DECIMAL(10,0)) * o.unit_price * (1 - o.discount) AS DECIMAL(27,4)) AS revenue
FROM stored_orders o JOIN stored_products p ON o.product_id = p.product_id
"""

ORDERS_IN_RANGE_COUNT_SQL = """
SELECT CAST(COUNT(*) AS BIGINT) AS orders FROM stored_orders
WHERE sale_date BETWEEN DATE '{start}' AND DATE '{end}'
"""


def run_order_lines_enriched(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return order_lines_enriched(t.orders, t.products)


def run_orders_in_range_count(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return orders_in_range_count(t.orders, REPORT_START, REPORT_END)
