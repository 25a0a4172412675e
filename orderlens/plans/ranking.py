"""Best-selling products by units over a sale-date range.

Per-product statistics are one aggregation over the order lines. The
overall top N is a `TakeOrderedAndProject` (each partition keeps its own N
before anything moves); the per-category and per-region top N use
`row_number` with a literal limit, which Spark plans as `WindowGroupLimit`
on both sides of the shuffle, so a category holding a third of all products
still ships only N rows per partition.

Ties on units are broken by product_id ascending (byte-wise); ranks count
from 1 and a tie never adds rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import line_revenue, revenue_sum, units_sum
from orderlens.plans.sales import (
    REPORT_END,
    REPORT_START,
    orders_in_range,
    orders_in_range_count,
    parse_report_date,
    resolve_limit,
)
from orderlens.schema import REVENUE
from orderlens.sources.tables import open_tables

log = logging.getLogger("orderlens.ranking")


def _rank_order():
    return (F.col("total_sold").desc(), F.col("product_id").asc())


def _stats(orders: DataFrame, products: DataFrame, start, end, *extra_keys: str) -> DataFrame:
    """Units and revenue per product and extra keys.

    Orders are summed up first, so a product with very many orders is a few
    rows by the time it meets the products table. Orders of unknown products
    drop out there.
    """
    kept = orders_in_range(orders, parse_report_date(start, "start"), parse_report_date(end, "end"))
    sums = kept.withColumn("revenue", line_revenue()).groupBy("product_id", *extra_keys).agg(
        units_sum().alias("total_sold"), revenue_sum().alias("total_revenue")
    )
    return sums.join(products.select("product_id", F.col("product_name").alias("name"), "category"), "product_id")


def product_stats_of(orders: DataFrame, products: DataFrame, start, end) -> DataFrame:
    return _stats(orders, products, start, end)


def product_region_stats_of(orders: DataFrame, products: DataFrame, start, end) -> DataFrame:
    return _stats(orders, products, start, end, "region")


def roll_up_regions(region_stats: DataFrame, *by: str) -> DataFrame:
    """product_stats from product_region_stats: sums over regions per product and `by` columns."""
    return region_stats.groupBy(*by, "product_id", "name", "category").agg(
        F.sum("total_sold").cast("bigint").alias("total_sold"),
        F.sum("total_revenue").cast(REVENUE).alias("total_revenue"),
    )


def product_stats(orders: DataFrame, products: DataFrame, start, end) -> DataFrame:
    """Units and revenue per product id; products sharing a name stay apart."""
    stats = product_stats_of(orders, products, start, end)
    return stats.select("product_id", "name", "category", "total_sold", "total_revenue")


def product_region_stats(orders: DataFrame, products: DataFrame, start, end) -> DataFrame:
    """Units and revenue per product id and order region."""
    stats = product_region_stats_of(orders, products, start, end)
    return stats.select("product_id", "region", "name", "category", "total_sold", "total_revenue")


def top_overall(stats: DataFrame, limit: int) -> DataFrame:
    top = stats.orderBy(*_rank_order()).limit(limit)
    # Numbering runs over at most `limit` rows.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*_rank_order())))


def top_within(stats: DataFrame, group: str | list[str], limit: int) -> DataFrame:
    window = Window.partitionBy(group).orderBy(*_rank_order())
    return stats.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= F.lit(limit))


def top_products_overall(orders: DataFrame, products: DataFrame, start, end, limit=None) -> DataFrame:
    n = resolve_limit(limit)
    top = top_overall(product_stats_of(orders, products, start, end), n)
    return top.select("rank", "product_id", "name", "category", "total_sold", "total_revenue")


def top_products_by_category(orders: DataFrame, products: DataFrame, start, end, limit=None) -> DataFrame:
    n = resolve_limit(limit)
    top = top_within(product_stats_of(orders, products, start, end), "category", n)
    return top.select("category", "rank", "product_id", "name", "total_sold", "total_revenue")


def top_products_by_region(orders: DataFrame, products: DataFrame, start, end, limit=None) -> DataFrame:
    n = resolve_limit(limit)
    top = top_within(product_region_stats_of(orders, products, start, end), "region", n)
    return top.select("region", "rank", "product_id", "name", "category", "total_sold", "total_revenue")


_REPORT_COLUMNS = ("scope", "scope_key", "rank", "product_id", "name", "category", "total_sold", "total_revenue")


def report_from_region_stats(region_stats: DataFrame, limit: int) -> DataFrame:
    """All three rankings in long form, from per-product-and-region statistics."""
    stats = roll_up_regions(region_stats)
    overall = top_overall(stats, limit).select(
        F.lit("overall").alias("scope"), F.lit(None).cast("string").alias("scope_key"), *_REPORT_COLUMNS[2:]
    )
    by_category = top_within(stats, "category", limit).select(
        F.lit("category").alias("scope"), F.col("category").alias("scope_key"), *_REPORT_COLUMNS[2:]
    )
    by_region = top_within(region_stats, "region", limit).select(
        F.lit("region").alias("scope"), F.col("region").alias("scope_key"), *_REPORT_COLUMNS[2:]
    )
    return overall.unionByName(by_category).unionByName(by_region)


def top_products_report(
    orders: DataFrame, products: DataFrame, start, end, limit=None, log_orders: bool = True
) -> DataFrame:
    """Top N overall, per category and per region, in long form.

    Dates are checked before any data is read. The number of stored orders in
    the range, counted without the product join, is logged first (a small
    action over the date-pruned scan); `log_orders=False` skips it.
    """
    start_date = parse_report_date(start, "start")
    end_date = parse_report_date(end, "end")
    n = resolve_limit(limit)
    if log_orders:
        count = orders_in_range_count(orders, start_date, end_date).first()["orders"]
        log.info("top products: %d orders between %s and %s", count, start_date, end_date)
    region_stats = product_region_stats_of(orders, products, start_date, end_date)
    return report_from_region_stats(region_stats, n)


_STATS_SQL = """
  SELECT o.product_id, p.product_name AS name, p.category, o.region,
         CAST(o.quantity AS DECIMAL(10,0)) * o.unit_price * (1 - o.discount) AS revenue, o.quantity
  FROM stored_orders o JOIN stored_products p ON o.product_id = p.product_id
  WHERE o.sale_date BETWEEN DATE '{start}' AND DATE '{end}'
"""

PRODUCT_STATS_SQL = (
    "WITH lines AS (" + _STATS_SQL + ")\n"
    "SELECT product_id, name, category, CAST(SUM(quantity) AS BIGINT) AS total_sold,\n"
    "       CAST(SUM(revenue) AS DECIMAL(38,4)) AS total_revenue\n"
    "FROM lines GROUP BY product_id, name, category"
)
PRODUCT_REGION_STATS_SQL = (
    "WITH lines AS (" + _STATS_SQL + ")\n"
    "SELECT product_id, region, name, category, CAST(SUM(quantity) AS BIGINT) AS total_sold,\n"
    "       CAST(SUM(revenue) AS DECIMAL(38,4)) AS total_revenue\n"
    "FROM lines GROUP BY product_id, region, name, category"
)
TOP_PRODUCTS_OVERALL_SQL = (
    "WITH stats AS (" + PRODUCT_STATS_SQL + ")\n"
    "SELECT CAST(row_number() OVER (ORDER BY total_sold DESC, product_id) AS INTEGER) AS rank,\n"
    "       product_id, name, category, total_sold, total_revenue\n"
    "FROM stats ORDER BY total_sold DESC, product_id LIMIT {limit}"
)
TOP_PRODUCTS_BY_CATEGORY_SQL = (
    "WITH stats AS (" + PRODUCT_STATS_SQL + "),\n"
    "ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY total_sold DESC, product_id)\n"
    "           AS INTEGER) AS rank FROM stats)\n"
    "SELECT category, rank, product_id, name, total_sold, total_revenue FROM ranked WHERE rank <= {limit}"
)
TOP_PRODUCTS_BY_REGION_SQL = (
    "WITH stats AS (" + PRODUCT_REGION_STATS_SQL + "),\n"
    "ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY region ORDER BY total_sold DESC, product_id)\n"
    "           AS INTEGER) AS rank FROM stats)\n"
    "SELECT region, rank, product_id, name, category, total_sold, total_revenue FROM ranked WHERE rank <= {limit}"
)
TOP_PRODUCTS_REPORT_SQL = (
    "WITH stats AS (" + PRODUCT_STATS_SQL + "),\n"
    "rstats AS (" + PRODUCT_REGION_STATS_SQL + "),\n"
    "o AS (SELECT *, row_number() OVER (ORDER BY total_sold DESC, product_id) AS rank FROM stats),\n"
    "c AS (SELECT *, row_number() OVER (PARTITION BY category ORDER BY total_sold DESC, product_id) AS rank FROM stats),\n"
    "r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY total_sold DESC, product_id) AS rank FROM rstats)\n"
    "SELECT 'overall' AS scope, CAST(NULL AS VARCHAR) AS scope_key, CAST(rank AS INTEGER) AS rank, product_id, name,\n"
    "       category, total_sold, total_revenue FROM o WHERE rank <= {limit}\n"
    "UNION ALL SELECT 'category', category, CAST(rank AS INTEGER), product_id, name, category, total_sold, total_revenue\n"
    "       FROM c WHERE rank <= {limit}\n"
    "UNION ALL SELECT 'region', region, CAST(rank AS INTEGER), product_id, name, category, total_sold, total_revenue\n"
    "       FROM r WHERE rank <= {limit}"
)


def run_product_stats(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return product_stats(t.orders, t.products, REPORT_START, REPORT_END)


def run_product_region_stats(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return product_region_stats(t.orders, t.products, REPORT_START, REPORT_END)


def run_top_products_overall(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return top_products_overall(t.orders, t.products, REPORT_START, REPORT_END)


def run_top_products_by_category(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return top_products_by_category(t.orders, t.products, REPORT_START, REPORT_END)


def run_top_products_by_region(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return top_products_by_region(t.orders, t.products, REPORT_START, REPORT_END)


def run_top_products_report(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return top_products_report(t.orders, t.products, REPORT_START, REPORT_END)
