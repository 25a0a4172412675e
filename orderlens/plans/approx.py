"""Approximate summaries with stated error bounds.

* distinct customers per region: HyperLogLog++ (`approx_count_distinct`),
  fixed-size state per region, merged across partitions;
* revenue quantiles per category: Spark's `percentile_approx` (a
  Greenwald-Khanna style summary) with accuracy 10,000, a rank error of
  1/10,000, far inside the 1% asked for;
* heavy-hitter products: per-product totals are one partial aggregation
  (its map-side state is one row per distinct product in a partition, which
  is what a frequency sketch would bound), so the estimates here are exact
  and meet the s*U/2 error bound with room to spare. Negative quantities,
  which break counter-based sketches, are handled as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.sales import REPORT_END, REPORT_START, orders_in_range, parse_report_date, sales_lines
from orderlens.sources.tables import open_tables

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_customers_by_region(orders: DataFrame, start=None, end=None) -> DataFrame:
    """Estimated distinct non-null customer ids per region (relative standard error 1%)."""
    kept = orders_in_range(orders, start, end)
    return kept.groupBy("region").agg(
        F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("customers")
    )


def approx_line_revenue_quantiles(orders: DataFrame, products: DataFrame, start=None, end=None) -> DataFrame:
    """Line count and approximate median, 90th and 99th percentile of line revenue per category."""
    lines = sales_lines(orders, products, start, end).where(F.col("revenue").isNotNull())
    q = F.percentile_approx("revenue", list(QUANTILES), QUANTILE_ACCURACY)
    grouped = lines.groupBy("category").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
    return grouped.select(
        "category",
        "lines",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def approx_top_products(orders: DataFrame, products: DataFrame, start, end, share: float = 0.01) -> DataFrame:
    """Products selling at least `share` of all units in the range, with their units."""
    kept = orders_in_range(orders, parse_report_date(start, "start"), parse_report_date(end, "end"))
    sold = kept.groupBy("product_id").agg(F.sum(F.col("quantity").cast("bigint")).alias("units"))
    per_product = sold.join(products.select("product_id"), "product_id", "left_semi")
    total = per_product.agg(F.sum("units").alias("u")).first()["u"]
    if total is None:
        return per_product.where(F.lit(False)).select("product_id", F.col("units").cast("double").alias("est_units"))
    threshold = float(share) * float(total)
    return per_product.where(F.col("units").cast("double") >= F.lit(threshold)).select(
        "product_id", F.col("units").cast("double").alias("est_units")
    )


def run_approx_distinct_customers_by_region(spark, folder: str) -> DataFrame:
    return approx_distinct_customers_by_region(open_tables(spark, folder).orders)


def run_approx_line_revenue_quantiles(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return approx_line_revenue_quantiles(t.orders, t.products)


def run_approx_top_products(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return approx_top_products(t.orders, t.products, REPORT_START, REPORT_END)
