"""Case- and accent-insensitive views: region spellings and the folded revenue report.

Folding (see orderlens.functions.fold) runs on distinct values only: the
distinct region spellings, or the distinct keys of the revenue cells, which
are small next to the order lines. The folded keys are joined back and all
grouping is done by Spark; each merged group is labelled with its byte-wise
smallest spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.fold import fold_keys, fold_text
from orderlens.plans.revenue import cells_of
from orderlens.plans.sales import REPORT_END, REPORT_START, parse_report_date, sales_lines
from orderlens.schema import REVENUE
from orderlens.session import written
from orderlens.sources.tables import open_tables


def region_variants(orders: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Region spellings whose fold equals another spelling's, with their merged key and counts."""
    stored = orders.where(F.col("region").isNotNull()).groupBy(F.col("region").alias("spelling")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    fed = feed_lines.where(F.col("region").isNotNull()).groupBy(F.col("region").alias("spelling")).agg(
        F.count(F.lit(1)).alias("feed_records")
    )
    spellings = stored.join(fed, "spelling", "full_outer")
    folded = fold_keys(spellings, "spelling", "folded")
    group = Window.partitionBy("folded")
    merged = (
        spellings.join(folded, "spelling", "inner")
        .withColumn("region_key", F.min("spelling").over(group))
        .withColumn("spellings", F.count(F.lit(1)).over(group))
    )
    return merged.where(F.col("spellings") >= 2).select(
        "spelling",
        "region_key",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("feed_records", F.lit(0)).cast("bigint").alias("feed_records"),
    )


_DIMENSIONS = (("product_name", "product"), ("category", "category"), ("region", "region"))


def revenue_report_folded(orders: DataFrame, products: DataFrame, start, end, region: str | None = None) -> DataFrame:
    """The revenue report with keys compared by fold; each key is its smallest spelling."""
    lines = sales_lines(orders, products, parse_report_date(start, "start"), parse_report_date(end, "end"))
    if region:
        target = fold_text(region)
        matching = fold_keys(lines, "region", "folded").where(F.col("folded") == F.lit(target)).select("region")
        lines = lines.join(matching, "region", "left_semi")
    cells = written(cells_of(lines), "cells")
    total = cells.agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE).alias("total_revenue")).select(
        F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("key"), "total_revenue"
    )
    parts = [total]
    for column, label in _DIMENSIONS:
        keyed = cells.join(fold_keys(cells, column, "folded"), column, "left")
        parts.append(
            keyed.groupBy("folded").agg(
                F.min(column).alias("key"), F.sum("revenue").cast(REVENUE).alias("total_revenue")
            ).select(F.lit(label).alias("dimension"), "key", "total_revenue")
        )
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


REGION_VARIANTS_SQL = """
WITH s AS (
  SELECT region AS spelling, COUNT(*) AS orders, 0 AS feed_records FROM stored_orders
  WHERE region IS NOT NULL GROUP BY region
  UNION ALL SELECT region, 0, COUNT(*) FROM feed_lines WHERE region IS NOT NULL GROUP BY region),
t AS (SELECT spelling, SUM(orders) AS orders, SUM(feed_records) AS feed_records,
             lower(strip_accents(spelling)) AS folded FROM s GROUP BY spelling),
g AS (SELECT *, min(spelling) OVER (PARTITION BY folded) AS region_key,
             COUNT(*) OVER (PARTITION BY folded) AS n FROM t)
SELECT spelling, region_key, CAST(orders AS BIGINT) AS orders, CAST(feed_records AS BIGINT) AS feed_records
FROM g WHERE n >= 2
"""

REVENUE_REPORT_FOLDED_SQL = """
WITH lines AS (
  SELECT p.product_name, p.category, o.region,
         CAST(o.quantity AS DECIMAL(10,0)) * o.unit_price * (1 - o.discount) AS revenue
  FROM stored_orders o JOIN stored_products p ON o.product_id = p.product_id
  WHERE o.sale_date BETWEEN DATE '{start}' AND DATE '{end}')
SELECT 'total' AS dimension, CAST(NULL AS VARCHAR) AS key,
       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,4)) AS total_revenue FROM lines
UNION ALL SELECT 'product', min(product_name), CAST(SUM(revenue) AS DECIMAL(38,4)) FROM lines
  GROUP BY lower(strip_accents(product_name))
UNION ALL SELECT 'category', min(category), CAST(SUM(revenue) AS DECIMAL(38,4)) FROM lines
  GROUP BY lower(strip_accents(category))
UNION ALL SELECT 'region', min(region), CAST(SUM(revenue) AS DECIMAL(38,4)) FROM lines
  GROUP BY lower(strip_accents(region))
"""


def run_region_variants(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return region_variants(t.orders, t.feed_lines)


def run_revenue_report_folded(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return revenue_report_folded(t.orders, t.products, REPORT_START, REPORT_END)
