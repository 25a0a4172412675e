"""Monthly publishing: load what was delivered, then report on every sale month.

All months are computed together from one sum per month, product and region,
so the orders are read once however many months there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import line_revenue, month_start, revenue_sum, units_sum
from orderlens.plans.documents import nest_revenue, nest_top_products, report_json
from orderlens.plans.feed_audit import quarantine_rejected_files
from orderlens.plans.loads import given_tables
from orderlens.plans.ranking import roll_up_regions, top_within
from orderlens.plans.replay import REPLAY_BASE_SQL, replay_feed_history
from orderlens.plans.revenue import report_from_cells
from orderlens.plans.sales import DEFAULT_LIMIT
from orderlens.schema import REVENUE
from orderlens.session import work_folder, written
from orderlens.sources.snapshots import SnapshotStore, Tables
from orderlens.sources.tables import open_tables

_STAT = ("rank", "product_id", "name", "category", "total_sold", "total_revenue")


def monthly_sums(orders: DataFrame) -> DataFrame:
    """Units and revenue per sale month, product and region; 0 where every value is missing."""
    lines = orders.where(F.col("sale_date").isNotNull()).withColumn("revenue", line_revenue())
    return lines.groupBy(month_start().alias("month"), "product_id", "region").agg(
        F.coalesce(units_sum(), F.lit(0)).alias("total_sold"), F.coalesce(revenue_sum(), F.lit(0)).cast(REVENUE).alias("total_revenue")
    )


def monthly_revenue(sums: DataFrame, products: DataFrame) -> DataFrame:
    """The revenue report of each month: (month, dimension, key, total_revenue).

    A month whose orders are all of unknown products has a total of 0 and nothing else.
    """
    known = sums.join(products.select("product_id", "product_name", "category"), "product_id")
    report = report_from_cells(known.withColumnRenamed("total_revenue", "revenue"), "month")
    others = sums.select("month").distinct().join(known, "month", "left_anti")
    none = F.lit(None).cast("string")
    return report.unionByName(others.select("month", F.lit("total").alias("dimension"), none.alias("key"), F.lit(0).cast(REVENUE).alias("total_revenue")))


def monthly_rankings(sums: DataFrame, products: DataFrame, limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The top-products report of each month: (month, scope, scope_key, rank, ...)."""
    by_region = sums.join(products.select("product_id", F.col("product_name").alias("name"), "category"), "product_id")
    overall = roll_up_regions(by_region, "month")
    none = F.lit(None).cast("string")
    parts = [
        top_within(stats, group, limit).select("month", F.lit(scope).alias("scope"), key.alias("scope_key"), *_STAT)
        for scope, stats, group, key in (
            ("overall", overall, ["month"], none),
            ("category", overall, ["month", "category"], F.col("category")),
            ("region", by_region, ["month", "region"], F.col("region")),
        )
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def monthly_documents(revenue: DataFrame, rankings: DataFrame) -> DataFrame:
    """(month, report, document): both reports of each month as JSON."""
    totals = report_json(nest_revenue(revenue, "month"), "month")
    # Every month has a revenue report, but not always a ranking.
    ranked = totals.select("month").join(report_json(nest_top_products(rankings, "month"), "month"), "month", "left")
    return totals.withColumn("report", F.lit("revenue")).unionByName(
        ranked.fillna("{}", ["document"]).withColumn("report", F.lit("products"))
    )


def publish_monthly_reports(
    store: SnapshotStore, feed_lines: DataFrame, feed_files: DataFrame, folder: str, base: Tables | None = None, limit: int = DEFAULT_LIMIT
) -> DataFrame:
    """Applies all accepted files to the store and writes the reports of every sale month to a new `folder`.

    The folder gets quarantine/ (records of rejected files, with the reason),
    reports/ (both reports in long form, which is also returned) and
    documents/ (one JSON document per report and month). All reports are of
    the snapshot that the load published.
    """
    spark = store.spark
    snapshot = replay_feed_history(store, feed_lines, feed_files, base)
    outcomes = spark.read.parquet(f"{store.root}/{snapshot.note['file_outcomes']}")
    quarantine_rejected_files(feed_lines, feed_files, outcomes).write.parquet(f"{folder}/quarantine")

    tables = store.read(snapshot)
    sums = written(monthly_sums(tables.orders), "monthly-sums")
    revenue = written(monthly_revenue(sums, tables.products), "monthly-revenue")
    rankings = written(monthly_rankings(sums, tables.products, limit), "monthly-rankings")
    monthly_documents(revenue, rankings).write.partitionBy("report", "month").text(f"{folder}/documents")

    first = revenue.select(
        "month", F.lit("revenue").alias("report"), F.col("dimension").alias("part"), F.col("key").alias("part_key"), "total_revenue"
    )
    second = rankings.withColumnsRenamed({"scope": "part", "scope_key": "part_key"}).withColumn("report", F.lit("products"))
    reports = first.unionByName(second, allowMissingColumns=True).select("month", "report", "part", "part_key", *_STAT)
    reports.write.parquet(f"{folder}/reports")
    return spark.read.parquet(f"{folder}/reports")


PUBLISH_MONTHLY_REPORTS_SQL = REPLAY_BASE_SQL + """,
dated AS (SELECT *, CAST(date_trunc('month', sale_date) AS DATE) AS month FROM replayed_orders WHERE sale_date IS NOT NULL),
lines AS (SELECT month, region, product_id, product_name AS name, category, quantity,
                 CAST(quantity AS DECIMAL(10,0)) * unit_price * (1 - discount) AS revenue
          FROM dated JOIN replayed_products USING (product_id)),
revenue AS (
  SELECT month, 'total' AS part, NULL AS part_key, SUM(revenue) AS r
  FROM (SELECT DISTINCT month FROM dated) LEFT JOIN lines USING (month) GROUP BY month
  UNION ALL SELECT month, 'product', name, SUM(revenue) FROM lines GROUP BY month, name
  UNION ALL SELECT month, 'category', category, SUM(revenue) FROM lines GROUP BY month, category
  UNION ALL SELECT month, 'region', region, SUM(revenue) FROM lines GROUP BY month, region),
parts AS (
  SELECT 'overall' AS part, NULL AS part_key, * FROM lines
  UNION ALL SELECT 'category', category, * FROM lines
  UNION ALL SELECT 'region', region, * FROM lines),
stats AS (SELECT month, part, part_key, product_id, name, category, COALESCE(SUM(quantity), 0) AS sold, COALESCE(SUM(revenue), 0) AS r
          FROM parts GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month, part, part_key ORDER BY sold DESC, product_id) AS rank FROM stats)
SELECT month, 'revenue' AS report, part, part_key, NULL AS rank, NULL AS product_id, NULL AS name, NULL AS category,
       NULL AS total_sold, CAST(COALESCE(r, 0) AS DECIMAL(38,4)) AS total_revenue FROM revenue
UNION ALL SELECT month, 'products', part, part_key, rank, product_id, name, category, CAST(sold AS BIGINT), CAST(r AS DECIMAL(38,4))
FROM ranked WHERE rank <= {limit}
"""


def run_publish_monthly_reports(spark, folder: str) -> DataFrame:
    """Loads the folder's feed into a new store and publishes under the session's work folder."""
    t = open_tables(spark, folder)
    store = SnapshotStore(spark, work_folder(spark, "monthly-store"))
    return publish_monthly_reports(store, t.feed_lines, t.feed_files, work_folder(spark, "monthly-reports"), given_tables(spark, folder))
