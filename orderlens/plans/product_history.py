"""The names and categories products had over time, and revenue by the category at the time of sale."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import line_revenue, revenue_sum, utc_date
from orderlens.plans.loads import accepted_files, given_tables, known_outcomes
from orderlens.plans.refresh import accepted_typed
from orderlens.plans.replay import REPLAY_BASE_SQL, apply_accepted_records
from orderlens.plans.sales import date_literal
from orderlens.schema import REVENUE
from orderlens.session import written
from orderlens.sources.tables import open_tables

#: Sorts before every delivery.
_STORED = dt.date(1, 1, 1)


def product_history(typed: DataFrame, products: DataFrame) -> DataFrame:
    """Each name and category a product had, with its first and last day.

    typed: records of accepted files; products: the table before them.
    version counts from 1. first_day is null for what was there before the
    deliveries, last_day for what holds now. A file that comes late doesn't
    override one whose path sorts after it. Within a day only the last value counts.
    """
    values = ("product_name", "category")
    delivered = typed.where(F.col("product_id").isNotNull()).groupBy("product_id", utc_date("received_at").alias("day"))
    delivered = delivered.agg(F.max(F.struct("feed_file", "record_no", *values)).alias("record"))
    stored = products.select(
        "product_id",
        date_literal(_STORED).alias("day"),
        F.struct(F.lit(None).cast("string").alias("feed_file"), F.lit(None).cast("bigint").alias("record_no"), *values).alias("record"),
    )
    days = Window.partitionBy("product_id").orderBy("day")
    so_far = F.max("record").over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    held = delivered.unionByName(stored).select("product_id", "day", so_far.alias("record"))
    held = held.select("product_id", "day", F.struct(*[f"record.{v}" for v in values]).alias("held"))
    changed = held.withColumn("before", F.lag("held").over(days)).where("before is null or not (before <=> held)")
    return changed.select(
        "product_id",
        F.row_number().over(days).alias("version"),
        "held.product_name",
        "held.category",
        F.when(F.col("day") > date_literal(_STORED), F.col("day")).alias("first_day"),
        F.date_sub(F.lead("day").over(days), 1).alias("last_day"),
    )


def revenue_as_sold(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Revenue per category: as products were categorised on the day of sale, and as they are now.

    A product sold before it was known counts under its first category.
    Orders without a sale date or of an unknown product don't count. Both
    columns add up to the same total.
    """
    lines = orders.where(F.col("sale_date").isNotNull()).withColumn("revenue", line_revenue())
    sums = lines.groupBy("product_id", "sale_date").agg(revenue_sum().alias("revenue"))
    started = (F.col("version") == 1) | (F.col("sale_date") >= F.col("first_day"))
    now = F.col("last_day").isNull()
    then = started & (now | (F.col("sale_date") <= F.col("last_day")))
    dated = sums.join(history, "product_id").where(then | now)
    return dated.groupBy("category").agg(
        F.coalesce(F.sum(F.when(then, F.col("revenue"))), F.lit(0)).cast(REVENUE).alias("revenue_as_sold"),
        F.coalesce(F.sum(F.when(now, F.col("revenue"))), F.lit(0)).cast(REVENUE).alias("revenue_now"),
    )


# Looks up every day's products table anew.
REVENUE_AS_SOLD_SQL = REPLAY_BASE_SQL + """,
lines AS (SELECT o.product_id, sale_date, p.category, CAST(quantity AS DECIMAL(10,0)) * unit_price * (1 - discount) AS revenue
          FROM replayed_orders o JOIN replayed_products p USING (product_id) WHERE sale_date IS NOT NULL),
records AS (SELECT product_id, CAST(timezone('UTC', received_at) AS DATE) AS d, feed_file, record_no, category FROM typed
            UNION ALL SELECT product_id, DATE '0001-01-01', '', 0, category FROM stored_products),
known AS (SELECT product_id, MIN(d) AS since FROM records GROUP BY product_id),
asked AS (SELECT DISTINCT product_id, sale_date, greatest(sale_date, since) AS d FROM lines JOIN known USING (product_id)),
then_had AS (SELECT a.product_id, a.sale_date, r.category FROM asked a JOIN records r ON r.product_id = a.product_id AND r.d <= a.d
             QUALIFY row_number() OVER (PARTITION BY a.product_id, a.sale_date ORDER BY feed_file DESC, record_no DESC) = 1),
both_ways AS (
  SELECT t.category, revenue AS sold, 0 AS today FROM lines JOIN then_had t USING (product_id, sale_date)
  UNION ALL SELECT category, 0, revenue FROM lines)
SELECT category, CAST(COALESCE(SUM(sold), 0) AS DECIMAL(38,4)) AS revenue_as_sold,
       CAST(COALESCE(SUM(today), 0) AS DECIMAL(38,4)) AS revenue_now
FROM both_ways GROUP BY category
"""


def run_revenue_as_sold(spark, folder: str) -> DataFrame:
    """Writes the product history, then reports on the orders as all accepted files leave them."""
    t, stored = open_tables(spark, folder), given_tables(spark, folder)
    accepted = accepted_files(known_outcomes(spark, folder))
    typed = accepted_typed(t.feed_lines.join(accepted, "feed_file", "left_semi"), t.feed_files.join(accepted, "feed_file", "left_semi"))
    history = written(product_history(typed, stored.products), "product-history")
    return revenue_as_sold(apply_accepted_records(stored, typed).orders, history)
