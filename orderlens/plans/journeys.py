"""Categories that customers buy from one after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import written
from orderlens.sources.tables import open_tables


def _frequent(reached: DataFrame, min_customers: int) -> DataFrame:
    counts = reached.groupBy("journey").agg(F.count(F.lit(1)).alias("customers"))
    return written(counts.where(F.col("customers") >= min_customers), "journeys")


def category_journeys(orders: DataFrame, products: DataFrame, min_customers: int = 2, max_steps: int = 3) -> DataFrame:
    """Sequences of 2 to max_steps categories that at least min_customers customers went through.

    A customer goes through a journey by buying from its categories in this
    order, each on a later day than the one before; other orders may lie
    between. A category can occur repeatedly. share is the part of those who
    went through all but the last step. Orders without a customer, date or
    category don't count.

    For each customer and journey only the earliest day of its end is kept,
    as whatever can follow a later end can follow that one too. So a customer
    with very many orders has one row per journey. A journey is only made
    longer if enough customers went through it.
    """
    lines = orders.select("customer_id", "product_id", "sale_date").where("customer_id is not null and sale_date is not null")
    lines = lines.join(products.where("category is not null").select("product_id", "category"), "product_id")
    days = written(lines.groupBy("customer_id", "category").agg(F.collect_set("sale_date").alias("days")), "journeys")
    reached = days.select("customer_id", F.array("category").alias("journey"), F.array_min("days").alias("day"))
    before = _frequent(reached, min_customers)
    found = before.limit(0).select("journey", "customers", F.col("customers").alias("customers_before"))
    for _ in range(1, max_steps):
        later = F.array_min(F.filter("days", lambda d: d > F.col("day")))
        reached = reached.join(before.select("journey"), "journey", "left_semi").join(days, "customer_id")
        reached = reached.select("customer_id", F.concat("journey", F.array("category")).alias("journey"), later.alias("day"))
        reached = written(reached.where("day is not null"), "journeys")
        longer = _frequent(reached, min_customers)
        start = before.select(F.col("journey").alias("start"), F.col("customers").alias("customers_before"))
        same = F.slice("journey", 1, F.size("journey") - 1) == F.col("start")
        found = found.unionByName(longer.join(start, same).drop("start"))
        before = longer
    return found.withColumn("share", F.col("customers") / F.col("customers_before"))


CATEGORY_JOURNEYS_SQL = """
WITH bought AS (SELECT DISTINCT customer_id, category, sale_date FROM stored_orders JOIN stored_products USING (product_id)
                WHERE customer_id IS NOT NULL AND category IS NOT NULL AND sale_date IS NOT NULL),
counts AS (
  SELECT [category] AS journey, COUNT(DISTINCT customer_id) AS customers FROM bought GROUP BY ALL
  UNION ALL
  SELECT [a.category, b.category], COUNT(DISTINCT customer_id)
  FROM bought a JOIN bought b USING (customer_id) WHERE a.sale_date < b.sale_date GROUP BY ALL
  UNION ALL
  SELECT [a.category, b.category, c.category], COUNT(DISTINCT customer_id)
  FROM bought a JOIN bought b USING (customer_id) JOIN bought c USING (customer_id)
  WHERE a.sale_date < b.sale_date AND b.sale_date < c.sale_date GROUP BY ALL)
SELECT l.journey, l.customers, s.customers AS customers_before, l.customers / s.customers AS share
FROM counts l JOIN counts s ON s.journey = l.journey[1:-2] AND len(l.journey) = len(s.journey) + 1
WHERE l.customers >= 2
"""


def run_category_journeys(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return category_journeys(t.orders, t.products)
