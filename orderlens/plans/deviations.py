"""Prices and revenue that stand out from what is usual at their time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.plans.breakdowns import daily_revenue_by_region
from orderlens.schema import REVENUE
from orderlens.sources.tables import open_tables

#: Orders are listed when their price differs from the last one by at least this share of it.
PRICE_CHANGE = 0.05
#: A day is compared with the same weekday of this many weeks before and after it.
WEEKS = 4
#: Days are listed when they lie this many usual deviations from the usual revenue.
LEAST_SCORE = 5.0
#: The usual deviation is taken to be at least this share of the usual revenue.
LEAST_SPREAD = 0.1
#: Makes the median deviation of a normal distribution its standard deviation.
NORMAL = 1.4826


def _differs(price: Column, other: Column, share: float) -> Column:
    return (price != other) & (F.abs(price - other).cast("double") >= F.abs(other).cast("double") * share)


def price_deviations(orders: DataFrame, change: float = PRICE_CHANGE) -> DataFrame:
    """Orders whose price differs from the one last charged for their product.

    A product's price of a day is the one most of its orders had, the lowest
    such if there are several. last_price is that of its last earlier day with
    orders, next_price that of the next one. lasted tells a change of price,
    where the next day is near the new price, from a single odd price; it is
    null if there is no next day yet. Orders without a product, date or price
    take no part, and neither do those of a product's first day.

    The windows go over one row per product and day, however many orders a
    product has.
    """
    priced = orders.where("product_id IS NOT NULL AND sale_date IS NOT NULL AND unit_price IS NOT NULL")
    days = priced.groupBy("product_id", "sale_date").agg(F.mode("unit_price", True).alias("price"))
    in_time = Window.partitionBy("product_id").orderBy("sale_date")
    days = days.select(
        "product_id",
        "sale_date",
        F.lag("price").over(in_time).alias("last_price"),
        F.lead("price").over(in_time).alias("next_price"),
    ).where(F.col("last_price").isNotNull())
    price, last = F.col("unit_price"), F.col("last_price")
    return (
        priced.join(days, ["product_id", "sale_date"])
        .where(_differs(price, last, change))
        .select(
            "order_id",
            "product_id",
            "sale_date",
            "unit_price",
            "last_price",
            "next_price",
            (~_differs(F.col("next_price"), price, change)).alias("lasted"),
        )
    )


def _median(values: Column) -> Column:
    """The median of an array of doubles, null if it is empty."""
    ordered, size = F.sort_array(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def revenue_anomalies(orders: DataFrame, products: DataFrame, start=None, end=None) -> DataFrame:
    """Days on which a region's revenue stands out from the same weekday of the weeks around.

    usual is the median revenue of those days, spread their median distance
    from it, and score how many usual deviations the day lies above or below.
    Days without orders count as zero revenue, so a day without any sales can
    stand out too. Regions are as written. Not judged are days with fewer than
    WEEKS such neighbours, and those where most of these had no revenue.
    """
    daily = daily_revenue_by_region(orders, products, start, end).where(F.col("sale_date").isNotNull())
    daily = daily.select("region", "sale_date", F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue"))
    span = daily.agg(F.min("sale_date").alias("first_day"), F.max("sale_date").alias("last_day"))
    every_day = F.explode(F.sequence("first_day", "last_day")).alias("sale_date")
    # span is a single row.
    calendar = daily.select("region").distinct().join(F.broadcast(span)).select("region", every_day, F.lit(0).cast(REVENUE).alias("revenue"))
    filled = daily.unionByName(calendar).groupBy("region", "sale_date").agg(F.sum("revenue").cast(REVENUE).alias("revenue"))

    weekday = Window.partitionBy("region", F.dayofweek("sale_date")).orderBy("sale_date")
    amount = F.col("revenue").cast("double")
    around = F.concat(
        F.collect_list(amount).over(weekday.rowsBetween(-WEEKS, -1)), F.collect_list(amount).over(weekday.rowsBetween(1, WEEKS))
    )
    judged = filled.withColumn("around", around).withColumn("usual", _median(F.col("around")))
    judged = judged.where((F.size("around") >= WEEKS) & (F.col("usual") > 0))
    distances = F.transform("around", lambda x: F.abs(x - F.col("usual")))
    deviation = F.greatest(F.col("spread") * NORMAL, F.col("usual") * LEAST_SPREAD)
    scored = judged.withColumn("spread", _median(distances)).withColumn("score", (amount - F.col("usual")) / deviation)
    return scored.where(F.abs("score") >= LEAST_SCORE).select("region", "sale_date", "revenue", "usual", "spread", "score")


PRICE_DEVIATIONS_SQL = f"""
WITH counts AS (SELECT product_id, sale_date, unit_price, COUNT(*) AS n FROM stored_orders
                WHERE product_id IS NOT NULL AND sale_date IS NOT NULL AND unit_price IS NOT NULL GROUP BY ALL),
prices AS (SELECT product_id, sale_date, unit_price AS price FROM counts
           QUALIFY row_number() OVER (PARTITION BY product_id, sale_date ORDER BY n DESC, unit_price) = 1),
beside AS (SELECT o.order_id, o.product_id, o.sale_date, o.unit_price,
             (SELECT arg_max(p.price, p.sale_date) FROM prices p
              WHERE p.product_id = o.product_id AND p.sale_date < o.sale_date) AS last_price,
             (SELECT arg_min(p.price, p.sale_date) FROM prices p
              WHERE p.product_id = o.product_id AND p.sale_date > o.sale_date) AS next_price
           FROM stored_orders o)
SELECT *, NOT (next_price <> unit_price AND CAST(abs(next_price - unit_price) AS DOUBLE)
               >= CAST(abs(unit_price) AS DOUBLE) * CAST({PRICE_CHANGE} AS DOUBLE)) AS lasted
FROM beside
WHERE unit_price <> last_price
  AND CAST(abs(unit_price - last_price) AS DOUBLE) >= CAST(abs(last_price) AS DOUBLE) * CAST({PRICE_CHANGE} AS DOUBLE)
"""

REVENUE_ANOMALIES_SQL = f"""
WITH lines AS (SELECT region, sale_date, CAST(quantity AS DECIMAL(10,0)) * unit_price * (1 - discount) AS revenue
               FROM stored_orders JOIN stored_products USING (product_id) WHERE sale_date IS NOT NULL),
span AS (SELECT MIN(sale_date) AS first_day, MAX(sale_date) AS last_day FROM lines),
calendar AS (SELECT region, CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS sale_date
             FROM (SELECT DISTINCT region FROM lines), span),
filled AS (SELECT c.region, c.sale_date, CAST(COALESCE(SUM(l.revenue), 0) AS DECIMAL(38,4)) AS revenue
           FROM calendar c LEFT JOIN lines l ON l.sale_date = c.sale_date AND l.region IS NOT DISTINCT FROM c.region
           GROUP BY ALL),
pairs AS (SELECT a.region, a.sale_date, a.revenue, CAST(b.revenue AS DOUBLE) AS other
          FROM filled a JOIN filled b ON a.region IS NOT DISTINCT FROM b.region
           AND abs(a.sale_date - b.sale_date) BETWEEN 1 AND {7 * WEEKS} AND abs(a.sale_date - b.sale_date) % 7 = 0),
usual AS (SELECT *, median(other) OVER (PARTITION BY region, sale_date) AS usual FROM pairs),
judged AS (SELECT region, sale_date, revenue, usual, median(abs(other - usual)) AS spread
           FROM usual WHERE usual > 0 GROUP BY ALL HAVING COUNT(*) >= {WEEKS}),
scored AS (SELECT *, (CAST(revenue AS DOUBLE) - usual) / greatest(spread * {NORMAL}, usual * {LEAST_SPREAD}) AS score FROM judged)
SELECT * FROM scored WHERE abs(score) >= {LEAST_SCORE}
"""


def run_price_deviations(spark, folder: str) -> DataFrame:
    return price_deviations(open_tables(spark, folder).orders)


def run_revenue_anomalies(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return revenue_anomalies(t.orders, t.products)
