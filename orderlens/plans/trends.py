"""How sales develop: returning customers, reasons for revenue changes, and later revisions of past months.

All three sum up orders first and do the rest on the sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import line_revenue, month_start, revenue_sum, utc_date
from orderlens.plans.feed_audit import file_outcomes
from orderlens.plans.loads import given_tables
from orderlens.plans.refresh import accepted_typed
from orderlens.plans.replay import REPLAY_TYPED_SQL
from orderlens.plans.sales import date_literal, date_range_filter, sales_lines
from orderlens.schema import REVENUE
from orderlens.sources.snapshots import Tables
from orderlens.sources.tables import open_tables

#: Length in days of the two periods that revenue_change_drivers compares.
PERIOD_DAYS = 365

#: Stands for the time before the first delivery.
BEFORE_DELIVERIES = dt.date(1, 1, 1)


def _or_zero(total: Column) -> Column:
    return F.coalesce(total, F.lit(0)).cast(REVENUE)


def customer_retention(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per month of first order and number of months since: customers who ordered, their orders and revenue.

    Orders without a customer or a sale date, or of an unknown product, don't count.
    """
    lines = sales_lines(orders, products).where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    monthly = lines.groupBy("customer_id", month_start().alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), revenue_sum().alias("revenue")
    )
    dated = monthly.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    since = F.months_between("month", "cohort").cast("int")
    grouped = dated.groupBy("cohort", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("orders").alias("orders"),
        _or_zero(F.sum("revenue")).alias("revenue"),
    )
    # Everyone in a cohort ordered in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return grouped.select("cohort", "months_since", size.alias("cohort_size"), "customers", "orders", "revenue")


def last_two_periods(orders: DataFrame, days: int = PERIOD_DAYS) -> tuple[tuple[dt.date, dt.date], tuple[dt.date, dt.date]] | None:
    """The `days` days that end with the latest sale, and those before them; None without dated orders."""
    last = orders.agg(F.max("sale_date")).first()[0]
    if last is None:
        return None
    middle = last - dt.timedelta(days=days)
    return (middle - dt.timedelta(days=days - 1), middle), (middle + dt.timedelta(days=1), last)


def revenue_change_drivers(
    orders: DataFrame, products: DataFrame, earlier: tuple[dt.date, dt.date], later: tuple[dt.date, dt.date]
) -> DataFrame:
    """Per category: revenue in two periods, and how much of the change is due to what.

    volume: more or fewer units at the earlier price; price: a different
    revenue per unit; assortment: products without units in one of the periods.
    """
    sums = []
    for number, (start, end) in enumerate((earlier, later), start=1):
        inside = date_range_filter(start, end)
        sums.append(F.coalesce(F.sum(F.when(inside, F.col("quantity").cast("bigint"))), F.lit(0)).alias(f"q{number}"))
        sums.append(_or_zero(F.sum(F.when(inside, line_revenue()))).alias(f"r{number}"))
    kept = orders.where(date_range_filter(*earlier) | date_range_filter(*later))
    stats = kept.groupBy("product_id").agg(*sums).join(products.select("product_id", "category"), "product_id")
    r1, r2 = F.col("r1").cast("double"), F.col("r2").cast("double")
    both = (F.col("q1") > 0) & (F.col("q2") > 0)
    volume = F.when(both, (F.col("q2") - F.col("q1")) * r1 / F.col("q1")).otherwise(0.0)
    price = F.when(both, r2 - F.col("q2") * r1 / F.col("q1")).otherwise(0.0)
    assortment = F.when(both, F.lit(0)).otherwise(F.col("r2") - F.col("r1"))
    return stats.groupBy("category").agg(
        F.sum("r1").cast(REVENUE).alias("revenue_before"),
        F.sum("r2").cast(REVENUE).alias("revenue_after"),
        F.round(F.sum(volume), 4).alias("volume"),
        F.round(F.sum(price), 4).alias("price"),
        F.sum(assortment).cast(REVENUE).alias("assortment"),
    )


def revenue_revisions(feed_lines: DataFrame, feed_files: DataFrame, stored: Tables) -> DataFrame:
    """Per delivery month and sale month: the revenue and orders that deliveries changed, and the figures afterwards.

    An order counts under its last version from the month that delivered it
    until the month that delivered the next one, and only once its product is
    known. Each version therefore adds to its sale month when it starts and
    takes the same away when it ends, and no month's store has to be rebuilt.
    """
    accepted = file_outcomes(feed_lines, feed_files).where("outcome = 'accepted'").select("feed_file")
    typed = accepted_typed(
        feed_lines.join(accepted, "feed_file", "left_semi"), feed_files.join(accepted, "feed_file", "left_semi")
    ).withColumn("start", month_start(utc_date("received_at")))

    values = ["product_id", month_start().alias("sale_month"), line_revenue().alias("revenue")]
    delivered = typed.groupBy("order_id", "start").agg(F.max(F.struct("feed_file", "record_no", *values)).alias("version"))
    before = stored.orders.select(
        "order_id",
        date_literal(BEFORE_DELIVERIES).alias("start"),
        F.struct(F.lit(None).cast("string").alias("feed_file"), F.lit(None).cast("bigint").alias("record_no"), *values).alias("version"),
    )
    months = Window.partitionBy("order_id").orderBy("start")
    versions = delivered.unionByName(before).select(
        "start",
        F.lead("start").over(months).alias("end"),
        # A file that comes late doesn't override one whose path sorts after it.
        F.max("version").over(months.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("version"),
    )
    sums = versions.where("version.sale_month is not null").groupBy("start", "end", "version.product_id", "version.sale_month").agg(
        _or_zero(F.sum("version.revenue")).alias("revenue"), F.count(F.lit(1)).alias("orders")
    )

    known = stored.products.select("product_id", date_literal(BEFORE_DELIVERIES).alias("start")).unionByName(typed.select("product_id", "start"))
    known = known.groupBy("product_id").agg(F.min("start").alias("known_from"))
    counted = sums.join(known, "product_id").withColumn("start", F.greatest("start", "known_from"))
    counted = counted.where(F.col("end").isNull() | (F.col("start") < F.col("end")))
    added = counted.select(F.col("start").alias("delivery_month"), "sale_month", "revenue", "orders")
    removed = counted.where(F.col("end").isNotNull()).select(
        F.col("end").alias("delivery_month"), "sale_month", (-F.col("revenue")).alias("revenue"), (-F.col("orders")).alias("orders")
    )
    changes = added.unionByName(removed).groupBy("delivery_month", "sale_month").agg(
        F.sum("revenue").cast(REVENUE).alias("revenue_change"), F.sum("orders").alias("orders_change")
    )
    so_far = Window.partitionBy("sale_month").orderBy("delivery_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    figures = changes.select(
        "delivery_month",
        "sale_month",
        F.sum("revenue_change").over(so_far).cast(REVENUE).alias("revenue"),
        F.sum("orders_change").over(so_far).alias("orders"),
        "revenue_change",
        "orders_change",
    )
    changed = (F.col("revenue_change") != 0) | (F.col("orders_change") != 0)
    return figures.where((F.col("delivery_month") > date_literal(BEFORE_DELIVERIES)) & changed)


_LINES_SQL = """lines AS (
  SELECT o.*, p.category, CAST(o.quantity AS DECIMAL(10,0)) * o.unit_price * (1 - o.discount) AS revenue
  FROM stored_orders o JOIN stored_products p ON o.product_id = p.product_id)
"""

CUSTOMER_RETENTION_SQL = "WITH " + _LINES_SQL + """,
dated AS (SELECT customer_id, revenue, date_trunc('month', sale_date) AS m,
                 MIN(date_trunc('month', sale_date)) OVER (PARTITION BY customer_id) AS c
          FROM lines WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
sizes AS (SELECT c, COUNT(DISTINCT customer_id) AS size FROM dated GROUP BY c)
SELECT CAST(c AS DATE) AS cohort, CAST(date_diff('month', c, m) AS INTEGER) AS months_since, CAST(any_value(size) AS BIGINT) AS cohort_size,
       CAST(COUNT(DISTINCT customer_id) AS BIGINT) AS customers, CAST(COUNT(*) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,4)) AS revenue
FROM dated JOIN sizes USING (c) GROUP BY c, m
"""

REVENUE_CHANGE_DRIVERS_SQL = "WITH " + _LINES_SQL + """,
latest AS (SELECT MAX(sale_date) AS d FROM stored_orders),
near AS (SELECT lines.*, d - sale_date AS age FROM lines, latest WHERE d - sale_date < 730),
stats AS (SELECT product_id, category,
                 COALESCE(SUM(quantity) FILTER (WHERE age >= 365), 0) AS q1, COALESCE(SUM(revenue) FILTER (WHERE age >= 365), 0) AS r1,
                 COALESCE(SUM(quantity) FILTER (WHERE age < 365), 0) AS q2, COALESCE(SUM(revenue) FILTER (WHERE age < 365), 0) AS r2
          FROM near GROUP BY product_id, category)
SELECT category, CAST(SUM(r1) AS DECIMAL(38,4)) AS revenue_before, CAST(SUM(r2) AS DECIMAL(38,4)) AS revenue_after,
       round(SUM(CASE WHEN q1 > 0 AND q2 > 0 THEN CAST(q2 - q1 AS DOUBLE) * CAST(r1 AS DOUBLE) / CAST(q1 AS DOUBLE) ELSE 0 END), 4) AS volume,
       round(SUM(CASE WHEN q1 > 0 AND q2 > 0 THEN CAST(r2 AS DOUBLE) - CAST(q2 AS DOUBLE) * CAST(r1 AS DOUBLE) / CAST(q1 AS DOUBLE) ELSE 0 END), 4) AS price,
       CAST(SUM(CASE WHEN q1 > 0 AND q2 > 0 THEN 0 ELSE r2 - r1 END) AS DECIMAL(38,4)) AS assortment
FROM stats GROUP BY category
"""

# Rebuilds the store at the end of every delivery month.
REVENUE_REVISIONS_SQL = REPLAY_TYPED_SQL + """,
deliveries AS (SELECT DISTINCT date_trunc('month', timezone('UTC', received_at)) AS d FROM feed_files),
stages AS (SELECT d FROM deliveries UNION ALL SELECT TIMESTAMP '0001-01-01'),
versions AS (
  SELECT d, order_id, product_id, sale_date, quantity, unit_price, discount
  FROM stages JOIN typed ON date_trunc('month', timezone('UTC', received_at)) <= d
  QUALIFY row_number() OVER (PARTITION BY d, order_id ORDER BY feed_file DESC, record_no DESC) = 1),
stores AS (
  SELECT * FROM versions
  UNION ALL SELECT d, order_id, product_id, sale_date, quantity, unit_price, discount FROM stages, stored_orders s
  WHERE NOT EXISTS (SELECT 1 FROM versions v WHERE v.d = stages.d AND v.order_id = s.order_id)),
known AS (
  SELECT d, product_id FROM stages, stored_products
  UNION SELECT d, product_id FROM stages JOIN typed ON date_trunc('month', timezone('UTC', received_at)) <= d),
figures AS (
  SELECT d, date_trunc('month', sale_date) AS m, COUNT(*) AS orders,
         COALESCE(SUM(CAST(quantity AS DECIMAL(10,0)) * unit_price * (1 - discount)), 0) AS revenue
  FROM stores JOIN known USING (d, product_id) WHERE sale_date IS NOT NULL GROUP BY ALL),
grid AS (SELECT d, m, COALESCE(revenue, 0) AS revenue, COALESCE(orders, 0) AS orders
         FROM stages CROSS JOIN (SELECT DISTINCT m FROM figures) LEFT JOIN figures USING (d, m)),
steps AS (SELECT *, revenue - lag(revenue) OVER w AS rc, orders - lag(orders) OVER w AS oc
          FROM grid WINDOW w AS (PARTITION BY m ORDER BY d))
SELECT CAST(d AS DATE) AS delivery_month, CAST(m AS DATE) AS sale_month, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       CAST(orders AS BIGINT) AS orders, CAST(rc AS DECIMAL(38,4)) AS revenue_change, CAST(oc AS BIGINT) AS orders_change
FROM steps WHERE rc <> 0 OR oc <> 0
"""


def run_customer_retention(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return customer_retention(t.orders, t.products)


def run_revenue_change_drivers(spark, folder: str) -> DataFrame:
    """The last 365 days of sales against the 365 days before."""
    t = open_tables(spark, folder)
    # Without a dated order any two periods are equally empty.
    periods = last_two_periods(t.orders) or ((BEFORE_DELIVERIES, BEFORE_DELIVERIES),) * 2
    return revenue_change_drivers(t.orders, t.products, *periods)


def run_revenue_revisions(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return revenue_revisions(t.feed_lines, t.feed_files, given_tables(spark, folder))
