"""Time series and other breakdowns of order-line revenue.

All are single hash aggregations over the order lines (partial aggregation
before the shuffle), optionally over a sale-date range that is pushed into
the scan. Customer names are joined after aggregating, so the join sees one
row per customer rather than one per order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import line_revenue, month_start, revenue_sum, units_sum
from orderlens.plans.sales import orders_in_range, resolve_limit, sales_lines
from orderlens.schema import SHIPPING_SUM
from orderlens.sources.tables import open_tables


def monthly_revenue_by_region(orders: DataFrame, products: DataFrame, start=None, end=None) -> DataFrame:
    """Revenue and line count per (first day of sale month, region)."""
    lines = sales_lines(orders, products, start, end).withColumn("month", month_start())
    return lines.groupBy("month", "region").agg(
        revenue_sum().alias("revenue"), F.count(F.lit(1)).alias("orders")
    )


def daily_revenue_by_region(orders: DataFrame, products: DataFrame, start=None, end=None) -> DataFrame:
    """Revenue and line count per (sale_date, region); days without lines have no row."""
    return sales_lines(orders, products, start, end).groupBy("sale_date", "region").agg(
        revenue_sum().alias("revenue"), F.count(F.lit(1)).alias("orders")
    )


def revenue_by_category_region(orders: DataFrame, products: DataFrame, start=None, end=None) -> DataFrame:
    """Revenue and units per (category, region)."""
    return sales_lines(orders, products, start, end).groupBy("category", "region").agg(
        revenue_sum().alias("revenue"), units_sum().alias("units")
    )


def revenue_by_payment_method(orders: DataFrame, products: DataFrame, start=None, end=None) -> DataFrame:
    """Revenue, shipping charged and line count per payment method."""
    return sales_lines(orders, products, start, end).groupBy("payment_method").agg(
        revenue_sum().alias("revenue"),
        F.sum("shipping_cost").cast(SHIPPING_SUM).alias("shipping"),
        F.count(F.lit(1)).alias("orders"),
    )


def customer_revenue(
    orders: DataFrame, products: DataFrame, customers: DataFrame, start=None, end=None
) -> DataFrame:
    """Lines, units, revenue and first/last sale per customer, with the stored name."""
    per_customer = sales_lines(orders, products, start, end).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        units_sum().alias("units"),
        revenue_sum().alias("revenue"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )
    names = customers.select("customer_id", "customer_name")
    return per_customer.join(names, "customer_id", "left").select(
        "customer_id", "customer_name", "orders", "units", "revenue", "first_sale", "last_sale"
    )


def monthly_top_products(orders: DataFrame, products: DataFrame, start=None, end=None, limit=None) -> DataFrame:
    """The N best-selling products by units in each sale month.

    Orders are summed up before the join, so a product with very many orders
    is one row per month there.
    """
    n = resolve_limit(limit)
    lines = orders_in_range(orders, start, end).withColumn("month", month_start()).withColumn("revenue", line_revenue())
    sums = lines.groupBy("month", "product_id").agg(units_sum().alias("total_sold"), revenue_sum().alias("total_revenue"))
    stats = sums.join(products.select("product_id", "product_name", "category"), "product_id")
    window = Window.partitionBy("month").orderBy(F.col("total_sold").desc(), F.col("product_id").asc())
    ranked = stats.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= F.lit(n))
    return ranked.select(
        "month",
        "rank",
        "product_id",
        F.col("product_name").alias("name"),
        "category",
        "total_sold",
        "total_revenue",
    )


def shared_product_names(products: DataFrame) -> DataFrame:
    """Product names held by two or more product ids, with the ids sorted."""
    grouped = (
        products.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(F.count(F.lit(1)).alias("ids"), F.sort_array(F.collect_list("product_id")).alias("product_ids"))
    )
    return grouped.where(F.col("ids") >= 2)


_LINES_SQL = """
  SELECT o.*, p.product_name, p.category,
         CAST(o.quantity AS DECIMAL(10,0)) * o.unit_price * (1 - o.discount) AS revenue
  FROM stored_orders o JOIN stored_products p ON o.product_id = p.product_id
"""

MONTHLY_REVENUE_BY_REGION_SQL = (
    "WITH lines AS (" + _LINES_SQL + ")\n"
    "SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, region,\n"
    "       CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue, CAST(COUNT(*) AS BIGINT) AS orders\n"
    "FROM lines GROUP BY ALL"
)
DAILY_REVENUE_BY_REGION_SQL = (
    "WITH lines AS (" + _LINES_SQL + ")\n"
    "SELECT sale_date, region, CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue, CAST(COUNT(*) AS BIGINT) AS orders\n"
    "FROM lines GROUP BY ALL"
)
REVENUE_BY_CATEGORY_REGION_SQL = (
    "WITH lines AS (" + _LINES_SQL + ")\n"
    "SELECT category, region, CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue,\n"
    "       CAST(SUM(quantity) AS BIGINT) AS units FROM lines GROUP BY ALL"
)
REVENUE_BY_PAYMENT_METHOD_SQL = (
    "WITH lines AS (" + _LINES_SQL + ")\n"
    "SELECT payment_method, CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue,\n"
    "       CAST(SUM(shipping_cost) AS DECIMAL(38,2)) AS shipping, CAST(COUNT(*) AS BIGINT) AS orders\n"
    "FROM lines GROUP BY ALL"
)
CUSTOMER_REVENUE_SQL = (
    "WITH lines AS (" + _LINES_SQL + "),\n"
    "agg AS (SELECT customer_id, CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(quantity) AS BIGINT) AS units,\n"
    "        CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue, MIN(sale_date) AS first_sale,\n"
    "        MAX(sale_date) AS last_sale FROM lines GROUP BY customer_id)\n"
    "SELECT a.customer_id, c.customer_name, a.orders, a.units, a.revenue, a.first_sale, a.last_sale\n"
    "FROM agg a LEFT JOIN stored_customers c ON a.customer_id = c.customer_id"
)
MONTHLY_TOP_PRODUCTS_SQL = (
    "WITH lines AS (" + _LINES_SQL + "),\n"
    "stats AS (SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, product_id, product_name AS name,\n"
    "          category, CAST(SUM(quantity) AS BIGINT) AS total_sold,\n"
    "          CAST(SUM(revenue) AS DECIMAL(38,4)) AS total_revenue FROM lines GROUP BY ALL),\n"
    "ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY total_sold DESC, product_id)\n"
    "           AS INTEGER) AS rank FROM stats)\n"
    "SELECT month, rank, product_id, name, category, total_sold, total_revenue FROM ranked WHERE rank <= {limit}"
)
SHARED_PRODUCT_NAMES_SQL = """
SELECT product_name, CAST(COUNT(*) AS BIGINT) AS ids, list_sort(list(product_id)) AS product_ids
FROM stored_products WHERE product_name IS NOT NULL GROUP BY product_name HAVING COUNT(*) >= 2
"""


def run_monthly_revenue_by_region(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return monthly_revenue_by_region(t.orders, t.products)


def run_daily_revenue_by_region(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return daily_revenue_by_region(t.orders, t.products)


def run_revenue_by_category_region(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return revenue_by_category_region(t.orders, t.products)


def run_revenue_by_payment_method(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return revenue_by_payment_method(t.orders, t.products)


def run_customer_revenue(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return customer_revenue(t.orders, t.products, t.customers)


def run_monthly_top_products(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return monthly_top_products(t.orders, t.products)


def run_shared_product_names(spark, folder: str) -> DataFrame:
    return shared_product_names(open_tables(spark, folder).products)
