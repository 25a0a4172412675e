"""Revenue by month, region, category and payment method, with all subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import line_revenue, revenue_sum, units_sum
from orderlens.session import written
from orderlens.sources.tables import open_tables

#: Those that usually have the most values come first; see with_subtotals().
SUBTOTAL_COLUMNS = ("month", "region", "category", "payment_method")


def _sums(rows: DataFrame, *by: str) -> DataFrame:
    return rows.groupBy(*by).agg(F.sum("orders").alias("orders"), units_sum("units").alias("units"), revenue_sum().alias("revenue"))


def finest_sums(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue for each combination of SUBTOTAL_COLUMNS.

    Orders are summed up by product first, so that a hot product is a few
    rows when it meets its category. Orders of unknown products don't count.
    """
    lines = orders.select(
        "product_id",
        F.trunc("sale_date", "month").alias("month"),
        "region",
        "payment_method",
        F.lit(1).alias("orders"),
        F.col("quantity").alias("units"),
        line_revenue().alias("revenue"),
    )
    by_product = _sums(lines, "product_id", "month", "region", "payment_method")
    return _sums(by_product.join(products.select("product_id", "category"), "product_id"), *SUBTOTAL_COLUMNS)


def with_subtotals(finest: DataFrame) -> DataFrame:
    """finest and its subtotals over every choice of columns.

    level names the columns that a row is for; the others are null. A null in
    a column that level names stands for the orders without a value there.
    Sums without any value are null. Without orders there is no row at all.

    One column after the other is summed away from all rows there are by
    then. So each subtotal comes from one with a single column more, the one
    with the fewest values, and the orders themselves are read once.
    """
    rows = finest.withColumn("level", F.array(*map(F.lit, SUBTOTAL_COLUMNS)))
    for column in SUBTOTAL_COLUMNS:
        rows = written(rows, "subtotals")
        others = [c for c in SUBTOTAL_COLUMNS if c != column]
        sums = _sums(rows, "level", *others).withColumn(column, F.lit(None).cast(rows.schema[column].dataType))
        rows = rows.unionByName(sums.withColumn("level", F.array_remove("level", column)))
    return rows.select(F.array_join("level", ",").alias("level"), *SUBTOTAL_COLUMNS, "orders", "units", "revenue")


def revenue_subtotals(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Orders, units and revenue by month, region, category and payment method, with all subtotals."""
    return with_subtotals(finest_sums(orders, products))


REVENUE_SUBTOTALS_SQL = """
WITH lines AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, region, category, payment_method, quantity,
         CAST(quantity AS DECIMAL(10,0)) * unit_price * (1 - discount) AS revenue
  FROM stored_orders JOIN stored_products USING (product_id))
SELECT concat_ws(',', CASE WHEN GROUPING(month) = 0 THEN 'month' END, CASE WHEN GROUPING(region) = 0 THEN 'region' END,
                 CASE WHEN GROUPING(category) = 0 THEN 'category' END,
                 CASE WHEN GROUPING(payment_method) = 0 THEN 'payment_method' END) AS level,
       month, region, category, payment_method,
       COUNT(*) AS orders, CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue
FROM lines GROUP BY CUBE (month, region, category, payment_method)
"""


def run_revenue_subtotals(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return revenue_subtotals(t.orders, t.products)
