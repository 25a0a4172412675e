"""Discounted revenue over a sale-date range: total, cells and breakdowns.

Each breakdown is one hash aggregation over the order lines: a partial
aggregate runs before the shuffle, so only one row per key and partition
crosses the network, however many lines a hot key has. The report computes
the (product_name, category, region) cells once and derives all roll-ups
from them with grouping sets, so the fact rows are scanned and shuffled
once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.sales import REPORT_END, REPORT_START, parse_report_date, sales_lines
from orderlens.functions.columns import revenue_sum
from orderlens.schema import REVENUE
from orderlens.sources.tables import open_tables


def _lines(orders, products, start, end, region):
    start_date = parse_report_date(start, "start")
    end_date = parse_report_date(end, "end")
    return sales_lines(orders, products, start_date, end_date, region or None)


def revenue_cells(orders: DataFrame, products: DataFrame, start, end, region: str | None = None) -> DataFrame:
    """Revenue per (product_name, category, region); null values form their own cells."""
    lines = _lines(orders, products, start, end, region)
    return cells_of(lines)


def cells_of(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_name", "category", "region").agg(revenue_sum().alias("revenue"))


def revenue_total(orders: DataFrame, products: DataFrame, start, end, region: str | None = None) -> DataFrame:
    """One row: the exact total, 0 when nothing matches."""
    lines = _lines(orders, products, start, end, region)
    return lines.agg(F.coalesce(revenue_sum(), F.lit(0).cast(REVENUE)).alias("total_revenue"))


def _breakdown(orders, products, start, end, region, key: str) -> DataFrame:
    lines = _lines(orders, products, start, end, region)
    return lines.groupBy(key).agg(revenue_sum().alias("revenue"))


def revenue_by_product(orders: DataFrame, products: DataFrame, start, end, region: str | None = None) -> DataFrame:
    """Revenue per product name; ids that share a name merge."""
    return _breakdown(orders, products, start, end, region, "product_name")


def revenue_by_category(orders: DataFrame, products: DataFrame, start, end, region: str | None = None) -> DataFrame:
    """Revenue per product category, as the products table holds it now."""
    return _breakdown(orders, products, start, end, region, "category")


def revenue_by_region(orders: DataFrame, products: DataFrame, start, end, region: str | None = None) -> DataFrame:
    """Revenue per order region, spellings taken as written."""
    return _breakdown(orders, products, start, end, region, "region")


_DIMENSIONS = ("product_name", "category", "region")
_DIMENSION_LABELS = {"product_name": "product", "category": "category", "region": "region"}


def report_from_cells(cells: DataFrame, *by: str) -> DataFrame:
    """Long-form report (dimension, key, total_revenue) from revenue cells, one for each value of the `by` columns.

    Without `by` the total row is a global aggregate, so it exists even when
    there are no cells. The three breakdowns are grouping sets over the cells; grouping_id
    tells a breakdown's own null key apart from the rolled-up columns.
    """
    total = cells.groupBy(*by).agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(REVENUE).alias("total_revenue")).select(
        *by, F.lit("total").alias("dimension"), F.lit(None).cast("string").alias("key"), "total_revenue"
    )
    grouped = cells.groupingSets([[*by, d] for d in _DIMENSIONS], *by, *_DIMENSIONS).agg(
        F.sum("revenue").cast(REVENUE).alias("total_revenue"), F.grouping_id().alias("gid")
    )
    # grouping_id sets a bit for every column rolled up; the first column is the high bit. `by` columns never are.
    width = len(_DIMENSIONS)
    dimension = None
    key = None
    for position, column in enumerate(_DIMENSIONS):
        gid = (1 << width) - 1 - (1 << (width - 1 - position))
        label = _DIMENSION_LABELS[column]
        dimension = F.when(F.col("gid") == gid, F.lit(label)) if dimension is None else dimension.when(F.col("gid") == gid, F.lit(label))
        key = F.when(F.col("gid") == gid, F.col(column)) if key is None else key.when(F.col("gid") == gid, F.col(column))
    breakdowns = grouped.select(*by, dimension.alias("dimension"), key.alias("key"), "total_revenue")
    return total.unionByName(breakdowns)


def revenue_report(orders: DataFrame, products: DataFrame, start, end, region: str | None = None) -> DataFrame:
    """Total and breakdowns by product name, category and region, in long form.

    Dates are checked before any data is read.
    """
    lines = _lines(orders, products, start, end, region)
    return report_from_cells(cells_of(lines))


_LINES_SQL = """
  SELECT p.product_name, p.category, o.region, o.quantity, o.sale_date,
         CAST(o.quantity AS DECIMAL(10,0)) * o.unit_price * (1 - o.discount) AS revenue
  FROM stored_orders o JOIN stored_products p ON o.product_id = p.product_id
  WHERE o.sale_date BETWEEN DATE '{start}' AND DATE '{end}'
"""

REVENUE_CELLS_SQL = (
    "WITH lines AS (" + _LINES_SQL + ")\n"
    "SELECT product_name, category, region, CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue\n"
    "FROM lines GROUP BY product_name, category, region"
)
REVENUE_TOTAL_SQL = (
    "WITH lines AS (" + _LINES_SQL + ")\n"
    "SELECT CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,4)) AS total_revenue FROM lines"
)
REVENUE_BY_PRODUCT_SQL = (
    "WITH lines AS (" + _LINES_SQL + ")\n"
    "SELECT product_name, CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue FROM lines GROUP BY product_name"
)
REVENUE_BY_CATEGORY_SQL = (
    "WITH lines AS (" + _LINES_SQL + ")\n"
    "SELECT category, CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue FROM lines GROUP BY category"
)
REVENUE_BY_REGION_SQL = (
    "WITH lines AS (" + _LINES_SQL + ")\n"
    "SELECT region, CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue FROM lines GROUP BY region"
)
REVENUE_REPORT_SQL = (
    "WITH lines AS (" + _LINES_SQL + ")\n"
    "SELECT 'total' AS dimension, CAST(NULL AS VARCHAR) AS key,\n"
    "       CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,4)) AS total_revenue FROM lines\n"
    "UNION ALL SELECT 'product', product_name, CAST(SUM(revenue) AS DECIMAL(38,4)) FROM lines GROUP BY product_name\n"
    "UNION ALL SELECT 'category', category, CAST(SUM(revenue) AS DECIMAL(38,4)) FROM lines GROUP BY category\n"
    "UNION ALL SELECT 'region', region, CAST(SUM(revenue) AS DECIMAL(38,4)) FROM lines GROUP BY region"
)


def _run(fn):
    def runner(spark, folder: str) -> DataFrame:
        t = open_tables(spark, folder)
        return fn(t.orders, t.products, REPORT_START, REPORT_END)

    runner.__name__ = f"run_{fn.__name__}"
    runner.__doc__ = f"{fn.__name__} over every stored sale date of the tables in `folder`."
    return runner


run_revenue_cells = _run(revenue_cells)
run_revenue_total = _run(revenue_total)
run_revenue_by_product = _run(revenue_by_product)
run_revenue_by_category = _run(revenue_by_category)
run_revenue_by_region = _run(revenue_by_region)
run_revenue_report = _run(revenue_report)
