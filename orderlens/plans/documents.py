"""Reports as the JSON documents the service returns.

The long-form reports stay distributed; a document is their final, one-row
form. Its size grows with the number of distinct keys (product names,
categories, regions, ranked products), never with the number of orders,
and it is assembled by a global aggregation whose partial step runs on the
executors. Exact decimal figures are converted to double once, here.
Empty maps and arrays become null, which `to_json` leaves out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.plans.ranking import top_products_report
from orderlens.plans.revenue import revenue_report
from orderlens.plans.sales import REPORT_END, REPORT_START
from orderlens.sources.tables import open_tables


def _non_empty_map(entries: F.Column) -> F.Column:
    m = F.map_from_entries(entries)
    return F.when(F.size(m) > 0, m)


def _entries_for(dimension: str) -> F.Column:
    keep = (F.col("dimension") == F.lit(dimension)) & F.col("key").isNotNull()
    return F.collect_list(F.when(keep, F.struct(F.col("key"), F.col("value"))))


def nest_revenue(report: DataFrame, *by: str) -> DataFrame:
    """One row, or one for each value of the `by` columns: total_revenue and the three key-to-revenue maps."""
    valued = report.withColumn("value", F.col("total_revenue").cast("double"))
    return valued.groupBy(*by).agg(
        F.coalesce(F.max(F.when(F.col("dimension") == "total", F.col("value"))), F.lit(0.0)).alias(
            "total_revenue"
        ),
        _non_empty_map(_entries_for("product")).alias("by_product"),
        _non_empty_map(_entries_for("category")).alias("by_category"),
        _non_empty_map(_entries_for("region")).alias("by_region"),
    )


def report_json(nested: DataFrame, *by: str) -> DataFrame:
    """A nested report row as one JSON document, beside its `by` columns.

    Null columns of the row are left out; inside them every field stays, null or not.
    """

    def entry(name: str) -> F.Column:
        listed = F.to_json(F.array(F.col(name)), {"ignoreNullFields": "false"})
        return F.when(F.col(name).isNotNull(), F.concat(F.lit(f'"{name}":'), F.substring(listed, F.lit(2), F.length(listed) - 2)))

    fields = [entry(name) for name in nested.columns if name not in by]
    return nested.select(*by, F.concat(F.lit("{"), F.concat_ws(",", *fields), F.lit("}")).alias("document"))


def revenue_report_document(orders: DataFrame, products: DataFrame, start, end, region: str | None = None) -> DataFrame:
    return report_json(nest_revenue(revenue_report(orders, products, start, end, region)))


def _stat() -> F.Column:
    return F.struct(
        F.col("product_id"),
        F.col("name"),
        F.col("category"),
        F.col("total_sold"),
        F.col("total_revenue").cast("double").alias("total_revenue"),
    )


def nest_top_products(report: DataFrame, *by: str) -> DataFrame:
    """One row, or one for each value of the `by` columns: top_overall and the per-category and per-region rankings.

    Each group's list is built from at most N rows, ordered by rank.
    """
    keyed = report.where(F.col("scope") == "overall").union(
        report.where((F.col("scope") != "overall") & F.col("scope_key").isNotNull())
    )
    lists = keyed.groupBy(*by, "scope", "scope_key").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("rank", _stat().alias("stat")))), lambda x: x["stat"]).alias(
            "stats"
        )
    )
    overall = F.first(F.when(F.col("scope") == "overall", F.col("stats")), ignorenulls=True)

    def grouped(scope: str) -> F.Column:
        entries = F.collect_list(F.when(F.col("scope") == scope, F.struct(F.col("scope_key"), F.col("stats"))))
        return _non_empty_map(entries)

    nested = lists.groupBy(*by).agg(
        overall.alias("top_overall"),
        grouped("category").alias("top_by_category"),
        grouped("region").alias("top_by_region"),
    )
    return nested.withColumn("top_overall", F.when(F.size("top_overall") > 0, F.col("top_overall")))


def top_products_report_document(orders: DataFrame, products: DataFrame, start, end, limit=None) -> DataFrame:
    return report_json(nest_top_products(top_products_report(orders, products, start, end, limit)))


def run_revenue_report_document(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return revenue_report_document(t.orders, t.products, REPORT_START, REPORT_END)


def run_top_products_report_document(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return top_products_report_document(t.orders, t.products, REPORT_START, REPORT_END)
