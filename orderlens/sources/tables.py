"""The sales tables as delivered: feed records, feed files, stored tables, request log.

`open_tables(spark, folder)` reads `<folder>/<name>.parquet` lazily; nothing is
scanned until a job runs, so each job reads only the columns and row groups it
needs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "feed_lines",
    "feed_files",
    "stored_customers",
    "stored_products",
    "stored_orders",
    "api_requests",
)


@dataclass(frozen=True)
class SalesTables:
    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    @property
    def feed_lines(self) -> DataFrame:
        return self.table("feed_lines")

    @property
    def feed_files(self) -> DataFrame:
        return self.table("feed_files")

    @property
    def customers(self) -> DataFrame:
        return self.table("stored_customers")

    @property
    def products(self) -> DataFrame:
        return self.table("stored_products")

    @property
    def orders(self) -> DataFrame:
        return self.table("stored_orders")

    @property
    def api_requests(self) -> DataFrame:
        return self.table("api_requests")


def open_tables(spark: SparkSession, folder: str) -> SalesTables:
    return SalesTables(spark, folder)
