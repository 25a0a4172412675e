"""The refresh as the service runs it: from delivered CSV files in a folder.

The files are read by position (see orderlens.sources.csv_feed), in
byte-wise path order for last-record-wins, and then validated and loaded
exactly like feed records that arrive as a table: an empty file, a header
under 15 fields or one invalid record rejects the whole load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans import refresh as rf
from orderlens.session import work_folder
from orderlens.sources.csv_feed import read_sales_csv
from orderlens.sources.snapshots import SnapshotStore, Tables


def csv_feed_tables(spark: SparkSession, paths: str | Sequence[str], root: str, load_ts: dt.datetime):
    """feed_lines and feed_files equivalents of the CSV files under `root`."""
    feed = read_sales_csv(spark, paths, root=root)
    files = feed.files.select("feed_file", F.lit(load_ts).cast("timestamp").alias("received_at"), "header", "header_width")
    return feed.records, files


def refresh_from_csv_files(
    store: SnapshotStore,
    paths: str | Sequence[str],
    root: str,
    load_ts: dt.datetime,
    base: Tables | None = None,
) -> rf.RefreshResult:
    lines, files = csv_feed_tables(store.spark, paths, root, load_ts)
    return rf.refresh(store, lines, files, load_ts=load_ts, base=base)


def run_refresh_from_csv_files(
    spark: SparkSession, folder: str, customers: DataFrame, products: DataFrame, orders: DataFrame, load_ts
) -> DataFrame:
    """Loads every CSV file under `folder` over the given tables; returns the orders readers see."""
    store = SnapshotStore(spark, work_folder(spark, "csv-refresh"))
    result = refresh_from_csv_files(store, folder, folder, load_ts, base=Tables(customers, products, orders))
    return store.read().orders if result.accepted else orders
