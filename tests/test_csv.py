"""Reading feed CSV files by position: quoting, widths, blank lines, empty files."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from orderlens.operators.validation import checked_records
from orderlens.plans.csv_refresh import csv_feed_tables, refresh_from_csv_files
from orderlens.sources.snapshots import SnapshotStore, Tables
from samples import HEADER15, sample_customers, sample_orders, sample_products

# Made-up feed records for the tests.
ROW = "9001,P1,C1,Made-up Lamp,Home,Europe,2024-07-01,1,$10.00,0.10,1.00,Card,Made-up Person,p@example.invalid"


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)


def test_refresh_from_csv_later_path_wins_and_empty_file_rejects(spark, scratch):
    load_ts = dt.datetime(2024, 8, 1)
    folder = os.path.join(scratch, "feeds")
    _write(folder, "2024/07/01/a.csv", HEADER15 + "\n" + ROW + ",addr\n")
    _write(folder, "2024/07/02/b.csv", HEADER15 + "\n" + ROW.replace(",1,$10.00", ",5,$10.00") + ",addr\n")
    base = Tables(sample_customers(spark), sample_products(spark), sample_orders(spark))
    store = SnapshotStore(spark, os.path.join(scratch, "store"))
    result = refresh_from_csv_files(store, folder, folder, load_ts, base=base)
    assert result.accepted
    order = store.read().orders.where(F.col("order_id") == "9001").first()
    assert order["quantity"] == 5 and order["created_at"] == load_ts

    _write(folder, "2024/07/03/c.csv", "")
    again = refresh_from_csv_files(store, folder, folder, load_ts)
    assert not again.accepted and store.versions() == [1]


def test_checking_records_reads_the_files_once_and_shuffles_nothing(spark, scratch):
    _write(scratch, "a.csv", HEADER15 + "\n" + ROW + ",1 Main St\n")
    _write(scratch, "b.csv", "")
    lines, files = csv_feed_tables(spark, scratch, scratch, dt.datetime(2024, 8, 1))
    plan = checked_records(lines, files)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan csv") == 1
    assert "hashpartitioning" not in plan
