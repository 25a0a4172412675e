"""A versioned store of the customers, products and orders tables.

Layout under the store root:

    data/<run id>/customers/           Parquet
    data/<run id>/products/            Parquet
    data/<run id>/orders/sale_month=<yyyy-MM-dd>/   Parquet, one folder per sale month
    _commits/<version>.json            manifest of one published snapshot

A writer puts every table of a new snapshot under its own run folder, then
publishes the snapshot by creating the next manifest, which names the
customers and products folders and one folder per sale month. Readers take
the highest manifest, so they see either the previous snapshot or the
complete new one; folders of a run that stopped before publishing are never
named by a manifest and stay invisible. A manifest may point at month folders
of earlier runs, which is how an incremental refresh leaves untouched months
in place.

A manifest is written under a temporary name and then renamed. The rename
never replaces an existing version, so two writers cannot publish the same
one. (HDFS checks that in one step; a local disk checks just before it renames.)
File-system calls go through Hadoop's FileSystem API and work for any scheme
the cluster supports.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession

from orderlens.functions.columns import month_start
from orderlens.schema import CUSTOMERS, ORDER_COLUMNS, ORDERS, PRODUCTS

NULL_MONTH = "null"
_HIVE_NULL = "__HIVE_DEFAULT_PARTITION__"

#: Notes that a job finds its place by, so every later snapshot repeats them.
PLACE_NOTES = ("stream_batch", "file_outcomes")


class PublishConflict(RuntimeError):
    """Another writer published the same snapshot version first."""


@dataclass(frozen=True)
class Snapshot:
    version: int
    customers: str
    products: str
    months: dict[str, str] = field(default_factory=dict)
    note: dict = field(default_factory=dict)

    def to_json(self) -> str:
        return json.dumps(
            {
                "version": self.version,
                "customers": self.customers,
                "products": self.products,
                "months": self.months,
                "note": self.note,
                "complete": True,
            },
            sort_keys=True,
        )

    @staticmethod
    def from_json(text: str) -> "Snapshot":
        doc = json.loads(text)
        if not doc.get("complete"):
            raise ValueError("incomplete manifest")
        return Snapshot(doc["version"], doc["customers"], doc["products"], dict(doc["months"]), dict(doc.get("note", {})))


def following(previous: Snapshot | None, customers: str, products: str, months: dict[str, str], note: dict) -> Snapshot:
    """The snapshot after `previous`, the one its writer read.

    If another one was published meanwhile, publishing this one fails instead
    of undoing it.
    """
    if previous is None:
        return Snapshot(1, customers, products, months, note)
    places = {key: previous.note[key] for key in PLACE_NOTES if key in previous.note}
    return Snapshot(previous.version + 1, customers, products, months, places | note)


@dataclass(frozen=True)
class Tables:
    customers: DataFrame
    products: DataFrame
    orders: DataFrame


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # -- paths -------------------------------------------------------------
    def _abs(self, rel: str) -> str:
        return f"{self.root}/{rel}"

    def _commit_path(self, version: int) -> str:
        return self._abs(f"_commits/{version:012d}.json")

    # -- reading -----------------------------------------------------------
    def versions(self) -> list[int]:
        folder = self._Path(self._abs("_commits"))
        if not self._fs.exists(folder):
            return []
        found = []
        for status in self._fs.listStatus(folder):
            name = status.getPath().getName()
            if name.endswith(".json") and name[:-5].isdigit():
                found.append(int(name[:-5]))
        return sorted(found)

    def snapshot(self, version: int) -> Snapshot:
        stream = self._fs.open(self._Path(self._commit_path(version)))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return Snapshot.from_json("\n".join(lines))

    def latest(self) -> Snapshot | None:
        return next(filter(None, map(self._published, reversed(self.versions()))), None)

    def read(self, snapshot: Snapshot | None = None, start: dt.date | None = None, end: dt.date | None = None) -> Tables:
        """The tables of a snapshot (default: the latest published one).

        With start or end, only the month folders that can hold such sale
        dates are listed for orders; the null-date month is left out then.
        """
        snap = snapshot or self.latest()
        if snap is None:
            raise FileNotFoundError(f"no published snapshot under {self.root}")
        customers = self.spark.read.schema(CUSTOMERS).parquet(self._abs(snap.customers))
        products = self.spark.read.schema(PRODUCTS).parquet(self._abs(snap.products))
        return Tables(customers, products, self.read_orders(snap, start, end))

    def read_orders(self, snap: Snapshot, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
        paths = []
        for month, rel in sorted(snap.months.items()):
            if month == NULL_MONTH:
                if start is None and end is None:
                    paths.append(self._abs(rel))
                continue
            first = dt.date.fromisoformat(month)
            last = (first.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
            if (start is None or last >= start) and (end is None or first <= end):
                paths.append(self._abs(rel))
        if not paths:
            return self.spark.createDataFrame([], ORDERS)
        return self.spark.read.schema(ORDERS).parquet(*paths)

    # -- writing -----------------------------------------------------------
    def new_run(self) -> str:
        return f"data/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"

    def write_dimension(self, df: DataFrame, rel: str) -> str:
        df.write.mode("errorifexists").parquet(self._abs(rel))
        return rel

    def write_orders(self, orders: DataFrame, run: str) -> dict[str, str]:
        """Writes orders partitioned by sale month; returns month -> folder.

        The rebalance hint lets adaptive execution split a hot month over
        several tasks and merge small ones; rows are sorted by month, region
        and date inside each file, so date and region predicates skip row
        groups by their statistics.
        """
        rel = f"{run}/orders"
        staged = (
            orders.select(*ORDER_COLUMNS)
            .withColumn("sale_month", month_start("sale_date"))
            .hint("rebalance", "sale_month")
            .sortWithinPartitions("sale_month", "region", "sale_date")
        )
        staged.write.mode("errorifexists").partitionBy("sale_month").parquet(self._abs(rel))
        return self._month_folders(rel)

    def _month_folders(self, rel: str) -> dict[str, str]:
        months: dict[str, str] = {}
        base = self._Path(self._abs(rel))
        if not self._fs.exists(base):
            return months
        for status in self._fs.listStatus(base):
            name = status.getPath().getName()
            if status.isDirectory() and name.startswith("sale_month="):
                value = name.split("=", 1)[1]
                months[NULL_MONTH if value == _HIVE_NULL else value] = f"{rel}/{name}"
        return months

    def publish(self, snapshot: Snapshot) -> Snapshot:
        """Publishes the manifest of `snapshot` and returns it with the version it got; fails if that version exists.

        The manifest is written under another name and renamed once complete,
        so a stop at any moment leaves either no new version or a whole one. A
        number whose manifest cannot be read (a file cut short by other means)
        is passed over; nothing was ever published under it.
        """
        version = snapshot.version
        while self._fs.exists(self._Path(self._commit_path(version))):
            if self._published(version):
                raise PublishConflict(f"snapshot version {version} already published")
            version += 1
        snapshot = replace(snapshot, version=version)
        unnamed = self._Path(self._abs(f"_commits/.{uuid.uuid4().hex}.unpublished"))
        out = self._fs.create(unnamed, False)
        try:
            out.write(bytearray(snapshot.to_json().encode("utf-8")))
        finally:
            out.close()
        target = self._Path(self._commit_path(version))
        if self._fs.exists(target) or not self._fs.rename(unnamed, target):
            self._fs.delete(unnamed, False)
            raise PublishConflict(f"snapshot version {version} already published")
        return snapshot

    def _published(self, version: int) -> Snapshot | None:
        """The snapshot of an existing manifest, or None if that is incomplete."""
        try:
            return self.snapshot(version)
        except (ValueError, KeyError):
            return None

    def next_version(self) -> int:
        current = self.versions()
        return (current[-1] + 1) if current else 1

    def import_tables(self, customers: DataFrame, products: DataFrame, orders: DataFrame, note: dict | None = None) -> Snapshot:
        """Publishes existing tables as a new snapshot, orders partitioned by month."""
        run = self.new_run()
        cust = self.write_dimension(customers.select(*CUSTOMERS.fieldNames()), f"{run}/customers")
        prod = self.write_dimension(products.select(*PRODUCTS.fieldNames()), f"{run}/products")
        months = self.write_orders(orders, run)
        return self.publish(Snapshot(self.next_version(), cust, prod, months, note or {"kind": "import"}))
