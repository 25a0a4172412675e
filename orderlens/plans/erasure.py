"""Erase the personal data of customers who stopped ordering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import utc_date
from orderlens.plans.loads import given_tables
from orderlens.plans.replay import REPLAY_BASE_SQL, replay_feed_history
from orderlens.session import work_folder, written
from orderlens.sources.snapshots import SnapshotStore, following
from orderlens.sources.tables import open_tables

#: Days without an order after which a customer's data is erased.
INACTIVE_DAYS = 730

PERSONAL_FIELDS = ("customer_name", "customer_email", "customer_address")


def inactive_customers(customers: DataFrame, orders: DataFrame, as_of: dt.date, days: int = INACTIVE_DAYS) -> DataFrame:
    """Every customer with last_sale, and erased: whether they have no order later than `days` days before as_of."""
    last = orders.groupBy("customer_id").agg(F.max("sale_date").alias("last_sale"))
    active = F.col("last_sale") > F.lit(as_of - dt.timedelta(days=days))
    return customers.join(last, "customer_id", "left").withColumn("erased", ~F.coalesce(active, F.lit(False)))


def without_personal_data(feed_lines: DataFrame, erased: DataFrame) -> DataFrame:
    """The feed with the personal fields of the customers in erased (customer_id) emptied; all else stays as it is."""
    known = feed_lines.join(erased.select("customer_id", F.lit(True).alias("_erased")), "customer_id", "left")
    emptied = {c: F.when(F.col("_erased") & F.col(c).isNotNull(), "").otherwise(F.col(c)) for c in PERSONAL_FIELDS}
    return known.withColumns(emptied).select(*feed_lines.columns)


def erase_inactive_customers(
    store: SnapshotStore, feed_lines: DataFrame, cleaned_feed: str, as_of: dt.date, days: int = INACTIVE_DAYS
) -> DataFrame:
    """Erases inactive customers' names, emails and addresses from the store's customers and from the feed.

    Writes the cleaned feed to the folder cleaned_feed, then publishes the
    cleaned customers with the same orders and products. Ids stay, so no report
    changes. The snapshot keeps the outcome of every file already loaded, so a
    replay of the cleaned feed loads none of them again.

    Returns each customer with last_sale, erased and feed_records, the number of the feed's records that were cleaned.
    """
    latest = store.latest()
    current = store.read(latest)
    found = inactive_customers(current.customers, current.orders, as_of, days)
    records = feed_lines.groupBy("customer_id").agg(F.count(F.lit(1)).alias("records"))
    counted = F.when(F.col("erased"), F.coalesce("records", F.lit(0))).otherwise(0).cast("bigint")
    personal = [F.when(~F.col("erased"), F.col(c)).alias(c) for c in PERSONAL_FIELDS]
    found = found.join(records, "customer_id", "left").select(
        "customer_id", *personal, "last_sale", "erased", counted.alias("feed_records")
    )
    found = written(found, "inactive-customers")
    # Most inactive customers are in no feed record. Without them this table is small, and written, so that
    # Spark knows its size and need not shuffle the feed to join it.
    erased = written(found.where("feed_records > 0").select("customer_id"), "erased-in-feed")

    without_personal_data(feed_lines, erased).write.parquet(cleaned_feed)
    customers = store.write_dimension(found.select("customer_id", *PERSONAL_FIELDS), f"{store.new_run()}/customers")
    store.publish(following(latest, customers, latest.products, latest.months, {"kind": "erasure"}))
    return found


ERASE_INACTIVE_CUSTOMERS_SQL = REPLAY_BASE_SQL + """,
last_sales AS (SELECT customer_id, MAX(sale_date) AS last_sale FROM replayed_orders GROUP BY customer_id),
inactive AS (
  SELECT c.*, last_sale,
         NOT COALESCE(last_sale > (SELECT CAST(MAX(received_at) AS DATE) - 730 FROM feed_files), FALSE) AS erased
  FROM replayed_customers c LEFT JOIN last_sales USING (customer_id)),
records AS (SELECT customer_id, COUNT(*) AS n FROM feed_lines GROUP BY customer_id)
SELECT customer_id, CASE WHEN NOT erased THEN customer_name END AS customer_name,
       CASE WHEN NOT erased THEN customer_email END AS customer_email,
       CASE WHEN NOT erased THEN customer_address END AS customer_address, last_sale, erased,
       CASE WHEN erased THEN COALESCE(n, 0) ELSE 0 END AS feed_records
FROM inactive LEFT JOIN records USING (customer_id)
"""


def run_erase_inactive_customers(spark, folder: str) -> DataFrame:
    """Replays every feed file, then erases who had no order in the two years before the latest delivery."""
    t = open_tables(spark, folder)
    store = SnapshotStore(spark, work_folder(spark, "erasure"))
    replay_feed_history(store, t.feed_lines, t.feed_files, base=given_tables(spark, folder))
    as_of = t.feed_files.agg(F.max(utc_date("received_at"))).first()[0]
    return erase_inactive_customers(store, t.feed_lines, work_folder(spark, "cleaned-feed"), as_of)
