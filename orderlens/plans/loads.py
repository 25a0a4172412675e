"""Refresh jobs over a folder of delivered tables.

Each runner reads the feed and the stored tables of a folder and runs one
refresh job with the documented defaults: every feed file is selected and
load_ts is the latest arrival time among them. Jobs that write snapshots
use a new store under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans import refresh as rf
from orderlens.plans.feed_audit import FEED_FILE_AUDIT_SQL, checked_sql, file_outcomes
from orderlens.plans.sales import REPORT_END, REPORT_START
from orderlens.session import work_folder, written
from orderlens.sources.snapshots import SnapshotStore, Tables
from orderlens.sources.tables import open_tables


def given_tables(spark: SparkSession, folder: str) -> Tables:
    t = open_tables(spark, folder)
    return Tables(t.customers, t.products, t.orders)


def plan_for_folder(spark: SparkSession, folder: str, files=None, load_ts=None) -> rf.RefreshPlan:
    t = open_tables(spark, folder)
    return rf.plan_refresh(t.feed_lines, t.feed_files, given_tables(spark, folder), files, load_ts)


def run_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Loads every feed file into a new store; returns the orders readers then see."""
    t = open_tables(spark, folder)
    store = SnapshotStore(spark, work_folder(spark, "refresh"))
    result = rf.refresh(store, t.feed_lines, t.feed_files, base=given_tables(spark, folder))
    return store.read().orders if result.accepted else t.orders


def run_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Adopts the stored tables as a first snapshot, then refreshes only touched months."""
    t = open_tables(spark, folder)
    store = SnapshotStore(spark, work_folder(spark, "incremental"))
    store.import_tables(t.customers, t.products, t.orders)
    rf.incremental_refresh(store, t.feed_lines, t.feed_files)
    return store.read().orders


class _Stop(Exception):
    """Raised to stop a run at a chosen stage."""


def run_refresh_after_stop(spark: SparkSession, folder: str, stop_at: str = "products") -> DataFrame:
    """A refresh stopped after writing some tables, then run again with the same inputs.

    Readers of the store see the imported tables until the rerun publishes;
    the stopped run's folders are never named by a manifest.
    """
    t = open_tables(spark, folder)
    store = SnapshotStore(spark, work_folder(spark, "restart"))
    store.import_tables(t.customers, t.products, t.orders)
    plan = rf.plan_refresh(t.feed_lines, t.feed_files, store.read())
    load_ts = plan.load_ts

    def stop(stage: str) -> None:
        if stage == stop_at:
            raise _Stop(stage)

    try:
        rf.refresh(store, t.feed_lines, t.feed_files, load_ts=load_ts, on_stage=stop)
    except _Stop:
        pass
    rf.refresh(store, t.feed_lines, t.feed_files, load_ts=load_ts)
    return store.read().orders


def known_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of every feed file, written once so that the feed is not checked again."""
    t = open_tables(spark, folder)
    return written(file_outcomes(t.feed_lines, t.feed_files), "file-outcomes")


def accepted_files(outcomes: DataFrame) -> DataFrame:
    """The feed files a load would accept."""
    return outcomes.where(F.col("outcome") == "accepted").select("feed_file")


def run_refresh_accepted_files(spark: SparkSession, folder: str) -> DataFrame:
    """One refresh of every file the audit accepts, written to a new store; returns its orders.

    With every file selected a load is rejected as soon as one file is bad;
    this is the load an operator runs after setting rejected files aside.
    """
    t = open_tables(spark, folder)
    store = SnapshotStore(spark, work_folder(spark, "refresh-accepted"))
    outcomes = known_outcomes(spark, folder)
    result = rf.refresh(
        store, t.feed_lines, t.feed_files, accepted_files(outcomes), base=given_tables(spark, folder), outcomes=outcomes
    )
    return store.read().orders if result.accepted else t.orders


def run_upsert_customers(spark: SparkSession, folder: str) -> DataFrame:
    return plan_for_folder(spark, folder).customers


def run_upsert_products(spark: SparkSession, folder: str) -> DataFrame:
    return plan_for_folder(spark, folder).products


def run_orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    return rf.orphan_orders(plan_for_folder(spark, folder))


def run_refresh_change_set(spark: SparkSession, folder: str) -> DataFrame:
    return rf.refresh_change_set(plan_for_folder(spark, folder))


def run_months_touched_by_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return rf.months_touched_by_refresh(plan_for_folder(spark, folder))


def run_product_changes(spark: SparkSession, folder: str) -> DataFrame:
    return rf.product_changes(plan_for_folder(spark, folder))


def run_customer_detail_changes(spark: SparkSession, folder: str) -> DataFrame:
    return rf.customer_detail_changes(plan_for_folder(spark, folder))


def run_category_revenue_restatement(spark: SparkSession, folder: str) -> DataFrame:
    return rf.category_revenue_restatement(plan_for_folder(spark, folder), REPORT_START, REPORT_END)


# DuckDB version of a refresh, used to test the Spark jobs. {file_filter}
# selects the loaded feed files; {load_ts} is a timestamp expression.
def refresh_sql(file_filter: str = "TRUE", load_ts: str = "(SELECT max(received_at) FROM files)") -> str:
    return checked_sql(file_filter, "JOIN") + rf"""
, ok AS (SELECT (SELECT COUNT(*) FROM files WHERE header IS NULL OR header_width < 15) = 0
            AND (SELECT COUNT(*) FROM rules) = 0 AS ok),
typed AS (
  SELECT r.feed_file, r.record_no, r.order_id, r.product_id, r.customer_id, r.product_name, r.category, r.region,
         TRY_CAST(r.sale_date AS DATE) AS sale_date, TRY_CAST(r.quantity AS INTEGER) AS quantity,
         TRY_CAST(regexp_replace(r.unit_price, '^\$', '') AS DECIMAL(10,2)) AS unit_price,
         TRY_CAST(r.discount AS DECIMAL(4,2)) AS discount,
         TRY_CAST(regexp_replace(r.shipping_cost, '^\$', '') AS DECIMAL(10,2)) AS shipping_cost,
         r.payment_method, r.customer_name, r.customer_email, r.customer_address
  FROM recs r),
last_order AS (SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY feed_file DESC, record_no DESC) = 1),
last_customer AS (SELECT customer_id, customer_name, customer_email, customer_address FROM typed
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY feed_file DESC, record_no DESC) = 1),
last_product AS (SELECT product_id, product_name, category FROM typed
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY feed_file DESC, record_no DESC) = 1),
merged_orders AS (
  SELECT COALESCE(l.order_id, s.order_id) AS order_id,
         CASE WHEN l.order_id IS NOT NULL THEN l.customer_id ELSE s.customer_id END AS customer_id,
         CASE WHEN l.order_id IS NOT NULL THEN l.product_id ELSE s.product_id END AS product_id,
         CASE WHEN l.order_id IS NOT NULL THEN l.region ELSE s.region END AS region,
         CASE WHEN l.order_id IS NOT NULL THEN l.sale_date ELSE s.sale_date END AS sale_date,
         CASE WHEN l.order_id IS NOT NULL THEN l.quantity ELSE s.quantity END AS quantity,
         CASE WHEN l.order_id IS NOT NULL THEN l.unit_price ELSE s.unit_price END AS unit_price,
         CASE WHEN l.order_id IS NOT NULL THEN l.discount ELSE s.discount END AS discount,
         CASE WHEN l.order_id IS NOT NULL THEN l.shipping_cost ELSE s.shipping_cost END AS shipping_cost,
         CASE WHEN l.order_id IS NOT NULL THEN l.payment_method ELSE s.payment_method END AS payment_method,
         CASE WHEN s.order_id IS NOT NULL THEN s.created_at ELSE {load_ts} END AS created_at
  FROM stored_orders s FULL JOIN last_order l ON s.order_id = l.order_id),
new_orders AS (
  SELECT * FROM merged_orders WHERE (SELECT ok FROM ok)
  UNION ALL SELECT * FROM stored_orders WHERE NOT (SELECT ok FROM ok)),
new_customers AS (
  SELECT * FROM last_customer WHERE (SELECT ok FROM ok)
  UNION ALL SELECT * FROM stored_customers s
  WHERE NOT (SELECT ok FROM ok) OR NOT EXISTS (SELECT 1 FROM last_customer l WHERE l.customer_id = s.customer_id)),
new_products AS (
  SELECT * FROM last_product WHERE (SELECT ok FROM ok)
  UNION ALL SELECT * FROM stored_products s
  WHERE NOT (SELECT ok FROM ok) OR NOT EXISTS (SELECT 1 FROM last_product l WHERE l.product_id = s.product_id))
"""


REFRESH_SQL = refresh_sql() + "SELECT * FROM new_orders"
UPSERT_CUSTOMERS_SQL = refresh_sql() + "SELECT * FROM new_customers"
UPSERT_PRODUCTS_SQL = refresh_sql() + "SELECT * FROM new_products"
ORPHAN_ORDERS_SQL = refresh_sql() + """
SELECT order_id, 'customer' AS missing, customer_id AS ref_id FROM new_orders o
WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM new_customers c WHERE c.customer_id = o.customer_id)
UNION ALL
SELECT order_id, 'product', product_id FROM new_orders o
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM new_products p WHERE p.product_id = o.product_id)
"""

_VALUE_COLUMNS = (
    "customer_id", "discount", "payment_method", "product_id", "quantity", "region", "sale_date",
    "shipping_cost", "unit_price",
)
_CHANGED = "list_filter([" + ", ".join(
    f"CASE WHEN l.{c} IS DISTINCT FROM s.{c} THEN '{c}' END" for c in _VALUE_COLUMNS
) + "], lambda x: x IS NOT NULL)"

REFRESH_CHANGE_SET_SQL = refresh_sql() + f"""
SELECT l.order_id,
       CASE WHEN s.order_id IS NULL THEN 'insert' WHEN len({_CHANGED}) > 0 THEN 'update' ELSE 'unchanged' END AS change,
       CASE WHEN s.order_id IS NULL THEN []::VARCHAR[] ELSE {_CHANGED} END AS changed_columns
FROM last_order l LEFT JOIN stored_orders s ON s.order_id = l.order_id
WHERE (SELECT ok FROM ok)
"""

MONTHS_TOUCHED_BY_REFRESH_SQL = refresh_sql() + f"""
, moves AS (
  SELECT s.order_id IS NOT NULL AS known,
         CAST(date_trunc('month', s.sale_date) AS DATE) AS old_month,
         CAST(date_trunc('month', l.sale_date) AS DATE) AS new_month,
         len({_CHANGED}) > 0 AS differs
  FROM last_order l LEFT JOIN stored_orders s ON s.order_id = l.order_id WHERE (SELECT ok FROM ok)),
events AS (
  SELECT new_month AS month, 1 AS a, 0 AS r, 0 AS c FROM moves
    WHERE NOT known OR old_month IS DISTINCT FROM new_month
  UNION ALL SELECT old_month, 0, 1, 0 FROM moves WHERE known AND old_month IS DISTINCT FROM new_month
  UNION ALL SELECT new_month, 0, 0, 1 FROM moves WHERE known AND old_month IS NOT DISTINCT FROM new_month AND differs)
SELECT month, CAST(SUM(a) AS BIGINT) AS added, CAST(SUM(r) AS BIGINT) AS removed, CAST(SUM(c) AS BIGINT) AS changed
FROM events GROUP BY month
"""

PRODUCT_CHANGES_SQL = refresh_sql() + """
SELECT n.product_id, CASE WHEN s.product_id IS NULL THEN 'insert' ELSE 'update' END AS change,
       s.product_name AS old_name, s.category AS old_category, n.product_name AS new_name, n.category AS new_category
FROM new_products n LEFT JOIN stored_products s ON s.product_id = n.product_id
WHERE s.product_id IS NULL OR s.product_name IS DISTINCT FROM n.product_name OR s.category IS DISTINCT FROM n.category
"""

_CUSTOMER_CHANGED = "list_filter([" + ", ".join(
    f"CASE WHEN n.{c} IS DISTINCT FROM s.{c} THEN '{c}' END"
    for c in ("customer_address", "customer_email", "customer_name")
) + "], lambda x: x IS NOT NULL)"

CUSTOMER_DETAIL_CHANGES_SQL = refresh_sql() + f"""
SELECT n.customer_id, CASE WHEN s.customer_id IS NULL THEN 'insert' ELSE 'update' END AS change,
       CASE WHEN s.customer_id IS NULL THEN []::VARCHAR[] ELSE {_CUSTOMER_CHANGED} END AS changed_columns
FROM new_customers n LEFT JOIN stored_customers s ON s.customer_id = n.customer_id
WHERE s.customer_id IS NULL OR len({_CUSTOMER_CHANGED}) > 0
"""

CATEGORY_REVENUE_RESTATEMENT_SQL = refresh_sql() + """
, lines AS (
  SELECT product_id, CAST(quantity AS DECIMAL(10,0)) * unit_price * (1 - discount) AS revenue FROM stored_orders
  WHERE sale_date BETWEEN DATE '{start}' AND DATE '{end}'),
b AS (SELECT p.category, SUM(revenue) AS rev FROM lines JOIN stored_products p USING (product_id) GROUP BY p.category),
a AS (SELECT p.category, SUM(revenue) AS rev FROM lines JOIN new_products p USING (product_id) GROUP BY p.category)
SELECT COALESCE(b.category, a.category) AS category,
       CAST(COALESCE(b.rev, 0) AS DECIMAL(38,4)) AS revenue_before,
       CAST(COALESCE(a.rev, 0) AS DECIMAL(38,4)) AS revenue_after,
       CAST(COALESCE(a.rev, 0) - COALESCE(b.rev, 0) AS DECIMAL(38,4)) AS delta
FROM b FULL JOIN a ON b.category IS NOT DISTINCT FROM a.category
"""

REFRESH_ACCEPTED_FILES_SQL = (
    refresh_sql("feed_file IN (SELECT feed_file FROM (" + FEED_FILE_AUDIT_SQL + ") WHERE outcome = 'accepted')")
    + "SELECT * FROM new_orders"
)
