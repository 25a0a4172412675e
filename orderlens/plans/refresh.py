"""Loading feed files into the stored customers, products and orders.

A refresh is all or nothing. It first validates every selected record in
one aggregation (an action that writes nothing); any file without a header,
with a header under 15 fields, or with one invalid record rejects the whole
load. An accepted load keeps, per order id, the last record in feed order
(feed_file byte-wise, then record_no); customers and products likewise take
their last record, even when that record's order is superseded. Nothing is
ever deleted. New orders get the load time as created_at; known orders keep
theirs.

`plan_refresh` returns the new tables as lazy DataFrames, so the audits
(change sets, touched months, renamed products) are plain queries over
them; `refresh` and `incremental_refresh` write them as a new snapshot of a
`SnapshotStore` and publish it last.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import month_start, null_safe_differs, revenue_sum
from orderlens.operators.upsert import latest_per_key, orphans, upsert, upsert_orders
from orderlens.operators.validation import checked_records, file_widths, typed_columns
from orderlens.plans.sales import sales_lines
from orderlens.schema import (
    CUSTOMER_COLUMNS,
    MIN_FEED_WIDTH,
    ORDER_COLUMNS,
    ORDER_VALUE_COLUMNS,
    PRODUCT_COLUMNS,
    REVENUE,
)
from orderlens.sources.snapshots import Snapshot, SnapshotStore, Tables, following

log = logging.getLogger("orderlens.refresh")

_FEED_ORDER = ("feed_file", "record_no")


class RefreshRejected(RuntimeError):
    """The selected feed files failed validation; nothing was written."""


@dataclass(frozen=True)
class RefreshPlan:
    accepted: bool
    reason: str | None
    records: int
    invalid_records: int
    load_ts: dt.datetime | None
    current: Tables
    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    incoming_orders: DataFrame | None


def select_files(feed_files: DataFrame, files: Sequence[str] | DataFrame | None) -> DataFrame:
    """The feed_files rows named in `files`, a list or a table with a feed_file column (all rows when it is None)."""
    if files is None:
        return feed_files
    if not isinstance(files, DataFrame):
        names = pa.table({"feed_file": pa.array(sorted(set(files)), pa.string())})
        files = feed_files.sparkSession.createDataFrame(names)
    return feed_files.join(files.select("feed_file"), "feed_file", "left_semi")


def plan_refresh(
    feed_lines: DataFrame,
    feed_files: DataFrame,
    current: Tables,
    files: Sequence[str] | None = None,
    load_ts: dt.datetime | None = None,
    stage: Callable[[DataFrame], DataFrame] | None = None,
    outcomes: DataFrame | None = None,
) -> RefreshPlan:
    """Validates the selected files (two small actions) and plans the new tables.

    `outcomes`, the feed audit of at least these files where it is known
    already, saves checking their records again.

    `stage`, when given, materialises the checked records of an accepted
    load (for instance by persisting them), so that every table written
    afterwards reads them instead of re-checking the feed.
    """
    selected = file_widths(select_files(feed_files, files))
    file_stats = selected.agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("header").isNull()).alias("no_header"),
        F.count_if(F.col("header_width") < MIN_FEED_WIDTH).alias("narrow"),
        F.max("received_at").alias("latest"),
    ).first()
    if files is not None:
        wanted = files.select("feed_file").distinct().count() if isinstance(files, DataFrame) else len(set(files))
        if wanted != int(file_stats["files"]):
            raise FileNotFoundError(f"{wanted - int(file_stats['files'])} of the {wanted} selected feed files were never delivered")
    records = feed_lines.join(selected.select("feed_file"), "feed_file", "left_semi")
    if outcomes is None:
        checked = checked_records(records, selected.select("feed_file", "received_at", "header", "header_width"))
        record_stats = checked.agg(
            F.count(F.lit(1)).alias("records"), F.count_if(F.size("rules") > 0).alias("invalid")
        ).first()
    else:
        record_stats = outcomes.join(selected, "feed_file", "left_semi").agg(
            F.sum("records").alias("records"), F.sum("invalid_records").alias("invalid"), F.count(F.lit(1)).alias("files")
        ).first()
        if record_stats["files"] != file_stats["files"]:
            raise ValueError(f"{record_stats['files']} of the {file_stats['files']} selected feed files have an outcome")
    n_records, n_invalid = int(record_stats["records"] or 0), int(record_stats["invalid"] or 0)
    log.info("refresh read %d records from %d files", n_records, int(file_stats["files"]))

    reason = None
    if file_stats["no_header"]:
        reason = f"{file_stats['no_header']} file(s) without a header"
    elif file_stats["narrow"]:
        reason = f"{file_stats['narrow']} file(s) with a header under {MIN_FEED_WIDTH} fields"
    elif n_invalid:
        reason = f"{n_invalid} invalid record(s)"
    stamp = load_ts if load_ts is not None else file_stats["latest"]

    if reason is not None:
        log.error("refresh rejected: %s", reason)
        return RefreshPlan(False, reason, n_records, n_invalid, stamp, current,
                           current.customers, current.products, current.orders, None)

    # Every selected record passed the checks, so typing needs no rule evaluation.
    typed = accepted_typed(records, selected)
    if stage is not None:
        # Each table written afterwards reads the typed records instead of re-typing the feed.
        typed = stage(typed)
    incoming_orders = latest_per_key(typed, "order_id", _FEED_ORDER, ORDER_VALUE_COLUMNS)
    incoming_customers = latest_per_key(typed, "customer_id", _FEED_ORDER, CUSTOMER_COLUMNS[1:])
    incoming_products = latest_per_key(typed, "product_id", _FEED_ORDER, PRODUCT_COLUMNS[1:])
    stamp_col = F.lit(stamp).cast("timestamp") if stamp is not None else F.lit(None).cast("timestamp")
    return RefreshPlan(
        True,
        None,
        n_records,
        n_invalid,
        stamp,
        current,
        upsert(current.customers.select(*CUSTOMER_COLUMNS), incoming_customers, "customer_id"),
        upsert(current.products.select(*PRODUCT_COLUMNS), incoming_products, "product_id"),
        upsert_orders(current.orders.select(*ORDER_COLUMNS), incoming_orders, stamp_col, ORDER_VALUE_COLUMNS),
        incoming_orders,
    )


def accepted_typed(records: DataFrame, files: DataFrame) -> DataFrame:
    """Typed rows of records already known to be valid, with their file's arrival time."""
    arrivals = files.select("feed_file", "received_at")
    return records.join(arrivals, "feed_file", "inner").select(
        "feed_file", "record_no", *typed_columns(), "received_at"
    )


# -- audits of a planned refresh ---------------------------------------------


def _changed_columns(columns: Sequence[str], old: str = "_old_", new: str = "") -> Column:
    names = [F.when(null_safe_differs(F.col(f"{old}{c}"), F.col(f"{new}{c}")), F.lit(c)) for c in sorted(columns)]
    return F.filter(F.array(*names), lambda x: x.isNotNull())


def refresh_change_set(plan: RefreshPlan) -> DataFrame:
    """Per order id of the load: insert, update (with changed columns) or unchanged."""
    spark = plan.current.orders.sparkSession
    if not plan.accepted:
        return spark.createDataFrame([], "order_id string, change string, changed_columns array<string>")
    old = plan.current.orders.select("order_id", *[F.col(c).alias(f"_old_{c}") for c in ORDER_VALUE_COLUMNS])
    joined = plan.incoming_orders.join(old.withColumn("_known", F.lit(True)), "order_id", "left")
    changed = _changed_columns(ORDER_VALUE_COLUMNS)
    return joined.select(
        "order_id",
        F.when(F.col("_known").isNull(), F.lit("insert"))
        .when(F.size(changed) > 0, F.lit("update"))
        .otherwise(F.lit("unchanged"))
        .alias("change"),
        F.when(F.col("_known").isNull(), F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
    )


def order_moves(plan: RefreshPlan) -> DataFrame:
    """Per loaded order: its old month (null when new), new month and whether other columns changed."""
    old = plan.current.orders.select(
        "order_id", *[F.col(c).alias(f"_old_{c}") for c in ORDER_VALUE_COLUMNS], F.lit(True).alias("_known")
    )
    joined = plan.incoming_orders.join(old, "order_id", "left")
    any_change = F.size(_changed_columns(ORDER_VALUE_COLUMNS)) > 0
    return joined.select(
        "order_id",
        F.col("_known").isNotNull().alias("known"),
        month_start("_old_sale_date").alias("old_month"),
        month_start("sale_date").alias("new_month"),
        any_change.alias("differs"),
    )


def months_touched_by_refresh(plan: RefreshPlan) -> DataFrame:
    """Sale months an incremental rewrite must redo, with added, removed and changed orders."""
    spark = plan.current.orders.sparkSession
    if not plan.accepted:
        return spark.createDataFrame([], "month date, added bigint, removed bigint, changed bigint")
    moves = order_moves(plan)
    moved = F.col("known") & null_safe_differs(F.col("old_month"), F.col("new_month"))
    added = moves.where(~F.col("known") | moved).select(F.col("new_month").alias("month"), F.lit(1).alias("a"), F.lit(0).alias("r"), F.lit(0).alias("c"))
    removed = moves.where(moved).select(F.col("old_month").alias("month"), F.lit(0).alias("a"), F.lit(1).alias("r"), F.lit(0).alias("c"))
    changed = moves.where(F.col("known") & ~moved & F.col("differs")).select(
        F.col("new_month").alias("month"), F.lit(0).alias("a"), F.lit(0).alias("r"), F.lit(1).alias("c")
    )
    per_month = added.unionByName(removed).unionByName(changed).groupBy("month").agg(
        F.sum("a").cast("bigint").alias("added"),
        F.sum("r").cast("bigint").alias("removed"),
        F.sum("c").cast("bigint").alias("changed"),
    )
    return per_month


def product_changes(plan: RefreshPlan) -> DataFrame:
    """Products the load adds, renames or recategorises, with old and new values."""
    old = plan.current.products.select(
        "product_id", F.col("product_name").alias("old_name"), F.col("category").alias("old_category"), F.lit(True).alias("_known")
    )
    new = plan.products.select("product_id", F.col("product_name").alias("new_name"), F.col("category").alias("new_category"))
    joined = new.join(old, "product_id", "left")
    differs = null_safe_differs(F.col("old_name"), F.col("new_name")) | null_safe_differs(
        F.col("old_category"), F.col("new_category")
    )
    return joined.where(F.col("_known").isNull() | differs).select(
        "product_id",
        F.when(F.col("_known").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("change"),
        "old_name",
        "old_category",
        "new_name",
        "new_category",
    )


def customer_detail_changes(plan: RefreshPlan) -> DataFrame:
    """Customers the load adds or whose name, email or address it overwrites."""
    detail = CUSTOMER_COLUMNS[1:]
    old = plan.current.customers.select(
        "customer_id", *[F.col(c).alias(f"_old_{c}") for c in detail], F.lit(True).alias("_known")
    )
    joined = plan.customers.join(old, "customer_id", "left")
    changed = _changed_columns(detail)
    kept = joined.where(F.col("_known").isNull() | (F.size(changed) > 0))
    return kept.select(
        "customer_id",
        F.when(F.col("_known").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("change"),
        F.when(F.col("_known").isNull(), F.array().cast("array<string>")).otherwise(changed).alias("changed_columns"),
    )


def category_revenue_restatement(plan: RefreshPlan, start, end) -> DataFrame:
    """Revenue per category before and after the load's product changes, on the same stored orders."""
    before = sales_lines(plan.current.orders, plan.current.products, start, end).groupBy("category").agg(
        revenue_sum().alias("revenue_before")
    ).withColumnRenamed("category", "category_before")
    after = sales_lines(plan.current.orders, plan.products, start, end).groupBy("category").agg(
        revenue_sum().alias("revenue_after")
    ).withColumnRenamed("category", "category_after")
    zero = F.lit(0).cast(REVENUE)
    joined = before.join(after, F.col("category_before").eqNullSafe(F.col("category_after")), "full_outer")
    rb = F.coalesce(F.col("revenue_before"), zero)
    ra = F.coalesce(F.col("revenue_after"), zero)
    return joined.select(
        F.coalesce(F.col("category_before"), F.col("category_after")).alias("category"),
        rb.alias("revenue_before"),
        ra.alias("revenue_after"),
        (ra - rb).cast(REVENUE).alias("delta"),
    )


def orphan_orders(plan: RefreshPlan) -> DataFrame:
    """Orders of the new tables whose customer or product is missing."""
    return orphans(plan.orders, plan.customers, plan.products)


# -- writing a refresh ---------------------------------------------------------

Stage = Callable[[str], None]


@dataclass(frozen=True)
class RefreshResult:
    accepted: bool
    reason: str | None
    records: int
    snapshot: Snapshot | None


def refresh(
    store: SnapshotStore,
    feed_lines: DataFrame,
    feed_files: DataFrame,
    files: Sequence[str] | None = None,
    load_ts: dt.datetime | None = None,
    base: Tables | None = None,
    on_stage: Stage | None = None,
    raise_on_reject: bool = False,
    outcomes: DataFrame | None = None,
) -> RefreshResult:
    """Validates, then writes all three tables as one new snapshot and publishes it.

    `base` supplies the current tables when the store has no snapshot yet.
    `on_stage` is called after validation and after each table is written,
    before publishing; an exception there leaves the previous snapshot in
    place, and the unpublished folders are never read. If another load was
    published meanwhile, PublishConflict is raised; run the load again. A rejected load writes
    nothing; it is reported in the result, or raised as RefreshRejected when
    `raise_on_reject` is set. `outcomes` is as in `plan_refresh`.
    """
    stage = on_stage or (lambda name: None)
    previous = store.latest()
    run = store.new_run()
    current = base if base is not None else store.read(previous)
    plan = plan_refresh(feed_lines, feed_files, current, files, load_ts, outcomes=outcomes)
    stage("validated")
    if not plan.accepted:
        if raise_on_reject:
            raise RefreshRejected(plan.reason)
        return RefreshResult(False, plan.reason, plan.records, store.latest())
    customers = store.write_dimension(plan.customers, f"{run}/customers")
    stage("customers")
    products = store.write_dimension(plan.products, f"{run}/products")
    stage("products")
    months = store.write_orders(plan.orders, run)
    stage("orders")
    note = {"kind": "refresh", "records": plan.records, "load_ts": str(plan.load_ts)}
    snapshot = store.publish(following(previous, customers, products, months, note))
    return RefreshResult(True, None, plan.records, snapshot)


def months_of_incoming(current_orders: DataFrame, incoming: DataFrame) -> list[str]:
    """Every month an incoming order lands in or leaves: a superset of the changed months.

    Only order_id and sale_date of the stored orders are read, and where few
    orders come in, the stored ones are not shuffled.
    """
    old = current_orders.join(incoming.select("order_id"), "order_id", "left_semi")
    months = incoming.select(month_start("sale_date").alias("month")).unionByName(
        old.select(month_start("sale_date").alias("month"))
    )
    rows = months.distinct().collect()
    return sorted({"null" if r["month"] is None else r["month"].isoformat() for r in rows})


def orders_of_months(store: SnapshotStore, snapshot: Snapshot, months: Sequence[str]) -> DataFrame:
    """A snapshot's orders of the given months; no other month's folder is read."""
    return store.read_orders(replace(snapshot, months={m: p for m, p in snapshot.months.items() if m in months}))


def rewrite_months(
    store: SnapshotStore,
    previous: Snapshot,
    incoming: DataFrame,
    new_created_at: Column,
    touched: Sequence[str],
    run: str,
) -> dict[str, str]:
    """The manifest months after rewriting `touched` months with the incoming orders.

    A touched month's new content is its stored orders minus the incoming
    ids, plus the incoming orders whose sale date now falls in it. Known
    orders keep their created_at; new ones get `new_created_at` (evaluated
    on the incoming rows). Only the touched month folders are read and
    written; every other month keeps its folder. An incoming order that is
    known must have its old month among the touched ones, unless nothing of
    it changes.
    """
    months = dict(previous.months)
    if not touched:
        return months
    in_touched = F.coalesce(month_start("sale_date").cast("string"), F.lit("null")).isin(list(touched))
    touched_old = orders_of_months(store, previous, touched)
    known = touched_old.select(
        "order_id", F.col("created_at").alias("_old_created_at"), F.lit(True).alias("_known")
    )
    rows = incoming.where(in_touched).join(known, "order_id", "left").select(
        "order_id",
        *ORDER_VALUE_COLUMNS,
        F.when(F.col("_known").isNotNull(), F.col("_old_created_at")).otherwise(new_created_at).alias("created_at"),
    )
    kept = touched_old.join(incoming.select("order_id"), "order_id", "left_anti")
    written = store.write_orders(kept.select(*ORDER_COLUMNS).unionByName(rows.select(*ORDER_COLUMNS)), run)
    for month in touched:
        months.pop(month, None)
    months.update(written)
    return months


def incremental_refresh(
    store: SnapshotStore,
    feed_lines: DataFrame,
    feed_files: DataFrame,
    files: Sequence[str] | None = None,
    load_ts: dt.datetime | None = None,
    on_stage: Stage | None = None,
) -> RefreshResult:
    """Like `refresh`, but rewrites only the sale months whose orders change.

    The ids and dates of the stored orders tell which months the load can
    change. Only orders of those months are compared with the loaded ones, and
    only months with a difference are rewritten. The new manifest keeps every
    other month's folder of the previous snapshot as it is.
    """
    stage = on_stage or (lambda name: None)
    previous = store.latest()
    if previous is None:
        raise FileNotFoundError("incremental refresh needs a published snapshot")
    current = store.read(previous)
    run = store.new_run()
    plan = plan_refresh(feed_lines, feed_files, current, files, load_ts)
    stage("validated")
    if not plan.accepted:
        return RefreshResult(False, plan.reason, plan.records, previous)
    near = orders_of_months(store, previous, months_of_incoming(current.orders, plan.incoming_orders))
    compared = replace(plan, current=replace(current, orders=near))
    touched_rows = months_touched_by_refresh(compared).select("month").collect()
    touched = sorted({("null" if r["month"] is None else r["month"].isoformat()) for r in touched_rows})

    customers = store.write_dimension(plan.customers, f"{run}/customers")
    stage("customers")
    products = store.write_dimension(plan.products, f"{run}/products")
    stage("products")
    stamp = F.lit(plan.load_ts).cast("timestamp")
    months = rewrite_months(store, previous, plan.incoming_orders, stamp, touched, run)
    stage("orders")
    note = {"kind": "incremental refresh", "records": plan.records, "rewritten": touched, "load_ts": str(plan.load_ts)}
    snapshot = store.publish(following(previous, customers, products, months, note))
    return RefreshResult(True, None, plan.records, snapshot)
