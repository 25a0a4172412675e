"""Replaying the request log against the store as it stood at each request.

The service changed its store only when a refresh request came in. That
refresh read every feed file that had arrived by then and loaded it all or
nothing on top of the current tables. A refresh that failed validation
answered 500 and left the store as it was. Report requests were answered from
whatever the last successful refresh had left. At startup that was the stored
tables.

Every feed file is checked once. From the first arrival of a rejected file on,
every refresh fails; those before it succeed. A refresh that finds no file
since the last one changes nothing, so only successful refreshes that bring new
files are loads, and each load makes a version of the store. All loads are
applied in one pass: an order's values are kept with the versions they came and
went with, so orders that no load touches are written once, not once per load.
The store gets the tables that the last load left. Every report request is
answered, with the batch answers of `orderlens.plans.requests`, from the
version current at its time, all versions in one job.

Rows: every logged request with its endpoint, the status it got, the store
version it saw (0 = the tables as stored), the total revenue for accepted
revenue requests and the overall ranking for accepted top-products requests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.plans.feed_audit import file_outcomes
from orderlens.plans.refresh import accepted_typed
from orderlens.plans.replay import apply_dimensions
from orderlens.plans.requests import api_request_validation, revenue_report_batch, top_products_report_batch
from orderlens.schema import ORDER_VALUE_COLUMNS, REVENUE
from orderlens.session import work_folder, written
from orderlens.sources.snapshots import SnapshotStore, Tables, following
from orderlens.sources.tables import open_tables

_RANKING = "array<struct<rank:int,product_id:string,total_sold:bigint,total_revenue:decimal(38,4)>>"


def load_times(refreshes: DataFrame, feed_files: DataFrame) -> list[dt.datetime]:
    """When a refresh found files that no earlier one had loaded, in time order.

    refreshes: (requested_at) of successful refreshes. The window goes over
    refreshes and files, not over their records.
    """
    events = refreshes.select(F.col("requested_at").alias("at"), F.col("requested_at").alias("refresh")).unionByName(
        feed_files.select(F.col("received_at").alias("at"), F.lit(None).cast("timestamp").alias("refresh"))
    )
    # With equal times counted in, a file that arrives at the very moment of a refresh is part of it.
    later = Window.orderBy("at").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    found = events.select("refresh", F.min("refresh").over(later).alias("next")).where("refresh IS NULL AND next IS NOT NULL")
    return [row["next"] for row in found.select("next").distinct().orderBy("next").collect()]


def order_versions(orders: DataFrame, typed: DataFrame) -> DataFrame:
    """Every state of every order, with the load it came with (0: as stored) and the one that replaced it.

    typed: records of all loads, each with the number and time of the first
    load that read it. Later loads read it again, so the last record in feed
    order among those read so far holds.
    """
    position = F.struct("feed_file", "record_no")
    newest = typed.where("order_id IS NOT NULL").groupBy("order_id", "load").agg(
        F.max(position).alias("at"),
        F.max_by(F.struct(*ORDER_VALUE_COLUMNS), position).alias("values"),
        F.min("loaded_at").alias("loaded_at"),
    )
    of_order = Window.partitionBy("order_id")
    so_far = of_order.orderBy("load")
    states = newest.withColumns({"last": F.max("at").over(so_far), "first_loaded": F.min("loaded_at").over(of_order)})
    states = states.where("at = last").select(
        "order_id", "values.*", "first_loaded", F.col("load").alias("since"), F.lead("load").over(so_far).alias("until")
    )
    states = written(states, "loaded-orders")
    replaced = written(states.groupBy("order_id").agg(F.min("since").alias("until")), "replaced-orders")
    known = orders.join(replaced, "order_id", "left_semi").select("order_id", "created_at", F.lit(True).alias("known"))
    created = F.when(F.col("known"), F.col("created_at")).otherwise(F.col("first_loaded")).alias("created_at")
    loaded = states.join(known, "order_id", "left").select("order_id", *ORDER_VALUE_COLUMNS, created, "since", "until")
    stored = orders.join(replaced, "order_id", "left").select(
        "order_id", *ORDER_VALUE_COLUMNS, "created_at", F.lit(0).alias("since"), "until"
    )
    return stored.unionByName(loaded)


def _load_all(
    store: SnapshotStore, feed_lines: DataFrame, feed_files: DataFrame, base: Tables, times: list[dt.datetime]
) -> tuple[DataFrame, DataFrame]:
    """Publishes what the loads at `times` leave; returns every version's orders and when products became known."""
    loads = F.array(*[F.lit(at) for at in times])
    files = feed_files.where(F.col("received_at") <= F.lit(times[-1]))
    typed = accepted_typed(feed_lines.join(files, "feed_file", "left_semi"), files)
    typed = typed.withColumn("load", F.size(F.filter(loads, lambda at: at < F.col("received_at"))) + 1)
    typed = written(typed.withColumn("loaded_at", F.element_at(loads, F.col("load"))), "loaded-records")

    orders = written(order_versions(base.orders, typed), "order-versions")
    customers, products = apply_dimensions(base, typed)
    run = store.new_run()
    customers = store.write_dimension(customers, f"{run}/customers")
    products = store.write_dimension(products, f"{run}/products")
    months = store.write_orders(orders.where("until IS NULL"), run)
    note = {"kind": "request replay", "loads": len(times), "load_ts": str(times[-1])}
    store.publish(following(store.latest(), customers, products, months, note))

    stored = base.products.select("product_id", F.lit(0).alias("since"))
    known = stored.unionByName(typed.select("product_id", F.col("load").alias("since")))
    return orders, written(known.groupBy("product_id").agg(F.min("since").alias("since")), "known-products")


def api_request_replay(
    store: SnapshotStore,
    api_requests: DataFrame,
    feed_lines: DataFrame,
    feed_files: DataFrame,
    base: Tables,
) -> DataFrame:
    validated = api_request_validation(api_requests).join(
        api_requests.select("request_id", "requested_at"), "request_id"
    )
    outcomes = file_outcomes(feed_lines, feed_files)
    first_rejected = outcomes.where(F.col("outcome") == "rejected").agg(F.min("received_at")).first()[0]
    is_refresh = (F.col("endpoint") == "refresh") & (F.col("status") == 200)
    succeeds = F.lit(True) if first_rejected is None else F.col("requested_at") < F.lit(first_rejected)

    times = load_times(validated.where(is_refresh & succeeds), feed_files)
    if times:
        orders, products = _load_all(store, feed_lines, feed_files, base, times)
        loads = F.array(*[F.lit(at) for at in times])
        version = F.size(F.filter(loads, lambda at: at <= F.col("requested_at")))
        asked = api_requests.select("request_id", version.alias("version"))
    else:
        orders, products, version, asked = base.orders, base.products, F.lit(0), None
    versioned = validated.withColumn("store_version", version)
    totals = revenue_report_batch(api_requests, orders, products, asked)
    rankings = top_products_report_batch(api_requests, orders, products, asked)

    ranked = rankings.groupBy("request_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "product_id", "total_sold", "total_revenue"))).alias("top_overall")
    )
    answered = versioned.join(totals, "request_id", "left").join(ranked, "request_id", "left")
    status = F.when(is_refresh & ~succeeds, F.lit(500)).otherwise(F.col("status"))
    accepted_products = (F.col("endpoint") == "products") & (F.col("status") == 200)
    return answered.select(
        "request_id",
        "requested_at",
        "endpoint",
        status.cast("int").alias("status"),
        F.col("store_version").cast("int").alias("store_version"),
        F.col("total_revenue").cast(REVENUE).alias("total_revenue"),
        F.when(accepted_products, F.coalesce(F.col("top_overall"), F.array().cast(_RANKING))).alias("top_overall"),
    )


def run_api_request_replay(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    store = SnapshotStore(spark, work_folder(spark, "request-replay"))
    return api_request_replay(store, t.api_requests, t.feed_lines, t.feed_files, Tables(t.customers, t.products, t.orders))
