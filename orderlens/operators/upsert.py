"""Last-record-wins deduplication, upserts and foreign-key checks.

`latest_per_key` is a `max_by` aggregation keyed on the id and ordered by
the feed position; it aggregates partially on the map side, so a product id
carried by a tenth of all records is reduced to one row per partition before
the shuffle. Upserts are a single shuffle join on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per non-null key: the values of its greatest `order` position."""
    position = F.struct(*[F.col(c) for c in order])
    picked = F.max_by(F.struct(*[F.col(c) for c in values]), position)
    grouped = df.where(F.col(key).isNotNull()).groupBy(key).agg(picked.alias("_latest"))
    return grouped.select(key, *[F.col(f"_latest.{c}").alias(c) for c in values])


def upsert(current: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Rows of `incoming` replace rows of `current` with the same key; new keys are added."""
    columns = current.columns
    kept = current.join(incoming.select(key), key, "left_anti")
    return kept.unionByName(incoming.select(*columns))


def upsert_orders(current: DataFrame, incoming: DataFrame, load_ts: Column, value_columns: Sequence[str]) -> DataFrame:
    """Full outer join on order_id: incoming values win; created_at is kept for known orders.

    New orders get `load_ts`. Orders absent from `incoming` are unchanged.
    """
    cur = current.select(
        "order_id", *[F.col(c).alias(f"_old_{c}") for c in value_columns], "created_at", F.lit(True).alias("_known")
    )
    inc = incoming.select("order_id", *value_columns, F.lit(True).alias("_incoming"))
    joined = cur.join(inc, "order_id", "full_outer")
    values = [
        F.when(F.col("_incoming").isNotNull(), F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c) for c in value_columns
    ]
    created = F.when(F.col("_known").isNotNull(), F.col("created_at")).otherwise(load_ts).alias("created_at")
    return joined.select("order_id", *values, created)


def orphans(orders: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row per order and unresolved reference: (order_id, missing, ref_id)."""
    missing_customer = (
        orders.where(F.col("customer_id").isNotNull())
        .join(customers.select("customer_id"), "customer_id", "left_anti")
        .select("order_id", F.lit("customer").alias("missing"), F.col("customer_id").alias("ref_id"))
    )
    missing_product = (
        orders.where(F.col("product_id").isNotNull())
        .join(products.select("product_id"), "product_id", "left_anti")
        .select("order_id", F.lit("product").alias("missing"), F.col("product_id").alias("ref_id"))
    )
    return missing_customer.unionByName(missing_product)
