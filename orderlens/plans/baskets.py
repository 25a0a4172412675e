"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import written
from orderlens.sources.tables import open_tables

#: Customers with more products than this have a large basket, whose pairs are only listed if other customers can share them.
LARGE_BASKET = 200


def _pairs(bought: DataFrame, blocks: str = "1") -> DataFrame:
    """(product_a, product_b, customers) for every two products in one basket.

    blocks is an expression for the number of blocks that a basket's products
    are dealt into. Each two blocks of a basket meet under a key of their own,
    so its pairs are listed by many tasks.
    """
    dealt = bought.withColumn("own", F.expr(f"pmod(xxhash64(product_id), {blocks})"))
    every = F.explode(F.expr(f"sequence(0L, {blocks} - 1L)"))
    one = dealt.select("customer_id", F.col("product_id").alias("product_a"), F.col("own").alias("block_a"), every.alias("block_b"))
    other = dealt.select("customer_id", F.col("product_id").alias("product_b"), F.col("own").alias("block_b"), every.alias("block_a"))
    both = one.join(other, ["customer_id", "block_a", "block_b"]).where("product_a < product_b")
    return both.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers"))


def _bought_by(bought: DataFrame, least: int) -> DataFrame:
    """The rows whose product at least `least` customers have."""
    often = bought.groupBy("product_id").count().where(F.col("count") >= least)
    return bought.join(often, "product_id", "left_semi")


def shared_pairs(bought: DataFrame, min_customers: int, large_basket: int = LARGE_BASKET) -> DataFrame:
    """(product_a, product_b, customers) for pairs that at least min_customers customers have; bought has no row twice.

    The pairs of a basket grow with the square of its size. Those of usual
    baskets are all listed. A large basket is looked up for the pairs found
    there. What is left are pairs that only large baskets share, so these
    are listed only for products that enough of them have.
    """
    shared = _bought_by(bought, min_customers)
    large = shared.groupBy("customer_id").count().where(F.col("count") > large_basket)
    large = large.select("customer_id", F.ceil(F.col("count") / large_basket).alias("blocks"))
    usual, rest = shared.join(large, "customer_id", "left_anti"), shared.join(large, "customer_id")

    found = written(_pairs(usual), "pairs")
    first = rest.select("customer_id", F.col("product_id").alias("product_a"))
    second = rest.select("customer_id", F.col("product_id").alias("product_b"))
    also = found.join(first, "product_a").join(second, ["customer_id", "product_b"]).groupBy("product_a", "product_b")
    also = also.agg(F.count(F.lit(1)).alias("customers"))
    only_large = _pairs(_bought_by(rest, min_customers), "blocks").join(found, ["product_a", "product_b"], "left_anti")
    counts = found.unionByName(also).groupBy("product_a", "product_b").agg(F.sum("customers").alias("customers"))
    return counts.unionByName(only_large).where(F.col("customers") >= min_customers)


def products_bought_together(
    orders: DataFrame, products: DataFrame, min_customers: int = 2, large_basket: int = LARGE_BASKET
) -> DataFrame:
    """Pairs of products that at least min_customers customers bought both of, and how much more often than chance.

    lift is 1 where buying one product says nothing about buying the other.
    Orders without a customer or of an unknown product don't count.
    """
    baskets = orders.where(F.col("customer_id").isNotNull()).select("customer_id", "product_id").distinct()
    bought = written(baskets.join(products.select("product_id"), "product_id", "left_semi"), "baskets")
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    everyone = bought.select("customer_id").distinct().count()
    pairs = shared_pairs(bought, min_customers, large_basket)
    for side in ("a", "b"):
        pairs = pairs.join(buyers.toDF(f"product_{side}", f"customers_{side}"), f"product_{side}")
    chance = F.col("customers_a").cast("double") * F.col("customers_b")
    lift = F.col("customers").cast("double") * F.lit(everyone) / chance
    return pairs.select("product_a", "product_b", "customers", "customers_a", "customers_b", lift.alias("lift"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH bought AS (SELECT DISTINCT customer_id, product_id FROM stored_orders JOIN stored_products USING (product_id)
                WHERE customer_id IS NOT NULL),
buyers AS (SELECT product_id, COUNT(*) AS n FROM bought GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS customers
          FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
          GROUP BY ALL HAVING COUNT(*) >= 2)
SELECT product_a, product_b, customers, x.n AS customers_a, y.n AS customers_b,
       CAST(customers AS DOUBLE) * (SELECT COUNT(DISTINCT customer_id) FROM bought) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs JOIN buyers x ON x.product_id = product_a JOIN buyers y ON y.product_id = product_b
"""


def run_products_bought_together(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return products_bought_together(t.orders, t.products)
