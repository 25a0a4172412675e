"""The customer base: who is active, who is stored twice, and which groups there are."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.fold import fold
from orderlens.operators.components import connected_components
from orderlens.plans.breakdowns import customer_revenue
from orderlens.schema import CUSTOMERS, ORDER_COLUMNS, REVENUE
from orderlens.session import work_folder, written
from orderlens.sources.snapshots import SnapshotStore
from orderlens.sources.tables import open_tables

#: For how many days a sale keeps its customer active.
ACTIVE_DAYS = 90

#: How far apart the names and the addresses of one person may be, in characters.
NAME_DISTANCE, ADDRESS_DISTANCE = 1, 2

SEGMENTS = 5
#: Segments are sought on a grid with this many cells along each of the three measures, whatever the number of customers.
GRID_CELLS = 32
#: Different starts for finding segments; the best result counts.
STARTS = 40


def active_customers_rolling(orders: DataFrame, products: DataFrame, days: int = ACTIVE_DAYS) -> DataFrame:
    """Per day from the first to the last sale: customers who ordered in the last `days` days, those gained and those lapsed.

    Each customer's sales make up a few spells of activity. A spell counts on
    the day it begins and the day after it ends, so no row is needed for the
    days between. Orders without a customer or a date, or of an unknown product, don't count.
    """
    kept = orders.where(F.col("customer_id").isNotNull() & F.col("sale_date").isNotNull())
    dated = kept.select("customer_id", "sale_date", "product_id").distinct().join(products.select("product_id"), "product_id", "left_semi")
    dated = written(dated.select("customer_id", "sale_date").distinct(), "active-customers")
    sales = Window.partitionBy("customer_id").orderBy("sale_date")
    since = F.datediff("sale_date", F.lag("sale_date").over(sales))
    until = F.datediff(F.lead("sale_date").over(sales), "sale_date")
    spells = dated.select(
        F.when(since.isNull() | (since > days), F.col("sale_date")).alias("begins"),
        F.when(until.isNull() | (until > days), F.date_add("sale_date", days)).alias("ends"),
    )
    changes = spells.select(F.explode(F.array(F.struct(F.col("begins").alias("day"), F.lit(1).alias("by")), F.struct(F.col("ends").alias("day"), F.lit(-1).alias("by")))).alias("change"))
    changes = changes.select("change.*").where("day IS NOT NULL").groupBy("day").agg(
        F.count(F.when(F.col("by") > 0, 1)).alias("gained"), F.count(F.when(F.col("by") < 0, 1)).alias("lapsed")
    )
    calendar = dated.agg(F.min("sale_date").alias("first"), F.max("sale_date").alias("last")).where("first IS NOT NULL")
    calendar = calendar.select(F.explode(F.sequence("first", "last")).alias("day"))
    gained, lapsed = (F.coalesce(c, F.lit(0).cast("bigint")) for c in ("gained", "lapsed"))
    daily = calendar.join(changes, "day", "left").select("day", gained.alias("gained"), lapsed.alias("lapsed"))
    # One row for each day, however many customers there are.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("day", F.sum(F.col("gained") - F.col("lapsed")).over(so_far).alias("active"), "gained", "lapsed")


def _comparable(column: str) -> Column:
    """Text without case, accents and extra white space; null if nothing is left."""
    text = F.trim(F.regexp_replace(fold(column), r"(?U)\s+", " "))
    return F.when(text != "", text)


def _near_names(names: DataFrame) -> DataFrame:
    """(name, near), both ways and with itself, for names at most one character apart.

    Two such names become equal when one character at most is left out of each.
    """
    left_out = "transform(sequence(1, length(name)), i -> concat(substr(name, 1, i - 1), substr(name, i + 1)))"
    forms = written(names.select("name", F.explode(F.expr(f"array_distinct(array_append({left_out}, name))")).alias("form")), "near-names")
    pairs = forms.join(forms.withColumnRenamed("name", "near"), "form")
    return pairs.where(F.levenshtein("name", "near", NAME_DISTANCE) >= 0).select("name", "near").distinct()


#: The thirds of an address. Two edits leave one of them as it is.
_THIRDS = """
explode(transform(sequence(0, 2), k -> struct(length(address) AS size, k AS third, CASE k
  WHEN 0 THEN left(address, length(address) div 3)
  WHEN 1 THEN substr(address, length(address) div 3 + 1, length(address) div 3)
  ELSE substr(address, 2 * (length(address) div 3) + 1) END AS part)))
"""
#: Where the thirds of an address up to two characters shorter would stand in this one.
_SOUGHT_THIRDS = """
explode(flatten(transform(filter(sequence(length(address) - 2, length(address)), n -> n > 0), n -> array(
  struct(n AS size, 0 AS third, left(address, n div 3) AS part),
  struct(n AS size, 1 AS third, CASE WHEN n >= 3 THEN substr(address, n div 3, n div 3) ELSE '' END AS part),
  struct(n AS size, 1 AS third, substr(address, n div 3 + 1, n div 3) AS part),
  struct(n AS size, 1 AS third, substr(address, n div 3 + 2, n div 3) AS part),
  struct(n AS size, 2 AS third, right(address, n - 2 * (n div 3)) AS part)))))
"""


def customer_duplicates(customers: DataFrame) -> DataFrame:
    """(customer_id, person_id) for customers who are stored under several ids; person_id is the smallest of them.

    Two customers match if their names are at most one character apart, and
    their emails are equal or their addresses at most two characters apart.
    Matches are followed onwards. Case, accents and extra white space don't
    count. Missing and empty values match nothing.

    Customers with equal values are linked through one of them, so a common
    name or email costs no pairs. The others are found through equal emails or
    an equal third of the address.
    """
    people = customers.select(
        F.col("customer_id").alias("id"),
        _comparable("customer_name").alias("name"),
        _comparable("customer_email").alias("email"),
        _comparable("customer_address").alias("address"),
    )
    people = written(people.where("id IS NOT NULL AND name IS NOT NULL"), "people")
    near = written(_near_names(people.select("name").distinct()), "near-names")

    links = []
    groups = {}
    for value in ("email", "address"):
        having = people.where(F.col(value).isNotNull())
        groups[value] = written(having.groupBy("name", value).agg(F.min("id").alias("first")), "people")
        links.append(having.join(groups[value], ["name", value]).select(F.col("id").alias("a"), F.col("first").alias("b")))
    mails, places = groups["email"], groups["address"]
    other = mails.select(F.col("name").alias("near"), "email", F.col("first").alias("b"))
    links.append(mails.join(near, "name").join(other, ["near", "email"]).select(F.col("first").alias("a"), "b"))

    # Both sides are written, so that Spark can split the join at a name that very many customers have.
    thirds = written(places.select(F.col("name").alias("near"), "first", "address", F.expr(_THIRDS).alias("at")), "addresses")
    sought = written(places.join(near, "name").select("near", "first", "address", F.expr(_SOUGHT_THIRDS).alias("at")), "addresses")
    thirds = thirds.select("near", "at", F.col("first").alias("b"), F.col("address").alias("other"))
    close = F.levenshtein("address", "other", ADDRESS_DISTANCE) >= 0
    links.append(sought.join(thirds, ["near", "at"]).where(close).select(F.col("first").alias("a"), "b"))

    every = links[0]
    for more in links[1:]:
        every = every.unionByName(more)
    return connected_components(every, "persons").select(F.col("node").alias("customer_id"), F.col("component").alias("person_id"))


def merge_customers(customers: DataFrame, orders: DataFrame, persons: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The customers with one row per person, and the orders under that row's id."""
    gone = persons.where("customer_id != person_id")
    merged = orders.join(gone, "customer_id", "left").withColumn("customer_id", F.coalesce("person_id", "customer_id"))
    return customers.join(gone, "customer_id", "left_anti").select(*CUSTOMERS.fieldNames()), merged.select(*ORDER_COLUMNS)


def _best_centres(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """The k centres with the smallest sum of squared distances that any start leads to."""
    rng = np.random.default_rng(0)
    best, lowest = points[:k], np.inf
    for _ in range(STARTS):
        centres = points[[rng.choice(len(points), p=weights / weights.sum())]]
        while len(centres) < k:
            gap = ((points[:, None] - centres) ** 2).sum(axis=2).min(axis=1) * weights
            if not gap.sum():
                break
            centres = np.vstack([centres, points[rng.choice(len(points), p=gap / gap.sum())]])
        cost = np.inf
        while True:
            gaps = ((points[:, None] - centres) ** 2).sum(axis=2)
            nearest, now = gaps.argmin(axis=1), float((gaps.min(axis=1) * weights).sum())
            if not now < cost * (1 - 1e-9):
                break
            cost = now
            sizes = np.bincount(nearest, weights, len(centres))
            sums = np.stack([np.bincount(nearest, weights * column, len(centres)) for column in points.T], axis=1)
            centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1e-300)[:, None], centres)
        if cost < lowest:
            best, lowest = centres, cost
    return best


def customer_segments(orders: DataFrame, products: DataFrame, customers: DataFrame, k: int = SEGMENTS) -> DataFrame:
    """Customers in k segments by days since their last sale, orders and revenue, numbered by falling mean revenue.

    The three measures are compared on a logarithmic scale with equal weight.
    Customers are summed up on a grid of bounded size, the segments'
    centres are found there, and every customer then goes to the nearest one.
    Sums are exact decimals, so the order of rows changes nothing. Customers
    without an id or a dated sale have no segment.
    """
    bought = customer_revenue(orders, products, customers).where("customer_id IS NOT NULL AND last_sale IS NOT NULL")
    latest = bought.agg(F.max("last_sale")).first()[0]
    measures = ["recency_days", "orders", "revenue"]
    bought = bought.select(
        "customer_id", F.datediff(F.lit(latest), "last_sale").alias("recency_days"), "orders", F.coalesce("revenue", F.lit(0)).cast(REVENUE).alias("revenue")
    )
    logs = [F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")).cast("decimal(18,12)").alias(f"x{i}") for i, c in enumerate(measures)]
    scaled = written(bought.select("*", *logs), "segments")

    total, *sums = scaled.agg(F.count("*"), *(F.sum(f(f"x{i}")) for i in range(3) for f in (F.col, lambda c: (F.col(c) * F.col(c)).cast("decimal(24,16)")))).first()
    if not total:
        return bought.select("customer_id", F.lit(1).alias("segment"), *measures)
    means = [float(sums[2 * i] / total) for i in range(3)]
    spreads = [max(0.0, float(sums[2 * i + 1] / total - (sums[2 * i] / total) ** 2)) ** 0.5 for i in range(3)]
    z = [((F.col(f"x{i}").cast("double") - means[i]) / spreads[i] if spreads[i] > 1e-9 else F.lit(0.0)) for i in range(3)]
    scaled = scaled.select("*", *(F.round(value, 9).alias(f"z{i}") for i, value in enumerate(z)))

    different = scaled.select("z0", "z1", "z2").distinct().limit(k + 1).collect()
    if len(different) <= k:
        centres = np.array(sorted(map(tuple, different)))
    else:
        lows, highs = np.array(scaled.agg(*(f(f"z{i}") for f in (F.min, F.max) for i in range(3))).first()).reshape(2, 3)
        cells = [F.floor((F.col(f"z{i}") - lows[i]) * (GRID_CELLS / max(highs[i] - lows[i], 1e-9))).alias(f"c{i}") for i in range(3)]
        parts = [F.sum(F.col(f"z{i}").cast("decimal(18,9)")).alias(f"s{i}") for i in range(3)]
        grid = np.array([[float(v) for v in row] for row in scaled.groupBy(*cells).agg(F.count("*").alias("n"), *parts).orderBy("c0", "c1", "c2").collect()])
        centres = _best_centres(grid[:, 4:] / grid[:, 3:4], grid[:, 3], k)
    gaps = [sum((F.col(f"z{i}") - float(centre[i])) ** 2 for i in range(3)) for centre in centres]
    nearest = F.array_position(F.array(*gaps), F.array_min(F.array(*gaps))).cast("int")
    dealt = scaled.select("customer_id", nearest.alias("centre"), *measures)
    means_of = dealt.groupBy("centre").agg((F.sum("revenue") / F.count("*")).alias("mean")).orderBy(F.desc("mean"), "centre").collect()
    numbers = F.create_map(*(F.lit(v) for number, row in enumerate(means_of, start=1) for v in (row.centre, number)))
    return dealt.select("customer_id", numbers[F.col("centre")].alias("segment"), *measures)


ACTIVE_CUSTOMERS_ROLLING_SQL = """
WITH sales AS (SELECT DISTINCT customer_id, sale_date FROM stored_orders JOIN stored_products USING (product_id)
               WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(MIN(sale_date), MAX(sale_date), INTERVAL 1 DAY)) AS DATE) AS day FROM sales),
active AS (SELECT DISTINCT day, customer_id FROM days JOIN sales ON sale_date BETWEEN day - 89 AND day),
changed AS (SELECT COALESCE(t.day, y.day + 1) AS day, t.customer_id IS NOT NULL AS today, y.customer_id IS NOT NULL AS yesterday
            FROM active t FULL JOIN active y ON t.customer_id = y.customer_id AND t.day = y.day + 1)
SELECT day, COUNT(*) FILTER (today) AS active, COUNT(*) FILTER (today AND NOT yesterday) AS gained,
       COUNT(*) FILTER (yesterday AND NOT today) AS lapsed
FROM days LEFT JOIN changed USING (day) GROUP BY day
"""


def run_active_customers_rolling(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return active_customers_rolling(t.orders, t.products)


def run_customer_duplicates(spark, folder: str) -> DataFrame:
    """Finds the duplicates, publishes the merged tables as a snapshot, and returns who is who."""
    t = open_tables(spark, folder)
    persons = written(customer_duplicates(t.customers), "persons")
    customers, orders = merge_customers(t.customers, t.orders, persons)
    SnapshotStore(spark, work_folder(spark, "merged-customers")).import_tables(customers, t.products, orders, {"kind": "merged customers"})
    return persons


def run_customer_segments(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return customer_segments(t.orders, t.products, t.customers)
