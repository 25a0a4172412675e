"""How many units each product will sell in the next months."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import units_sum
from orderlens.sources.tables import open_tables

#: Months that are forecast, and as many known ones beside them.
AHEAD = 3
#: Months of history that a forecast is made from. Every month of the year is among them at least twice.
HISTORY = 33
#: Likeness of neighbouring years up to which a product counts as having no seasons.
CHANCE = 0.4


def forecast_units(history: np.ndarray, ahead: int = AHEAD) -> np.ndarray:
    """Forecasts for the months after history (one row per product, one column per month).

    A forecast lies between the product's mean and its mean in the same month
    of earlier years. The more alike neighbouring years are, the closer it is
    to the latter: for equal years it is the same month's value, and for
    years that differ as much as any two months, the mean.
    """
    history = history[:, -HISTORY:]
    months = history.shape[1]
    if not months:
        return np.zeros((len(history), ahead))
    mean = history.mean(axis=1)
    weight = np.zeros(len(history))
    if months > 12:
        later, earlier = history[:, 12:], history[:, :-12]
        spread = ((later - mean[:, None]) ** 2 + (earlier - mean[:, None]) ** 2).sum(axis=1)
        likeness = 1 - ((later - earlier) ** 2).sum(axis=1) / np.where(spread > 0, spread, 1)
        weight = np.where(spread > 0, np.clip((likeness - CHANCE) / (1 - CHANCE), 0, 1), 0)
    out = []
    for month in range(months, months + ahead):
        same = [history[:, at] for at in range(month - 12, -1, -12) if at < months]
        season = np.mean(same, axis=0) if same else mean
        out.append(np.maximum(0, mean + weight * (season - mean)))
    return np.stack(out, axis=1)


def _month_number(day: dt.date) -> int:
    return day.year * 12 + day.month - 1


def demand_forecast(orders: DataFrame, products: DataFrame) -> DataFrame:
    """(product_id, month, units, forecast) for the last three whole months and the next three, for every product sold by then.

    units is null for the months to come. Forecasts of known months only use
    the months before all three, so they show how far to trust the others.
    A month without sales counts as 0 units.
    """
    first, latest = orders.agg(F.min("sale_date"), F.max("sale_date")).first()
    if latest is None:
        first = latest = dt.date(1, 1, 31)
    last = _month_number(latest + dt.timedelta(days=1)) - 1
    start = max(_month_number(first), last - AHEAD - HISTORY + 1)
    width = max(0, last - start + 1)

    number = (F.year("sale_date") * 12 + F.month("sale_date") - 1).cast("int")
    # Summed up before the join, so that a product with very many orders is one row for each month.
    monthly = orders.where(F.col("sale_date").isNotNull()).groupBy("product_id", number.alias("number")).agg(units_sum().alias("units"))
    monthly = monthly.where(F.col("number") <= last).join(products.select("product_id"), "product_id")
    recent = F.when(F.col("number") >= start, F.struct((F.col("number") - start).alias("at"), F.coalesce("units", F.lit(0)).cast("long").alias("units")))
    # At most one entry for each month of the history.
    series = monthly.groupBy("product_id").agg(F.collect_list(recent).alias("months"))

    def forecast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            months = batch.column(1)
            units = np.zeros((len(batch), width))
            entries = months.flatten()
            owner = np.repeat(np.arange(len(batch)), months.value_lengths().to_numpy(zero_copy_only=False))
            units[owner, entries.field("at").to_numpy(zero_copy_only=False)] = entries.field("units").to_numpy(zero_copy_only=False)
            known = forecast_units(units[:, : max(0, width - AHEAD)])
            values = np.concatenate([known, forecast_units(units)], axis=1).ravel()
            padded = np.concatenate([np.zeros((len(batch), AHEAD)), units], axis=1)[:, -AHEAD:]
            sold = np.concatenate([padded, np.full((len(batch), AHEAD), np.nan)], axis=1).ravel()
            product = batch.column(0).take(pa.array(np.repeat(np.arange(len(batch)), 2 * AHEAD)))
            steps = pa.array(np.tile(np.arange(1 - AHEAD, AHEAD + 1, dtype=np.int32), len(batch)))
            yield pa.RecordBatch.from_arrays([product, steps, pa.array(sold, from_pandas=True).cast(pa.int64()), pa.array(values)], ["product_id", "step", "units", "forecast"])

    found = series.mapInArrow(forecast, "product_id string, step int, units long, forecast double")
    last_month = F.make_date(F.lit(last // 12), F.lit(last % 12 + 1), F.lit(1))
    return found.select("product_id", F.add_months(last_month, F.col("step")).alias("month"), "units", "forecast")


def run_demand_forecast(spark, folder: str) -> DataFrame:
    t = open_tables(spark, folder)
    return demand_forecast(t.orders, t.products)
