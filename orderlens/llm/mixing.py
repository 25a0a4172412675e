"""Mix the sources of a corpus to target weights.

Each source gets a rate: how often its documents should occur on average so
that the source reaches its share of the text. Every document is then
repeated by a Poisson count with that mean. The count comes from inverting the
distribution at a number hashed from the document's id, so a run repeats
exactly. The copies of all documents are shuffled together.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.staging import staged

SEED = 17


def uniform(seed: int, *columns: str | Column) -> Column:
    """A number from 0 up to but not including 1, hashed from the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0**-53)


def poisson_steps(rate: Column) -> Column:
    """Chances of at most 0, 1, 2, ... events for a Poisson mean, up to where no more than 1e-16 remains."""
    most = F.ceil(rate + 10 * F.sqrt(rate) + 20).cast("int")
    logs = F.transform(F.sequence(F.lit(1), most), lambda k: F.log(k.cast("double")))
    start = F.struct((-rate).alias("log"), F.array(F.exp(-rate)).alias("sums"))

    def add(state: Column, log_k: Column) -> Column:
        log = state["log"] + F.log(rate) - log_k
        return F.struct(log.alias("log"), F.concat(state["sums"], F.array(F.element_at(state["sums"], -1) + F.exp(log))).alias("sums"))

    return F.when(rate > 0, F.aggregate(logs, start, add)["sums"]).otherwise(F.array(F.lit(1.0)))


def repetition_rates(docs: DataFrame, weights: Mapping[str | None, float] | None, size: float, source_column: str, text_column: str) -> DataFrame:
    """(source, rate): target share of the text, times `size`, over the source's present share."""
    amounts = docs.groupBy(F.col(source_column).alias("source")).agg(F.sum(F.coalesce(F.length(text_column), F.lit(0)) + 1).alias("amount"))
    if weights is None:
        amounts = amounts.withColumn("weight", F.lit(1.0))
    else:
        given = docs.sparkSession.createDataFrame(list(weights.items()), "name string, weight double")
        amounts = amounts.join(given, F.col("source").cast("string").eqNullSafe(F.col("name")), "left").drop("name")
        amounts = amounts.withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    amounts = staged(amounts, "mixing")
    total, weight = amounts.agg(F.sum("amount"), F.sum("weight")).first()
    share = F.col("weight") / F.lit(float(weight or 1))
    return amounts.select("source", (share * F.lit(float(total or 0) * size) / F.col("amount")).alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    size: float = 1.0,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
    seed: int = SEED,
) -> DataFrame:
    """docs with each row repeated 0, 1 or more times, in random order.

    weights: target shares of the text by source, in any unit; a source that
    isn't named gets none, and without weights all sources get the same.
    size: length of the result over that of docs. A null source is a source
    of its own. Null and empty texts count as one character. Rows with the
    same id are repeated alike, and so are rows without an id that have the
    same text. Columns stay as they are.
    """
    rates = repetition_rates(docs, weights, size, source_column, text_column)
    steps = staged(rates.select("source", poisson_steps(F.col("rate")).alias("steps")), "mixing")
    # The whole row is one column here, so that no name of its columns can clash.
    rows = docs.select(
        F.struct(*docs.columns).alias("row"), F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(source_column).alias("from")
    )
    # Hashes pass over nulls, so the text only counts where there is no id.
    unnamed = F.when(F.col("id").isNull(), F.col("text"))
    chance = uniform(seed, "id", unnamed, "from")
    mixed = rows.join(steps, F.col("from").eqNullSafe(F.col("source")))
    times = F.size(F.filter("steps", lambda step: step <= chance))
    mixed = mixed.withColumn("times", times).where("times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times"))))
    mixed = mixed.select("row", F.xxhash64(F.lit(seed + 1), "id", unnamed, "copy").alias("place"))
    return mixed.repartition("place").sortWithinPartitions("place").select("row.*")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, repeated so that every source has the same share of the text."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
