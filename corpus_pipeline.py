"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's docs. All stages but the
last return the columns of documents.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.decontamination import benchmark_items, without_leaks
from orderlens.llm.language import identify_language
from orderlens.llm.mixing import mix_sources
from orderlens.llm.packing import pack_tokens
from orderlens.llm.simhash import near_duplicates
from orderlens.llm.staging import staged
from orderlens.llm.vocabularies import vocabulary_folder


#: Rows that go to Python at a time. Texts are large rows, and Spark's default of 10,000 takes hundreds of MB outside the heap.
BATCH_ROWS = 1_000


def in_small_batches(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """stage, with the session set to hand BATCH_ROWS rows to Python at a time; the setting stays on."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
        return stage(spark, docs, sf_dir)

    return run_stage


@in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told, such as empty ones."""
    rows = docs.select(F.struct(*docs.columns).alias("document"))
    found = identify_language(rows, F.col("document.text"), declared=F.col("document.lang"), host=F.col("document.source"))
    return found.where("language is not null").select("document.*")


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id, none being smaller than any.

    Rows count one by one, so those without an id or with a repeated one are
    compared like all others.
    """
    # The row numbers are written down, so that they are the same each time the rows are read.
    rows = staged(docs.select(F.struct(*docs.columns).alias("document"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    groups = near_duplicates(rows.select("row", "document.text"), "row").join(rows.select("row", "document.doc_id"), "row")
    first = groups.groupBy("component_id").agg(F.min(F.struct("doc_id", "row")).alias("first")).select("first.row")
    return rows.join(first, "row", "left_semi").select("document.*")


@in_small_batches
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_leaks(docs, benchmark_items(spark, sf_dir))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that all sources have the same share, in random order."""
    return mix_sources(docs)


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of equal length."""
    return pack_tokens(docs, f"{vocabulary_folder()}/byte_bpe_50k.tiktoken")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, from the documents table to packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
