"""Shares of mixed sources, and Poisson counts against their distribution."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from orderlens.llm.mixing import mix_sources, poisson_steps

SCHEMA = "doc_id long, text string, source string, rate int"


def test_steps_are_the_poisson_distribution(spark):
    rates = [0.0, 1e-9, 0.3, 1.0, 7.5, 60.0]
    rows = spark.createDataFrame([(r,) for r in rates], "rate double").select("rate", poisson_steps(F.col("rate")).alias("steps")).collect()
    for rate, steps in rows:
        total, chance = 0.0, math.exp(-rate)
        for k, step in enumerate(steps):
            total += chance
            chance *= rate / (k + 1)
            assert abs(step - total) < 1e-9
        assert steps[-1] > 1 - 1e-12


def test_target_shares(spark):
    rows = [(i, "x" * 99, "big" if i % 10 else None, 0) for i in range(20_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs, {"big": 1.0, None: 3.0}, size=2.0)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts["big"] - 10_000) < 500 and abs(counts[None] - 30_000) < 1000
    assert mixed.columns == docs.columns
    order = [r.doc_id for r in mixed.limit(200).collect()]
    assert order != sorted(order)
    counts = [sorted(mix_sources(d).groupBy("doc_id").count().collect()) for d in (docs, docs.repartition(7))]
    assert counts[0] == counts[1]


def test_rows_without_an_id_are_drawn_one_by_one(spark):
    docs = spark.createDataFrame([(None, f"text {i}", "a", 0) for i in range(2000)], SCHEMA)
    mixed = mix_sources(docs)
    assert 1800 < mixed.count() < 2200
    assert 1100 < mixed.distinct().count() < 1430  # 1 - 1/e of them


def test_odd_rows(spark):
    rows = [(1, None, "a", None), (1, None, "a", None), (None, "", "a", 1), (2, "text", None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert set(mix_sources(docs, size=50.0).collect()) == {tuple(r) for r in rows}
    assert mix_sources(docs, {"other": 1.0}).collect() == []
    assert mix_sources(docs.limit(0)).collect() == []


def test_columns_of_any_name_pass_through(spark):
    names = ["_copy", "_count", "_place", "_source", "_steps", "row", "id", "steps", "place"]
    docs = spark.createDataFrame([(i, "text", "a", *names) for i in range(50)], ["doc_id", "text", "source", *names])
    mixed = mix_sources(docs, size=3.0)
    assert mixed.schema == docs.schema and {tuple(r)[3:] for r in mixed.collect()} == {tuple(names)}
