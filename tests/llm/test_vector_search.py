"""Nearest vectors against a comparison with every vector."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import vector_search as vs


def plain(rows, k=10):
    usable = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in usable:
        if q % 100 == 0:
            scores = sorted((-sum(a * b for a, b in zip(usable[q], v, strict=True)), i) for i, v in usable.items() if i != q)
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [1, 300_000])  # scores beyond 2**53 with the latter
@pytest.mark.parametrize(("queries", "segment"), [(vs.QUERY_VECTORS, vs.SEGMENT_VECTORS), (3, 100)])
def test_search_by_definition(spark, monkeypatch, queries, segment, spread):
    monkeypatch.setattr(vs, "QUERY_VECTORS", queries)
    rng = np.random.default_rng(2)
    rows = [(int(i), (rng.normal(size=6) * spread).round(2).tolist()) for i in rng.permutation(900)]
    rows += [(i, [0.5, -0.25, 0.0, 1.0, 1.0, 1.0]) for i in range(1000, 1030)]  # ties
    odd = [None, [None] * 6, [math.nan] + [0.0] * 5, [math.inf] + [0.0] * 5]
    rows += [(2000 + 100 * i, v) for i, v in enumerate(odd)]
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, score int").repartition(3)
    exact = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    found = vs.nearest(vs.quantised(table, "vec_id", "embedding"), F.col("id") % 100 == 0, segment_vectors=segment)
    assert sorted(map(tuple, found.collect())) == plain(exact)


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(0, [1.0])], [(0, [1.0]), (7, [-1.0])], [(3, [1.0])]):
        found = vs.nearest(vs.quantised(spark.createDataFrame(rows, schema), "vec_id", "embedding"), F.col("id") % 100 == 0)
        assert sorted(map(tuple, found.collect())) == plain(rows)


def test_repeated_rows(spark):
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, [3.0, 0.0])]
    table = spark.createDataFrame(rows, "id long, vector array<double>").selectExpr("id", "cast(vector as array<bigint>) vector")
    found = vs.nearest(table, F.col("id") == 0, k=3)
    assert sorted(map(tuple, found.collect())) == [(0, 1, 1, 3), (0, 2, 1, 3), (0, 3, 2, 3)]
