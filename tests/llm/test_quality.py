"""The quality classifier on texts made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from orderlens.llm import quality


def made_up(rng, good):
    words = rng.choice(["river", "stone", "light", "garden", "music", "paper"], 30)
    return " ".join(words) + "." if good else " ".join(f"{w.upper()}!!" for w in words)


def test_held_out_accuracy(spark):
    rng = np.random.default_rng(4)
    rows = [(i, made_up(rng, i % 4 != 0), 0.5) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, i % 4 != 0) for i in range(400)] + [(None, True), (5, None), (9999, False)], "id long, good boolean")
    model = quality.fit_quality(docs, labels)
    scored = quality.score_quality(docs, model).collect()
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 4 != 0) for r in scored if r.doc_id >= 400]) > 0.98
    again = quality.score_quality(docs.repartition(5), quality.fit_quality(docs.repartition(3), labels)).collect()
    assert [r.score for r in sorted(again)] == pytest.approx([r.score for r in sorted(scored)])


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, None), (None, ""), (2, "word " * 50_000), (3, "!")], "doc_id long, text string")
    for labels in ([], [(1, True)], [(2, False), (3, False)], [(2, True), (3, False)]):
        model = quality.fit_quality(docs, spark.createDataFrame(labels, "id long, good boolean"))
        scored = quality.score_quality(docs, model).collect()
        assert len(scored) == 5 and all(0 <= r.score <= 1 for r in scored)
    assert quality.score_quality(docs.limit(0), model).collect() == []
