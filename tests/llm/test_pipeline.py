"""The corpus pipeline stage by stage, on documents made up for the test."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def test_texts_of_a_repeated_id_are_kept(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in ("a", "b", "c")]
    rows = [(1, texts[0]), (2, texts[1]), (2, texts[2]), (2, texts[2]), (3, texts[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect())) == [(1, texts[0]), (2, texts[1]), (2, texts[2])]


def test_copies_without_an_id_or_under_a_repeated_one_are_dropped(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in ("a", "b", "c")]
    rows = [(1, texts[0]), (2, texts[1]), (2, texts[0]), (None, texts[2]), (None, texts[2]), (3, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=lambda row: row[1]) == [(1, texts[0]), (2, texts[1]), (None, texts[2])]


def test_stages(spark, scratch):
    rng = np.random.default_rng(12)
    words = [f"word{i}" for i in range(500)]
    texts = [" ".join(rng.choice(words, 80)) for _ in range(40)]
    texts[7] = texts[3]
    texts[9] = texts[3] + " end"
    item = " ".join(rng.choice(words, 20))
    texts[11] += " " + item
    rows = [(i, t, "en", f"src{i % 2}", len(t)) for i, t in enumerate(texts)]
    rows += [(100, None, "en", None, None), (101, "", None, "src0", 0), rows[5], (None, texts[20] + " more", None, None, 1)]
    folder = f"{scratch}/tables"
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    known = stages["language"](spark, docs, folder)
    ids = lambda df: sorted(r.doc_id if r.doc_id is not None else -1 for r in df.collect())
    assert ids(known) == sorted([-1, *range(40), 5])
    single = stages["near_duplicates"](spark, known, folder)
    assert {3, 5, 11, 39, -1} <= set(ids(single)) and not {7, 9} & set(ids(single))
    assert len(ids(single)) == len(set(ids(single)))
    clean = stages["decontamination"](spark, single, folder)
    assert set(ids(single)) - set(ids(clean)) == {11}
    assert known.columns == single.columns == clean.columns == stages["mixing"](spark, clean, folder).columns == docs.columns
    assert corpus_pipeline.run(spark, folder).count() > 0
    spark.createDataFrame([], docs.schema).write.parquet(f"{folder}/none/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/none/benchmark.parquet")
    assert corpus_pipeline.run(spark, f"{folder}/none").collect() == []


def test_columns_of_any_name_pass_through(spark, scratch):
    names = ["language", "chance", "_text", "_host", "_host_n", "_row", "row", "document", "_copy", "_source", "_steps"]
    rows = [(i, " ".join(f"w{(i * 7 + k) % 90}" for k in range(50)), "en", "a", *names) for i in range(20)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *names])
    spark.createDataFrame([(1, "some item that no document has")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, scratch)
        assert found.columns == docs.columns, name
        assert {tuple(r)[4:] for r in found.collect()} == {tuple(names)}, name
