"""Passage removal against a plain loop over all windows."""

from __future__ import annotations

import re

import numpy as np

from orderlens.llm import repeated_passages as rp


def plain(rows):
    words = [[w for w in re.split("[\x20\x09-\x0d]+", t or "") if w] for _, t in rows]
    first = {}
    for (i, _), w in zip(rows, words, strict=True):
        for k in range(len(w) - 12):
            if i is not None:
                first[tuple(w[k : k + 13])] = min(first.get(tuple(w[k : k + 13]), i), i)
    out = []
    for (i, _), w in zip(rows, words, strict=True):
        gone = {k + j for k in range(len(w) - 12) for j in range(13) if i is not None and first[tuple(w[k : k + 13])] < i}
        out.append((i if i is not None else -1, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out)


def sample():
    rng = np.random.default_rng(5)
    draw = lambda n: [f"é{i}x" if i % 3 else f"w{i}" for i in rng.integers(0, 30, n)]
    shared = [draw(n) for n in (12, 13, 14, 40)]
    rows = []
    for i in rng.permutation(120).tolist():
        parts = draw(int(rng.integers(0, 40)))
        for k in rng.integers(0, 4, rng.integers(0, 3)):
            parts += shared[k] + draw(int(rng.integers(0, 9)))
        rows.append((i, "\n".join([" ".join(parts[:9]), "\t ".join(parts[9:])])))
    same = " ".join(draw(30))
    rows += [(500, same), (500, same), (501, same), (502, None), (503, ""), (504, " \x0b"), (None, same), (None, None)]
    return rows + [(505, "the " * 5000), (506, "the " * 13), (507, "the " * 12), (508, "a b " * 20)]


def test_removal_by_definition(spark):
    rows = sample()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_words int").repartition(5)
    found = rp.remove_repeated_passages(docs).collect()
    assert sorted((r[0] if r[0] is not None else -1, *r[1:]) for r in found) == plain(rows)


def test_texts_of_a_repeated_id_stay_apart(spark):
    passage, other = " ".join(f"p{i}" for i in range(15)), " ".join(f"o{i}" for i in range(60))
    rows = [(1, passage), (2, "short"), (2, f"{other} {passage}"), (2, passage), (2, other)]
    found = rp.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == sorted([(1, 15, 0, passage), (2, 1, 0, "short"), (2, 75, 15, other), (2, 15, 15, ""), (2, 60, 0, other)])


def test_full_sketch_changes_nothing(spark, monkeypatch):
    rows = sample()
    monkeypatch.setattr(rp, "repeated_cells", lambda texts, size: np.full(1 << 25, 255, np.uint8))
    found = rp.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r[0] if r[0] is not None else -1, *r[1:]) for r in found) == plain(rows)


def test_sketch_holds_most_single_windows_back(spark):
    texts = [(" ".join(f"{i}-{k}" for k in range(50)),) for i in range(200)]
    bits = rp.repeated_cells(spark.createDataFrame(texts, "text string"), 13)
    assert np.unpackbits(bits).sum() < 5
    bits = rp.repeated_cells(spark.createDataFrame(texts + texts[:1], "text string").repartition(3), 13)
    assert np.unpackbits(bits).sum() > 5


def test_empty_table(spark):
    assert rp.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
