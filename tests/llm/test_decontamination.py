"""Benchmark items planted in texts made up for the test: exact, edited and absent."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from orderlens.llm import decontamination as dc


def test_alignment_by_definition():
    rng = np.random.default_rng(6)
    items, passages = rng.integers(1, 5, (200, 9)).astype(np.uint64), rng.integers(1, 5, (200, 14)).astype(np.uint64)
    score, _ = dc.align(items, passages)
    for item, passage, best in zip(items, passages, score, strict=True):
        table = np.zeros((10, 15), int)
        for i in range(1, 10):
            for j in range(1, 15):
                same = 1 if item[i - 1] == passage[j - 1] else -1
                table[i, j] = max(0, table[i - 1, j - 1] + same, table[i - 1, j] - 1, table[i, j - 1] - 1)
        assert best == table.max()


def test_planted_items(spark, monkeypatch):
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in range(3000)]
    draw = lambda n: list(rng.choice(words, n))
    items = {i: draw(40) for i in range(12)}
    rows, expected = [], {}
    for doc in range(150):
        text = draw(int(rng.integers(0, 300)))
        if doc < 60:
            item = list(items[doc % 12])
            if doc % 2:  # an edited copy: a word changed, one dropped, one added
                item[9] = "changed"
                del item[20]
                item.insert(30, "added")
            expected[doc] = (doc % 12, len(text))
            text = [*text, *item, *draw(20)]
        rows.append((doc, " ".join(text).upper() if doc % 3 else ", ".join(text), "x"))
    rows += [(900, None, "x"), (901, "", "x"), (902, " ".join(items[0][:15] + draw(30)), None), rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    tests = [(i, " ".join(w)) for i, w in items.items()] + [(50, None), (51, "too short"), (0, " ".join(items[0]))]
    benchmark = spark.createDataFrame(tests, "id long, text string")
    for size in (dc.ITEM_BYTES, 700):  # in one pass and in several
        monkeypatch.setattr(dc, "ITEM_BYTES", size)
        found = dc.find_leaks(docs, benchmark).collect()
        assert len(found) == len(expected) + 1
        assert {r.doc_id: (r.item_id, r.first_word) for r in found} == expected
        assert all(r.share == 1 if r.doc_id % 2 == 0 else 0.8 < r.share < 1 for r in found)
        clean = dc.without_leaks(docs, benchmark)
        assert sorted(map(str, clean.collect())) == sorted(str(r) for r in docs.collect() if r.doc_id not in expected)


def test_copies_edited_every_few_words(spark):
    """Copies without a long unchanged passage, made up for the test, with the share that the alignment gives them."""
    words = lambda n, name: [f"{name}{i}" for i in range(n)]
    changed = lambda item, every: [f"new{i}" if i % every == every - 1 else w for i, w in enumerate(item)]
    a, b, c, d = words(15, "a"), words(41, "b"), words(60, "c"), words(40, "d")
    added = [x for i, w in enumerate(d) for x in ([w, f"more{i}"] if i % 3 == 2 else [w])]
    copies = [(0, changed(a, 5)[:14] + a[14:], 11 / 15), (1, changed(b, 7), 31 / 41), (2, changed(c, 6)[:59], 41 / 60), (3, added, 27 / 40)]
    copies.append((0, changed(a, 4), 9 / 15))
    rows = [(i, " ".join([*words(30, "x"), *copy, *words(30, "y")])) for i, (_, copy, _) in enumerate(copies)]
    rows += [(10 + i, " ".join(item)) for i, item in enumerate((a, b, c, d)) for _ in range(3)]  # whole copies make the unbroken runs common
    rows.append((20, " ".join(changed(c, 3))))  # too little is left
    items = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate((a, b, c, d))], "id long, text string")
    found = dc.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).where("doc_id < 10 or doc_id = 20").collect()
    assert {(r.doc_id, r.item_id): round(r.share, 6) for r in found} == {(i, item): round(share, 6) for i, (item, _, share) in enumerate(copies)}


def test_common_items_are_still_found(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(i, f"{item} {i}") for i in range(50)], "doc_id long, text string")
    assert dc.find_leaks(docs, spark.createDataFrame([("a", item)], "id string, text string")).count() == 50


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c d e")], "doc_id long, text string"), spark.createDataFrame([(1, "a b c d e")], "id long, text string")
    assert dc.find_leaks(docs.limit(0), items).collect() == []
    assert dc.find_leaks(docs, items.limit(0)).collect() == []
    assert dc.without_leaks(docs, items.limit(0)).collect() == docs.collect()


def test_a_long_item_costs_about_what_it_costs_alone(spark, monkeypatch):
    rng = np.random.default_rng(2)
    draw = lambda n: [f"w{i}" for i in rng.integers(0, 100_000, n)]
    items = [draw(12) for _ in range(300)] + [draw(1500)]
    text = " ".join(w for item in items for w in item)
    work = []
    plain = dc.align
    monkeypatch.setattr(dc, "align", lambda a, b: work.append(len(a) * a.shape[1] * b.shape[1]) or plain(a, b))

    def cost(chosen):
        work.clear()
        ids = list(range(len(chosen)))
        words = [w.hashes() for item in chosen for _, _, w in dc.folded_words(pa.array([" ".join(item)]))]
        known = dc.Items.of(ids, words, dc.LEAST_SHARE)
        values = np.unique(np.concatenate(known.pairs))
        hashes, item, place = known.seeds(values, np.ones(len(values), int))
        order = np.argsort(hashes)
        found = dc.Matcher(known, hashes[order], item[order], place[order]).matches(pa.array([text]))
        assert sorted(i for _, i, share, *_ in found if share == 1) == ids
        return sum(work)

    assert cost(items) < 1.3 * (cost(items[:-1]) + cost(items[-1:]))


def test_short_items_are_found_as_whole_texts(spark):
    docs = spark.createDataFrame([(1, "Yes, no!"), (2, "yes no maybe"), (3, "yes"), (4, None), (5, "a b c d")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "yes no"), (8, "YES"), (9, "..."), (10, "no yes")], "id long, text string")
    assert sorted(map(tuple, dc.find_leaks(docs, items).collect())) == [(1, 7, 1.0, 0, 2), (3, 8, 1.0, 0, 1)]
    assert sorted(r.doc_id for r in dc.without_leaks(docs, items).collect()) == [2, 4, 5]
