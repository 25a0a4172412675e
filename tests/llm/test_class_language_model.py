"""Language-model scores against counts made word by word, and held-out likelihood."""

from __future__ import annotations

from collections import Counter
from math import log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderlens.llm import class_language_model as lm


def sample():
    rng = np.random.default_rng(9)
    kinds = [[f"{c}{i}{c}" for i in range(300)] for c in "abcd"]
    texts = [" ".join(rng.choice(kinds[(start + k) % 4]) for k in range(60)) for start in rng.integers(0, 4, 400)]
    texts += [None, "", " ", "Never SEEN é", "A1A a1a"] * 2
    return [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, texts[4], None)]


@pytest.mark.parametrize("lookup", [lm.LOOKUP_WORDS, 100])
def test_scores(spark, monkeypatch, lookup):
    monkeypatch.setattr(lm, "LOOKUP_WORDS", lookup)  # fewer words in memory, more joined
    rows = sample()
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(4)
    found = lm.score_texts(docs, F.col("doc_id") % 5 == 1).collect()
    tokens = [[*"".join(c.lower() if c.isascii() else c for c in t or "").split(), None] for _, t, _ in rows]
    counts = Counter(w for (i, _, _), own in zip(rows, tokens, strict=True) if i is not None and i % 5 != 1 for w in own)
    total, distinct = sum(counts.values()), len(counts)
    expected = []
    for (i, _, _), own in zip(rows, tokens, strict=True):
        base = sum(log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        expected.append((i if i is not None else -1, i is None or i % 5 == 1, len(own), sum(w in counts for w in own), total, round(base, 6)))
    assert sorted((r[0] if r[0] is not None else -1, *r[1:5], round(r[5], 6)) for r in found) == sorted(expected)
    held_out = [r for r in found if r.held_out and r.n_tokens > 50]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 0.2 * sum(r.n_tokens for r in held_out)


def _tokens(text):
    return ["".join(c.lower() if c.isascii() else c for c in w) for w in (text or "").split()] + [None]


def _hash(word):
    hashes, endings, _ = next(lm.tokens(words) for _, _, words in lm.word_slices(pa.array([word])))
    return int(hashes[0]), int(endings[0])


@pytest.mark.parametrize("lookup", [lm.LOOKUP_WORDS, 100])
def test_score_by_definition(spark, monkeypatch, lookup):
    monkeypatch.setattr(lm, "LOOKUP_WORDS", lookup)
    monkeypatch.setattr(lm, "SINGLE_WORDS", 30)
    rows = sample()
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string").repartition(4)
    held_out = F.col("doc_id") % 5 == 1
    texts = docs.where(~held_out).select("text")
    model, words = lm.fit(texts, lm.word_counts(texts).cache())
    own = {r.word % 2**64: r["class"] for r in words.collect()} | dict(zip(model.known.tolist(), model.classes.tolist()))
    known = dict(zip(model.known.tolist(), model.classes.tolist()))
    assert (len(known) < len(own)) == (lookup == 100)

    keys = {w: _hash(w) for _, t, _ in rows for w in _tokens(t) if w} | {None: (int(lm.END), 0)}
    context = lambda w: known.get(keys[w][0], model.class_of_ending[keys[w][1]])
    class_of = lambda w: own.get(keys[w][0], model.class_of_ending[keys[w][1]])
    training = [_tokens(t) for i, t, _ in rows if i is not None and i % 5 != 1]
    counts = Counter(w for own_tokens in training for w in own_tokens)
    between = Counter((context(a), class_of(b)) for t in training for a, b in zip([None, *t], t))
    tokens_in, words_in = Counter(), Counter(map(class_of, counts))
    for w, n in counts.items():
        tokens_in[class_of(w)] += n
    everything, after = sum(tokens_in.values()) + 0.5 * lm.CLASSES, Counter()
    for (a, _), n in between.items():
        after[a] += n

    def chance(a, b):
        c = class_of(b)
        follows = (between[context(a), c] + lm.CLASSES * (tokens_in[c] + 0.5) / everything) / (after[context(a)] + lm.CLASSES)
        return log10(follows * (counts[b] + 0.5) / (tokens_in[c] + 0.5 * (words_in[c] + 1)))

    expected = sorted((i if i is not None else -1, round(sum(chance(a, b) for a, b in zip([None, *_tokens(t)], _tokens(t))), 5)) for i, t, _ in rows)
    found = lm.score_texts(docs, held_out).collect()
    assert np.allclose([e[1] for e in expected], [s for _, s in sorted((r.doc_id if r.doc_id is not None else -1, r.score) for r in found)], atol=1e-4)


def test_other_words_get_the_class_of_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr(lm, "SINGLE_WORDS", 40)
    rng = np.random.default_rng(1)
    names = [format(v, "x") for v in rng.permutation(10**6)[:800]]  # endings say nothing
    kinds = [names[k::4] for k in range(4)]
    chances = 1 / np.arange(3, 203)
    texts = [" ".join(rng.choice(kinds[k % 4], p=chances / chances.sum()) for k in range(start, start + 80)) for start in rng.integers(0, 4, 600)]
    texts = spark.createDataFrame([(t,) for t in texts], "text string")
    model, _ = lm.fit(texts, lm.word_counts(texts).cache())
    class_of = dict(zip(model.known.tolist(), model.classes.tolist()))
    kind_of = {}
    for kind, own in enumerate(kinds):
        for name in own:
            if (word := _hash(name)[0]) in class_of:
                kind_of.setdefault(class_of[word], Counter())[kind] += 1
    assert sum(max(c.values()) for c in kind_of.values()) > 0.95 * sum(sum(c.values()) for c in kind_of.values())


def test_exchange_finds_words_that_behave_alike():
    pairs = np.zeros((40, 40))
    for i in range(40):
        pairs[i, [j for j in range(40) if j % 4 == (i + 1) % 4]] = 10 + i
    of = lm.exchange(pairs, classes=4)
    assert all(len(set(of[k::4])) == 1 for k in range(4)) and len(set(of)) == 4


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = lm.score_texts(docs, F.lit(True)).collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in sorted(found)] == [(3, 0, 0), (1, 0, 0)]
    assert lm.score_texts(docs.limit(0), F.lit(False)).collect() == []
