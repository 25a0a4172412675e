"""Spelling variants against comparing every word with every other. All texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from orderlens.llm import spelling_variants as sv


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def plain(texts, min_length, min_count):
    lower = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t)
    counts = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)))
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    nearby = {w: [v for v in counts if near(w, v)] for w in counts}
    form = {}
    for w, others in nearby.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    out = []
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        out.append((w, form[w], root, counts[w], len(nearby[w]), counts.get(form[w])))
    return sorted(out)


def sample(seed, shortest):
    rng = random.Random(seed)
    parts = ["an", "tion", "é", "ba", "b", "ÉA", "Ment", "ß"]
    base = ["".join(rng.choices(parts, k=rng.randint(1, 5))) for _ in range(60)]
    words = []
    for _ in range(1500):
        w = rng.choice(base[: 1 + int(60 * rng.random() ** 2)])
        if rng.random() < 0.3:
            k = rng.randrange(len(w))
            w = w[:k] + rng.choice(["", "x", w[k] + "e"]) + w[k + 1 :]
        words.append(w)
    texts = [rng.choice([" ", "-", "\n1"]).join(words[i : i + 25]) for i in range(0, 1500, 25)]
    return [*texts, None, "", "42 ×2", "x" * 50_000 + " " + "x" * 49_999, *["x" * 50_000] * 2] if shortest > 4 else [*texts, None, ""]


@pytest.mark.parametrize(("min_length", "min_count", "common"), [(5, 3, 300), (5, 1, 2), (2, 1, 4), (3, 2, 10)])
def test_all_variants_are_found(spark, monkeypatch, min_length, min_count, common):
    monkeypatch.setattr(sv, "COMMON_PLACES", common)
    texts = sample(min_length + common, min_length)
    docs = spark.createDataFrame([(t, "extra") for t in texts], "text string, word string").repartition(3)
    found = sv.spelling_variants(docs, min_length=min_length, min_count=min_count).collect()
    assert sorted(map(tuple, found)) == plain(texts, min_length, min_count)


def test_common_beginnings_get_longer_grams(spark):
    words = [f"inter{chr(97 + i)}{chr(97 + j)}" for i in range(20) for j in range(20)]
    dictionary = sv.common_grams(spark.createDataFrame([(w, 1) for w in words], "word string, n long"), 5)
    assert len(dictionary[0]) == 14  # the grams of 2 to 5 characters within the start mark and `inter`
    _, _, characters = next(sv._by_length(["interab"]))
    grams, places, bound = sv.decompose(characters, dictionary, 5)
    assert (places > 0).tolist() == [[True, True, False, False, False, False, False, False]]
    assert bound.tolist() == [5] and len(np.unique(grams)) == 8


def test_empty_table_and_short_words(spark):
    assert sv.spelling_variants(spark.createDataFrame([], "text string")).collect() == []
    with pytest.raises(ValueError, match="at least 2"):
        sv.spelling_variants(spark.createDataFrame([("a b",)], "text string"), min_length=1).collect()
