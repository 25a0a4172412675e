"""Near-duplicate groups against a comparison of every pair."""

from __future__ import annotations

import numpy as np
import pytest
import xxhash

from orderlens.llm import simhash
from orderlens.operators.components import connected_components


def plain_fingerprint(text):
    words = [w for w in __import__("re").split("[\x20\x09-\x0d]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits=3):
    group = {p: p for p in prints}

    def root(p):
        while group[p] != p:
            p = group[p]
        return p

    for a in prints:
        for b in prints:
            if (a ^ b).bit_count() <= max_bits:
                group[max(root(a), root(b))] = min(root(a), root(b))
    return {p: root(p) for p in prints}


@pytest.mark.parametrize("text", [None, "", " \n\t", "One", "one two", "Ünî ÄB c\x0bd é", "a b c a b c a b c", "x " * 70_000])
def test_fingerprint_by_definition(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_groups_with_odd_rows(spark):
    rng = np.random.default_rng(1)
    vocabulary = [f"w{i}" for i in range(400)]
    rows = []
    for _ in range(60):
        words = list(rng.choice(vocabulary, 150))
        for copy in range(4):
            rows.append((len(rows) * 7 % 1009, " ".join(words), "x"))
            words[rng.integers(150)] = "edited"
    rows += [(2000, None, "x"), (2001, "", None), (2002, "  ", "x"), (None, "only text without id", "x"), (2003, "Only text WITHOUT id", "x"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    roots = plain_groups({plain_fingerprint(t) for _, t, _ in rows})
    names = {}
    for i, t, _ in rows:
        if i is not None:
            r = roots[plain_fingerprint(t)]
            names[r] = min(names.get(r, i), i)
    expected = sorted((i if i is not None else -1, f"{(f := plain_fingerprint(t)):016x}", names[roots[f]]) for i, t, _ in rows)
    assert sorted((r[0] if r[0] is not None else -1, r[1], r[2]) for r in found) == expected


@pytest.mark.parametrize("spread", ["even", "skewed"])
@pytest.mark.parametrize("block", [simhash.BLOCK, 40])
def test_links_are_complete(spark, spread, block):
    rng = np.random.default_rng(3)
    chance = 0.5 if spread == "even" else np.linspace(0.02, 0.6, 64)
    seeds = rng.random((60, 64)) < chance
    prints = {0, (1 << 64) - 1}
    for bits in seeds:
        for _ in range(12):  # near copies one to a few bits apart, and chains of them
            bits = bits.copy()
            bits[rng.integers(0, 64, rng.integers(1, 4))] ^= True
            prints.add(int(np.packbits(bits, bitorder="little").view(np.uint64)[0]))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), block=block)
    rows = links.collect()
    assert all(((a ^ b) & (1 << 64) - 1).bit_count() <= 3 for a, b in rows)
    groups = {r.node: r.component for r in connected_components(links).collect()}
    expected = plain_groups(prints)
    partition = {}
    for p, s in zip(prints, signed, strict=True):
        partition.setdefault(expected[p], set()).add(groups.get(s, s))
    assert all(len(names) == 1 for names in partition.values())
    assert len({next(iter(n)) for n in partition.values()}) == len(partition)


@pytest.mark.parametrize("n", [10, 10**5, 10**7, 10**10])
def test_thresholds_keep_the_pigeonhole_sum(n):
    share = np.linspace(0.1, 0.9, 64)
    layout = simhash.choose_layout(n, np.outer(share, share) * n + np.diag(share * (1 - share)) * n)
    assert sorted(b for part in layout.parts for b in part) == list(range(64))
    assert sum(t + 1 for t in layout.thresholds) == simhash.MAX_BITS + 1


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).collect() == []


def test_chain_ends_in_its_smallest_node(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(7, 7), (3, 2), (100, 90)], "a long, b long")
    assert {r.node: r.component for r in connected_components(links).collect()} == {**{i: 0 for i in range(41)}, 100: 90, 90: 90}
