"""Near-duplicate documents by SimHash.

Each text becomes a 64-bit fingerprint of its word shingles; texts whose
fingerprints differ in few bits are linked. All links within `max_bits` are
found by the generalised pigeonhole principle: the 64 bits are cut into
partitions, and partition i gets a threshold t[i] with
sum(t[i] + 1) = max_bits + 1. Two fingerprints within max_bits then differ in
at most t[i] bits in some partition i, so it is enough to compare
fingerprints that agree that closely somewhere. Bits that vary together share
a partition, and the thresholds are those with the fewest estimated
candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.components import connected_components
from orderlens.llm.staging import staged

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42

#: Fingerprints that one task compares with each other at most, twice over.
BLOCK = 1 << 15

#: Cost of sending a fingerprint to a partition's key, in comparisons.
SEND_COST = 20


def fingerprint(text: str | None, size: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text: bit b is 1 if it is set in over half of the shingles' hashes.

    A-Z count as a-z. Shingles are runs of `size` words, repeats included; a
    shorter text is one shingle, and a text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    n = max(1, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):  # keeps the bit table of a very long text small
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(b" ".join(words[i : i + size]), HASH_SEED) for i in range(at, min(n, at + (1 << 16)))),
            np.uint64,
        )
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_column: str, text_column: str, size: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) for every row of docs; fingerprint is the 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), size) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, fingerprint long")


def _bits(values: np.ndarray) -> np.ndarray:
    """A row of 64 zeros and ones for each value, lowest bit first."""
    return np.unpackbits(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_statistics(distinct: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and for each pair of bits how many have both set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((64, 64), np.int64)
        n = 0
        for batch in batches:
            bits = _bits(batch.column(0).to_numpy()).astype(np.float32)
            both += (bits.T @ bits).astype(np.int64)
            n += len(bits)
        cells = np.append(both.ravel(), n)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(4097, dtype=np.int32)), pa.array(cells)], ["cell", "n"])

    counts = dict(distinct.select("fingerprint").mapInArrow(run, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect())
    return counts.get(4096, 0), np.array([counts.get(i, 0) for i in range(4096)], float).reshape(64, 64)


@dataclass(frozen=True)
class Layout:
    """Partitions of the 64 bits, each a tuple of bit numbers, and their thresholds; -1 leaves a partition out."""

    parts: tuple[tuple[int, ...], ...]
    thresholds: tuple[int, ...]
    cost: float


def group_bits(correlation: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Cut the bits into equal parts, each grown from one bit by the bits that vary most with it."""
    left, groups = set(range(64)), []
    for k in range(parts):
        width = len(left) // (parts - k)
        group = [max(left, key=lambda b: (correlation[b, list(left)].sum(), -b))]
        left.remove(group[0])
        while len(group) < width:
            group.append(max(left, key=lambda b: (correlation[b, group].sum(), -b)))
            left.remove(group[-1])
        groups.append(tuple(sorted(group)))
    return groups


def choose_layout(n: int, both: np.ndarray, max_bits: int = MAX_BITS) -> Layout:
    """The partitions and thresholds with the lowest estimated cost for n fingerprints.

    both[i, j]: fingerprints with bits i and j set. Whichever layout is
    chosen, it finds every link; the statistics only decide how many
    candidates there are besides.
    """
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    correlation = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    best = None
    for parts in range(1, max_bits + 2):
        groups = group_bits(correlation, parts)
        # plans[u]: cheapest thresholds so far whose sum of (t + 1) is u
        plans: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for group in groups:
            apart = np.array([1.0])  # chance that two fingerprints differ in 0, 1, 2 ... bits here
            for b in group:
                apart = np.convolve(apart, [1 - 2 * share[b] * (1 - share[b]), 2 * share[b] * (1 - share[b])])
            zeros = round(sum(1 - share[b] for b in group))
            cost = [0.0]
            for t in range(max_bits + 1):
                sent = sum(comb(zeros, k) for k in range(t + 1))
                cost.append(SEND_COST * n * sent + n * n / 2 * apart[: 2 * t + 1].sum())
            longer: dict[int, tuple[float, tuple[int, ...]]] = {}
            for used, (spent, chosen) in plans.items():
                for t in range(-1, max_bits - used + 1):
                    option = (spent + cost[t + 1], (*chosen, t))
                    if used + t + 1 not in longer or option < longer[used + t + 1]:
                        longer[used + t + 1] = option
            plans = longer
        spent, chosen = plans[max_bits + 1]
        if best is None or spent < best.cost:
            best = Layout(tuple(groups), chosen, spent)
    return best


def probes(distinct: DataFrame, layout: Layout) -> DataFrame:
    """(part, key, fingerprint): the keys at which each fingerprint meets others.

    In a partition with threshold t a fingerprint goes to its own bits and to
    those with up to t of its zeros set. Two that differ in up to t bits there
    meet at the key that has the bits of both.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = batch.column(0).to_numpy().view(np.uint64)
            for part, (bits, most) in enumerate(zip(layout.parts, layout.thresholds, strict=True)):
                if most < 0:
                    continue
                own = whole & np.uint64(sum(1 << b for b in bits))
                for k in range(most + 1):
                    for chosen in combinations(bits, k):
                        extra = np.uint64(sum(1 << b for b in chosen))
                        free = (own & extra) == 0
                        n = int(free.sum())
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(n, part, np.int32)), pa.array((own | extra)[free].view(np.int64)), pa.array(whole[free].view(np.int64))],
                            ["part", "key", "fingerprint"],
                        )

    return distinct.select("fingerprint").mapInArrow(run, "part int, key long, fingerprint long")


def in_blocks(rows: DataFrame, block: int = BLOCK) -> DataFrame:
    """Spread keys with over `block` rows: adds (low, high), the pair of blocks that a task compares.

    Such a key's rows are dealt into blocks of about that size, and each
    block is sent once for every block of the key, so every two rows still
    meet and no task holds more than two blocks.
    """
    large = rows.groupBy("part", "key").count().where(F.col("count") > block)
    large = large.select("part", "key", F.ceil(F.col("count") / block).cast("int").alias("blocks"))
    dealt = rows.join(large, ["part", "key"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    dealt = dealt.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return dealt.select("part", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")


def spanning_links(prints: np.ndarray, max_bits: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Links that join all fingerprints which reach each other, without listing every pair.

    Once a fingerprint is reached it is only compared with those not yet
    reached, so a large group of near copies costs little more than its size.
    """
    ones, others = [], []
    left = np.unique(prints)
    reached: list[np.uint64] = []
    while len(left):
        if not reached:
            reached, left = [left[0]], left[1:]
        one = reached.pop()
        near = np.bitwise_count(left ^ one) <= max_bits
        if near.any():
            found = left[near]
            ones.append(np.full(len(found), one))
            others.append(found)
            reached.extend(found)
            left = left[~near]
    return ones, others


def links_by_key(rows: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal `rows` values: small groups pair by pair, larger ones by spanning_links."""
    starts = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    sizes = np.diff(np.append(starts, len(rows)))
    group = np.repeat(sizes, sizes)
    ones, others = [], []
    for step in range(1, 8):
        at = np.flatnonzero((rows[step:] == rows[:-step]) & (group[step:] <= 8))
        close = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        ones.append(prints[close])
        others.append(prints[close + step])
    for k in np.flatnonzero(sizes > 8):
        more = spanning_links(prints[starts[k] : starts[k] + sizes[k]], max_bits)
        ones += more[0]
        others += more[1]
    return np.concatenate(ones), np.concatenate(others)


def _verify(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by key; the last key of a batch waits for the next one, as it may go on there."""
    names = ("part", "key", "low", "high")

    def found(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        runs = np.cumsum(np.append(False, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
        a, b = links_by_key(runs, prints, max_bits)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(n).to_numpy().astype(np.int64) for n in names])
        prints = batch.column("fingerprint").to_numpy().view(np.uint64)
        last = (keys == keys[:, -1:]).all(axis=0)
        if waiting and not (last.all() and (waiting[0][0][:, :1] == keys[:, -1:]).all()):
            waiting.append((keys[:, ~last], prints[~last]))
            yield found(np.concatenate([k for k, _ in waiting], axis=1), np.concatenate([p for _, p in waiting]))
            waiting = []
        elif not waiting and not last.all():
            yield found(keys[:, ~last], prints[~last])
        waiting.append((keys[:, last], prints[last]))
    if waiting:
        yield found(np.concatenate([k for k, _ in waiting], axis=1), np.concatenate([p for _, p in waiting]))


def fingerprint_links(distinct: DataFrame, max_bits: int = MAX_BITS, block: int = BLOCK) -> DataFrame:
    """(a, b): links within max_bits that connect every two fingerprints which reach each other."""
    n, both = bit_statistics(distinct)
    rows = in_blocks(probes(distinct, choose_layout(n, both, max_bits)), block)
    order = ["part", "key", "low", "high"]
    return rows.repartition(*order).sortWithinPartitions(*order).mapInArrow(partial(_verify, max_bits=max_bits), "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of docs.

    fingerprint: 16 hex digits. component_id: the smallest id reachable over
    fingerprints that differ in up to max_bits bits, the row's own included.
    Null and empty texts have fingerprint 0 and link like any other. A row
    with a null id is compared too, but gives a group its name only if no row
    of the group has an id (then null). Repeated rows each get a row. Other
    columns are ignored.
    """
    prints = staged(fingerprints(docs, id_column, text_column, size), "simhash")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("id").alias("smallest")), "simhash")
    groups = connected_components(fingerprint_links(distinct, max_bits), "simhash")
    linked = staged(groups.withColumnRenamed("node", "fingerprint").join(distinct, "fingerprint"), "simhash")
    # Written as well, so that Spark can split the join at a group with very many fingerprints.
    names = staged(linked.groupBy("component").agg(F.min("smallest").alias("name")), "simhash")
    linked = linked.join(names, "component").select("fingerprint", "name")
    named = distinct.join(linked, "fingerprint", "left")
    # As a table of its own, so that Spark can split the join at a fingerprint that very many rows share.
    named = staged(named.select("fingerprint", F.coalesce("name", "smallest").alias("component_id")), "simhash")
    return prints.join(named, "fingerprint").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
