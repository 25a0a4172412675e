"""Find benchmark items inside training documents, edited copies included.

Each candidate passage is aligned with the item word by word (Smith-Waterman),
which allows for changed, added and dropped words. Candidates come from seeds,
pairs of neighbouring words, chosen so that no copy is missed: each edit costs
a point and breaks the copy into one more piece, so a copy that scores n
points keeps at least n - 1 of the item's word pairs. With all but n - 2 of
the pairs as seeds, every copy holds one. The n - 2 left out are the most
common in the corpus, so common phrases lead to few candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.words import Words, slices, split_words, text_bytes, window_hashes

SEED_WORDS = 2

#: Fewer points than this, that is matching words less edits, are no copy of anything.
LEAST_SCORE = 4

#: An item is found where the alignment reaches this share of the item's own length; see align().
LEAST_SHARE = 0.6

#: Words of the passages that are aligned at a time.
GROUP_WORDS = 1 << 17

#: Text of benchmark items that is sent to all tasks at a time; more items take more passes.
ITEM_BYTES = 16 << 20

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)]] = 32


def folded_words(column: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """(from, to, words) like word_slices, with A-Z as a-z and punctuation as spaces."""
    data, offsets = text_bytes(column)
    for a, b in slices(offsets):
        yield a, b, split_words(_FOLD[data[offsets[a] : offsets[b]]], offsets[a : b + 1] - offsets[a])


class Lookup:
    """Where each of many hashes occurs in a sorted list, checking a small bit table first."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.seen = np.zeros(1 << 22, bool)
        self.seen[values >> np.uint64(42)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are in the list, and their places there."""
        at = np.flatnonzero(self.seen[hashes >> np.uint64(42)])
        place = np.minimum(np.searchsorted(self.values, hashes[at]), max(len(self.values) - 1, 0))
        hit = self.values[place] == hashes[at] if len(self.values) else np.zeros(0, bool)
        return at[hit], place[hit]


@dataclass(frozen=True)
class Items:
    """Benchmark items: their ids, each one's word hashes and word pairs, and the score that a copy reaches.

    short: items with too few words for that, by their word hashes.
    """

    ids: list
    words: list[np.ndarray]
    pairs: list[np.ndarray]
    least: np.ndarray
    short: dict[bytes, list[int]]

    @classmethod
    def of(cls, ids: list, words: list[np.ndarray], least_share: float) -> Items:
        lengths = np.array([len(w) for w in words], np.int64)
        least = np.maximum(np.ceil(least_share * lengths), LEAST_SCORE).astype(np.int64)
        short: dict[bytes, list[int]] = {}
        for item in np.flatnonzero((lengths > 0) & (lengths < LEAST_SCORE)).tolist():
            short.setdefault(words[item].tobytes(), []).append(item)
        return cls(ids, words, [window_hashes(w, SEED_WORDS) for w in words], least, short)

    def seeds(self, values: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash, item and first word of every seed; counts: how often each of the sorted values is in the corpus."""
        chosen = []
        for pairs, least in zip(self.pairs, self.least.tolist(), strict=True):
            n = counts[np.searchsorted(values, pairs)]
            rarest = np.argsort(n, kind="stable")[: max(len(pairs) - least + 2, 0)]
            chosen.append(rarest[n[rarest] > 0])
        return (
            np.concatenate([*(pairs[c] for pairs, c in zip(self.pairs, chosen, strict=True)), np.zeros(0, np.uint64)]),
            np.repeat(np.arange(len(chosen)), [len(c) for c in chosen]),
            np.concatenate([*chosen, np.zeros(0, np.int64)]),
        )


def align(items: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment of each item with its passage: its score and the word after its end in the passage.

    An equal word counts 1; a changed, added or dropped word counts -1.
    Both arrays hold word hashes, a row for each pair, filled up with 0.
    """
    n, width = passages.shape
    above = np.zeros((n, width + 1), np.int32)
    slope = np.arange(width + 1, dtype=np.int32)
    best, end = np.zeros(n, np.int32), np.zeros(n, np.int64)
    for k in range(items.shape[1]):
        word = items[:, k, None]
        row = np.zeros_like(above)
        row[:, 1:] = above[:, :-1] + np.where((passages == word) & (word != 0), 1, -1)
        np.maximum(row, above - 1, out=row)
        np.maximum(row, 0, out=row)
        row = np.maximum.accumulate(row + slope, axis=1) - slope  # words of the passage that the item lacks
        top = row.argmax(axis=1)
        score = row[np.arange(n), top]
        better = score > best
        best[better], end[better] = score[better], top[better]
        above = row
    return best, end


def _filled(rows: list[np.ndarray]) -> np.ndarray:
    out = np.zeros((len(rows), max(map(len, rows))), np.uint64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


@dataclass(frozen=True)
class Matcher:
    """Seeds of benchmark items, sorted by hash, and what to compare a passage with."""

    items: Items
    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray

    def matches(self, column: pa.Array) -> list[tuple[int, int, float, int, int]]:
        """(text, item, share, first word, end) for every item found in a text, at its best place."""
        lookup = Lookup(np.unique(self.hashes))
        first, last = np.searchsorted(self.hashes, lookup.values), np.searchsorted(self.hashes, lookup.values, "right")
        found: dict[tuple[int, int], tuple[float, int, int]] = {}
        for a, _, words in folded_words(column):
            hashes = words.hashes()
            text_of = words.text_of
            near = window_hashes(hashes, SEED_WORDS)
            at, value = lookup.find(near)
            inside = text_of[at] == text_of[at + SEED_WORDS - 1]
            at, value = at[inside], value[inside]
            counts = last[value] - first[value]
            seed = np.repeat(first[value] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            at = np.repeat(at, counts)
            # Seeds of one copy point to about the same start; each start is aligned once.
            starts = (at - self.place[seed]) >> 3
            pairs = np.unique(np.stack([text_of[at], self.item[seed], starts]), axis=1).T.tolist()
            size = 0
            group: list[tuple[int, int, int, int]] = []
            for text, item, start in pairs:
                length = len(self.items.words[item])
                slack = length - int(self.items.least[item])  # a copy with more words added scores too little
                low = max(int(words.first[text]), start * 8 - slack)
                high = min(int(words.first[text + 1]), start * 8 + 8 + length + slack)
                group.append((text, item, low, high))
                size += high - low
                if size > GROUP_WORDS:
                    self._align_all(group, hashes, near, words, a, found)
                    group, size = [], 0
            self._align_all(group, hashes, near, words, a, found)
            lengths = np.diff(words.first)
            for text in np.flatnonzero((lengths > 0) & (lengths < LEAST_SCORE)).tolist():
                for item in self.items.short.get(hashes[words.first[text] : words.first[text + 1]].tobytes(), ()):
                    found[a + text, item] = (1.0, 0, int(lengths[text]))
        return [(*key, *value) for key, value in found.items()]

    def _hopeful(self, group: list[tuple[int, int, int, int]], near: np.ndarray) -> list[tuple[int, int, int, int]]:
        """The candidates whose passages have as many of the item's word pairs as a copy keeps."""
        number = np.arange(len(group), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        wanted = [self.items.pairs[item] for _, item, _, _ in group]
        passages = [near[low : high - 1] for _, _, low, high in group]
        of = np.repeat(np.arange(len(group)), [len(w) for w in wanted])
        there = np.isin(np.concatenate(wanted) + number[of], np.concatenate(passages) + np.repeat(number, [len(p) for p in passages]))
        enough = np.bincount(of[there], minlength=len(group)) >= self.items.least[[item for _, item, _, _ in group]] - 1
        return [group[i] for i in np.flatnonzero(enough).tolist()]

    def _align_all(
        self, group: list[tuple[int, int, int, int]], hashes: np.ndarray, near: np.ndarray, words: Words, a: int, found: dict
    ) -> None:
        """Align the hopeful candidates, those with items of similar length together, as all are filled up to the longest."""
        length = lambda candidate: len(self.items.words[candidate[1]])
        waiting: list[tuple[int, int, int, int]] = []
        for candidate in sorted(self._hopeful(group, near), key=length) if group else []:
            if waiting and length(candidate) > 8 + length(waiting[0]) * 5 // 4:
                self._align(waiting, hashes, words, a, found)
                waiting = []
            waiting.append(candidate)
        if waiting:
            self._align(waiting, hashes, words, a, found)

    def _align(
        self, group: list[tuple[int, int, int, int]], hashes: np.ndarray, words: Words, a: int, found: dict
    ) -> None:
        items = [self.items.words[item] for _, item, _, _ in group]
        passages = [hashes[low:high] for _, _, low, high in group]
        score, end = align(_filled(items), _filled(passages))
        good = [i for i in range(len(group)) if score[i] >= self.items.least[group[i][1]]]
        if not good:
            return
        # The same alignment from behind tells where it begins.
        _, back = align(_filled([items[i][::-1] for i in good]), _filled([passages[i][: end[i]][::-1] for i in good]))
        for i, length in zip(good, back.tolist(), strict=True):
            text, item, low, _ = group[i]
            start = low + int(end[i]) - length - int(words.first[text])
            value = (float(score[i]) / len(items[i]), start, start + length)
            if (a + text, item) not in found or (value[0], -value[1]) > (found[a + text, item][0], -found[a + text, item][1]):
                found[a + text, item] = value


def _count_runs(texts: DataFrame, values: np.ndarray) -> np.ndarray:
    """In how many places of a one-column table of texts each run hash occurs."""
    shared = texts.sparkSession.sparkContext.broadcast(values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = Lookup(shared.value)
        counts = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for _, _, words in folded_words(batch.column(0)):
                counts += np.bincount(lookup.find(window_hashes(words.hashes(), SEED_WORDS))[1], minlength=len(counts))
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], ["run", "n"])

    found = texts.mapInArrow(run, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(len(values), np.int64)
    counts[found["run"].to_numpy()] = found["n"].to_numpy()
    return counts


def matchers(docs: DataFrame, items: DataFrame, text_column: str = "text", least_share: float = LEAST_SHARE) -> Iterator[Matcher]:
    """Matchers for the benchmark items (id, text), each with a bounded part of them."""
    items = items.select("id", F.col("text").cast("string")).where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // ITEM_BYTES
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(parts)) == part).toArrow().combine_chunks()
        texts = own["text"].combine_chunks() if own.num_rows else pa.array([], pa.string())
        words = [w for _, _, some in folded_words(texts) for w in np.split(some.hashes(), some.first[1:-1])]
        chosen = Items.of(own["id"].to_pylist(), words, least_share)
        values = np.unique(np.concatenate([*chosen.pairs, np.zeros(0, np.uint64)]))
        hashes, item, place = chosen.seeds(values, _count_runs(docs.select(F.col(text_column).cast("string")), values))
        order = np.argsort(hashes, kind="stable")
        yield Matcher(chosen, hashes[order], item[order], place[order])


def find_leaks(
    docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", least_share: float = LEAST_SHARE
) -> DataFrame:
    """(doc_id, item_id, share, first_word, end_word): every benchmark item (id, text) that a document holds.

    share: the alignment's score over the item's number of words; 1 is an
    exact copy. first_word to end_word: where the best copy lies, counting
    the document's words from 0 (letter case and punctuation don't count).
    Null and empty texts hold nothing. A copy has at least four more matching
    words than edits; an item under four words is only found where it is the
    whole text. Repeated items are one; repeated documents each get their
    rows. Other columns are ignored.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kinds = texts.schema["id"].dataType.simpleString(), items.schema["id"].dataType.simpleString()
    found = None
    for matcher in matchers(docs, items, text_column, least_share):
        shared = docs.sparkSession.sparkContext.broadcast(matcher)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = shared.value.matches(batch.column(1))
                names = [shared.value.items.ids[item] for _, item, *_ in rows]
                own = [batch.column(0).take(pa.array([text for text, *_ in rows], pa.int64())), pa.array(names)]
                rest = [pa.array([row[i] for row in rows], kind) for i, kind in ((2, pa.float64()), (3, pa.int32()), (4, pa.int32()))]
                if rows:
                    yield pa.RecordBatch.from_arrays([*own, *rest], ["id", "item_id", "share", "first_word", "end_word"])

        part = texts.mapInArrow(run, f"id {kinds[0]}, item_id {kinds[1]}, share double, first_word int, end_word int")
        found = part if found is None else found.unionByName(part)
    return found.withColumnRenamed("id", id_column)


def without_leaks(docs: DataFrame, items: DataFrame, text_column: str = "text", least_share: float = LEAST_SHARE) -> DataFrame:
    """The rows of docs that hold no benchmark item (id, text), unchanged; see find_leaks for what counts."""
    for matcher in matchers(docs, items, text_column, least_share):
        shared = docs.sparkSession.sparkContext.broadcast(matcher)
        column = docs.columns.index(text_column)

        def run(batches: Iterator[pa.RecordBatch], shared=shared, column=column) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[text for text, *_ in shared.value.matches(batch.column(column))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/benchmark.parquet").select(F.col("item_id").alias("id"), "text")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document, with how well and where it matches."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), benchmark_items(spark, folder))
