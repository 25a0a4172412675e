"""Score texts by how likely a class-based bigram language model finds them.

The model is learned from the corpus itself:

* every word's count, over all training texts;
* word classes found by exchange clustering: each word moves to the class
  that raises the likelihood of the training text most, until few move;
* the probability of a word: that its class follows the previous word's
  class, times that the class emits the word.

The most frequent words are clustered one by one on the driver, beside groups
of other words that share their last letters. Every other word then moves to
the class where it fits best, given which classes it follows and
precedes in the whole corpus. Spark counts that for all words at once.

A word that is too rare to be looked up in memory has its own class, too. Only
as the previous word of another one it counts with the class of its ending.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.staging import staged
from orderlens.llm.words import Words, hash_spans, mix, word_slices

CLASSES = 64
#: Words clustered on their own, and groups of other words by their ending.
SINGLE_WORDS = 512
ENDINGS = 512
ENDING_BYTES = 3
ROUNDS = 12

#: Words that make up at least one in so many tokens are looked up in memory; so there are at most as many of them.
LOOKUP_WORDS = 1 << 21

#: A word's neighbours are counted under its hash, with the last bits saying which class is before (or after, from CLASSES on).
NEIGHBOUR_BITS = (2 * CLASSES - 1).bit_length()
_NEIGHBOURS = (1 << NEIGHBOUR_BITS) - 1

#: Stands for the end of a text, which counts as a token.
END = mix(np.array([1], np.uint64))[0]

SMOOTHING = 0.5


def tokens(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, ending group and text number of each token: a text's words with A-Z as a-z, then its end."""
    at = words.first[1:]
    hashes = np.insert(words.hashes(lower=True), at, END)
    tails = hash_spans(words.data, np.maximum(words.starts, words.ends - ENDING_BYTES), words.ends, lower=True)
    endings = np.insert((tails % np.uint64(ENDINGS)).astype(np.int32), at, 0)
    return hashes, endings, np.insert(words.text_of, at, np.arange(len(at)))


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, ending, n) for every distinct token of a one-column table of texts; word is its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens(words)[:2] for _, _, words in word_slices(batch.column(0))]
            if not found:
                continue
            hashes, first, n = np.unique(np.concatenate([h for h, _ in found]), return_index=True, return_counts=True)
            endings = np.concatenate([e for _, e in found])[first]
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(endings), pa.array(n.astype(np.int64))], ["word", "ending", "n"])

    return texts.mapInArrow(run, "word long, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


def exchange(pairs: np.ndarray, classes: int = CLASSES, rounds: int = ROUNDS) -> np.ndarray:
    """A class for each unit, given how often unit i is followed by unit j.

    Starts from the units dealt out by frequency, then moves one unit at a
    time to the class where the bigram likelihood of the classes is highest.
    """
    n = len(pairs)
    order = np.argsort(-pairs.sum(axis=1), kind="stable")
    of = np.empty(n, np.int64)
    of[order] = np.arange(n) % classes
    one = np.eye(classes)[of]
    between = one.T @ pairs @ one
    weight = lambda x: x * np.log(np.maximum(x, 1.0))
    for _ in range(rounds):
        moved = 0
        for u in order:
            after = np.bincount(of, pairs[u], classes)  # what follows the unit, by class
            before = np.bincount(of, pairs[:, u], classes)
            own, now = pairs[u, u], of[u]
            if not after.any() and not before.any():
                continue
            after[now] -= own
            before[now] -= own
            between[now] -= after
            between[:, now] -= before
            between[now, now] -= own
            rows, columns = between.sum(axis=1), between.sum(axis=0)
            gain = (weight(between + after) - weight(between)).sum(axis=1)
            gain += (weight(between + before[:, None]) - weight(between)).sum(axis=0)
            middle = np.diag(between)  # this cell gets both and the unit's pairs with itself
            gain += weight(middle + after + before + own) - weight(middle + after) - weight(middle + before) + weight(middle)
            gain -= weight(rows + after.sum() + own) - weight(rows) + weight(columns + before.sum() + own) - weight(columns)
            best = int(np.argmax(gain))
            if gain[best] <= gain[now] + 1e-6:
                best = now
            between[best] += after
            between[:, best] += before
            between[best, best] += own
            moved += best != now
            of[u] = best
        if moved < n / 200:
            break
    return of


@dataclass(frozen=True)
class ClassModel:
    """What scoring looks up; its size doesn't grow with the corpus.

    known, counts, classes: frequent words, sorted, how often each occurs and
    its class. class_of_ending: the class that other words count with as a
    previous word, and that new words have.
    follow[a, b]: log10 of the chance that class b follows a, times the share
    of one count in class b.
    """

    known: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    class_of_ending: np.ndarray
    follow: np.ndarray
    total: int
    distinct: int


def _find(sorted_values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted value is, and whether it is there at all."""
    if not len(sorted_values):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(sorted_values, wanted), len(sorted_values) - 1)
    return at, sorted_values[at] == wanted


def _units(single: np.ndarray, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
    at, found = _find(single, hashes)
    return np.where(found, at, len(single) + endings)


def unit_pairs(texts: DataFrame, single: np.ndarray) -> np.ndarray:
    """How often each unit is followed by each other unit within a text; a text's first word follows an end."""
    size = len(single) + ENDINGS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(size * size, np.int64)
        end = _units(single, np.array([END]), np.zeros(1, np.int32))
        for batch in batches:
            for _, _, words in word_slices(batch.column(0)):
                units = np.append(end, _units(single, *tokens(words)[:2]))
                pairs += np.bincount(units[:-1] * size + units[1:], minlength=size * size)
        cells = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.array(pairs[cells])], ["cell", "n"])

    found = texts.mapInArrow(run, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    pairs = np.zeros(size * size)
    pairs[found["cell"].to_numpy()] = found["n"].to_numpy()
    return pairs.reshape(size, size)


class _Contexts:
    """The class that each word counts with as a neighbour."""

    def __init__(self, known: np.ndarray, classes: np.ndarray, class_of_ending: np.ndarray):
        self.known, self.classes, self.class_of_ending = known, classes, class_of_ending
        self.end = int(self.of(np.array([END]), np.zeros(1, np.int32))[0][0])

    def of(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's class, and whether it is known or that of its ending."""
        at, found = _find(self.known, hashes)
        own = self.classes[at] if len(self.known) else np.zeros(len(hashes), np.int64)
        return np.where(found, own, self.class_of_ending[endings]), found


def _summed(keys: list[np.ndarray]) -> pa.RecordBatch:
    found, n = np.unique(np.concatenate(keys), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n.astype(np.int64))], ["key", "n"])


def best_classes(texts: DataFrame, contexts: _Contexts, between: np.ndarray) -> DataFrame:
    """(name, class) for each word that contexts doesn't know: where it fits best among the classes; name: its hash without the last bits.

    between: how often each class follows each other one.
    """
    spare = np.uint64(_NEIGHBOURS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [np.zeros(0, np.uint64)]
            for _, _, words in word_slices(batch.column(0)):
                hashes, endings, text_of = tokens(words)
                classes, known = contexts.of(hashes, endings)
                other = np.flatnonzero(~known)  # never a text's end, so each has a token behind it
                name = hashes[other] & ~spare
                before = np.append(contexts.end, classes)[other]
                keys += [name | before.astype(np.uint64), name | (CLASSES + classes[other + 1]).astype(np.uint64)]
            yield _summed(keys)

    inside = between.sum(axis=0) + 1
    fits = np.log(between + 1 / CLASSES) - np.log(inside)
    fits = np.concatenate([fits, (np.log(between + 1 / CLASSES) - np.log(inside)[:, None]).T])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.zeros((len(batch), 2 * CLASSES))
            entries = batch.column(1).flatten()
            near[np.repeat(np.arange(len(batch)), batch.column(1).value_lengths().to_numpy()), entries.field(0).to_numpy()] = entries.field(1).to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array((near @ fits).argmax(axis=1).astype(np.int32))], ["name", "class"])

    counted = texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    slot = F.col("key").bitwiseAND(F.lit(_NEIGHBOURS)).cast("int")
    # At most one entry for each class before and after.
    near = counted.groupBy((F.col("key") - slot).alias("name")).agg(F.collect_list(F.struct(slot.alias("slot"), F.col("n").cast("double"))).alias("near"))
    return near.mapInArrow(choose, "name long, class int")


def class_pairs(texts: DataFrame, words: DataFrame, contexts: _Contexts) -> np.ndarray:
    """How often each class follows each other one, with the class of every word as in words (name, class)."""
    spare = np.uint64(_NEIGHBOURS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            keys = [np.zeros(0, np.uint64)]
            for _, _, found in word_slices(batch.column(0)):
                hashes, endings, _ = tokens(found)
                classes, known = contexts.of(hashes, endings)
                before = np.append(contexts.end, classes)[:-1]
                pairs += np.bincount((before * CLASSES + classes)[known], minlength=len(pairs))
                keys.append(hashes[~known] & ~spare | before[~known].astype(np.uint64))
            rare = _summed(keys)
            yield pa.RecordBatch.from_arrays([pa.nulls(len(rare), pa.int32()), *rare.columns], ["cell", "key", "n"])
        cells = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(cells.astype(np.int32)), pa.nulls(len(cells), pa.int64()), pa.array(pairs[cells])], ["cell", "key", "n"])

    counted = staged(texts.mapInArrow(count, "cell int, key long, n long"), "class-pairs")
    before = F.col("key").bitwiseAND(F.lit(_NEIGHBOURS)).cast("int")
    rare = counted.where("key IS NOT NULL").groupBy("key").agg(F.sum("n").alias("n"))
    rare = rare.select((F.col("key") - before).alias("name"), before.alias("before"), "n").join(words, "name")
    cells = rare.select((F.col("before") * CLASSES + F.col("class")).alias("cell"), "n").unionByName(counted.where("cell IS NOT NULL").select("cell", "n"))
    pairs = np.zeros(CLASSES * CLASSES)
    for cell, n in cells.groupBy("cell").agg(F.sum("n")).collect():
        pairs[cell] = n
    return pairs.reshape(CLASSES, CLASSES)


def fit(texts: DataFrame, counts: DataFrame) -> tuple[ClassModel, DataFrame]:
    """The model of a one-column table of texts, whose word counts are given, and the counts with each word's class."""
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    leading = counts.orderBy(F.desc("n"), "word").limit(SINGLE_WORDS).toArrow()
    single = leading["word"].to_numpy().view(np.uint64)
    order = np.argsort(single)
    single, single_n = single[order], leading["n"].to_numpy()[order]

    pairs = unit_pairs(texts, single)
    class_of = exchange(pairs)
    one = np.eye(CLASSES)[class_of]
    class_of_ending = class_of[len(single) :]
    start = _Contexts(single, class_of[: len(single)], class_of_ending)
    chosen = staged(best_classes(texts, start, one.T @ pairs @ one), "word-classes")

    name = F.col("word") - F.col("word").bitwiseAND(F.lit(_NEIGHBOURS))
    words = staged(counts.withColumn("name", name).join(chosen, "name", "left").select("word", "n", "class"), "word-classes")
    alone = F.col("word").isin(single.view(np.int64).tolist())
    frequent = words.where((F.col("n") * LOOKUP_WORDS >= total) | alone).toArrow()
    known = frequent["word"].to_numpy().view(np.uint64)
    order = np.argsort(known)
    known, n, classes = known[order], frequent["n"].to_numpy()[order], frequent["class"].fill_null(0).to_numpy()[order].astype(np.int64)
    classes[np.searchsorted(known, single)] = class_of[: len(single)]

    tokens_in, words_in = np.zeros(CLASSES), np.zeros(CLASSES)
    for number, occurs, different in words.where(~alone).groupBy("class").agg(F.sum("n"), F.count("*")).collect():
        tokens_in[number] += occurs
        words_in[number] += different
    np.add.at(tokens_in, class_of[: len(single)], single_n)
    np.add.at(words_in, class_of[: len(single)], 1)

    between = class_pairs(texts, chosen, _Contexts(known, classes, class_of_ending))
    share = (tokens_in + SMOOTHING) / (tokens_in + SMOOTHING).sum()
    chance = (between + CLASSES * share) / (between.sum(axis=1, keepdims=True) + CLASSES)
    follow = np.log10(chance) - np.log10(tokens_in + SMOOTHING * (words_in + 1))
    return ClassModel(known, n, classes, class_of_ending, follow, total, distinct), words


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text of docs with a model of the texts that are not held out.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score), a row for each row of docs. n_tokens: the words and one end.
    n_known: tokens that occur in training texts. base_score: log10
    probability with each word on its own, by smoothed counts. score: log10
    probability by the class model.

    A null text counts as empty; an empty text is scored by its end alone. A
    null in held_out counts as held out. Repeated rows are learned from and
    scored one by one. With no training texts every token is unknown. Other
    columns are ignored.
    """
    docs = docs.select(
        F.col(id_column).alias("id"), F.coalesce(held_out, F.lit(True)).alias("held_out"), F.col(text_column).cast("string").alias("text")
    )
    texts = docs.where("not held_out").select("text")
    counts = staged(word_counts(texts), "word-counts")
    model, words = fit(texts, counts)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        contexts = _Contexts(model.known, model.classes, model.class_of_ending)
        for batch in batches:
            for a, b, words in word_slices(batch.column(0)):
                hashes, endings, text_of = tokens(words)
                classes, known = contexts.of(hashes, endings)
                logs = np.zeros(len(hashes))
                logs[known] = np.log10(model.counts[_find(model.known, hashes[known])[0]] + SMOOTHING)
                before = np.append(contexts.end, classes)[:-1]
                steps = np.where(known, model.follow[before, classes], 0)
                rare = np.flatnonzero(~known)
                ends = np.searchsorted(text_of[rare], np.arange(b - a + 1))
                scores = {
                    "n_tokens": pa.array(np.bincount(text_of, minlength=b - a)),
                    "n_known": pa.array(np.bincount(text_of, known, b - a).astype(np.int64)),
                    "logs": pa.array(np.bincount(text_of, logs, b - a)),
                    "steps": pa.array(np.bincount(text_of, steps, b - a)),
                    "rare": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[rare].view(np.int64))),
                    "cells": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((before * CLASSES + classes)[rare].astype(np.int32))),
                }
                own = {name: batch.column(name).slice(a, b - a) for name in ("id", "held_out", "row")}
                yield pa.RecordBatch.from_pydict(own | scores)

    id_type = docs.schema["id"].dataType.simpleString()
    # The row numbers are written down, so that the parts of a row find each other again.
    rows = docs.select("text", "id", "held_out", F.monotonically_increasing_id().alias("row"))
    parts = staged(
        rows.mapInArrow(
            run, f"id {id_type}, held_out boolean, row long, n_tokens long, n_known long, logs double, steps double, rare array<long>, cells array<int>"
        ),
        "text-scores",
    )
    # Words that weren't looked up: the class before and the ending's class make up a cell; a word that has a class of its own moves it.
    rare = parts.select("row", F.explode(F.arrays_zip(F.col("rare").alias("word"), F.col("cells").alias("cell"))).alias("token")).select("row", "token.*")
    rare = rare.join(words, "word", "left")
    steps = docs.sparkSession.createDataFrame(list(enumerate(model.follow.ravel().tolist())), "cell int, step double")
    moved = F.when(F.col("class").isNotNull(), F.col("cell") - F.col("cell") % CLASSES + F.col("class")).otherwise(F.col("cell"))
    rare = rare.withColumn("cell", moved).join(F.broadcast(steps), "cell")  # CLASSES squared rows
    rare = rare.groupBy("row").agg(
        F.count("n").alias("rare_known"),
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_logs"),
        F.sum("step").alias("rare_steps"),
    )
    both = parts.drop("rare", "cells").join(rare, "row", "left")
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    each = float(np.log10(model.total + SMOOTHING * (model.distinct + 1)))
    return both.select(
        F.col("id").alias(id_column),
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(int(model.total)).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * each).alias("base_score"),
        (logs + F.col("steps") + F.coalesce("rare_steps", F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of them, picked by a checksum of the id, is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 5 == 1)
