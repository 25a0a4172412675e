"""A text quality classifier: naive Bayes support vectors.

Features are n-gram indicators: the words of a text, and runs of one to three
word forms (letter case, digits, closing punctuation, a repeated word). Each
is scaled by its class log-count ratio, how much more often it occurs in good
than in bad texts. On those a linear hinge-loss model is fitted by dual
coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.words import Words, mix, window_hashes, word_slices

WORD_FEATURES = 1 << 17
FORM_FEATURES = 1 << 15
FEATURES = WORD_FEATURES + FORM_FEATURES

#: The model is fitted on at most this many labelled texts, picked by a hash of the id.
LABELLED_TEXTS = 20_000
#: Every so many of them sets the scale of the scores instead.
CALIBRATION_EVERY = 5

PENALTY = 1.0
ROUNDS = 12
KEEP_SCORE = 0.3

_UPPER, _LOWER, _DIGIT, _MARK = (np.zeros(256, np.uint8) for _ in range(4))
_UPPER[65:91] = 1
_LOWER[97:123] = _LOWER[128:] = 1
_DIGIT[48:58] = 1
_MARK[33:48] = _MARK[58:65] = _MARK[91:97] = _MARK[123:127] = 1


def word_forms(words: Words, hashes: np.ndarray) -> np.ndarray:
    """A number for the look of each word; equal for words that look alike."""
    data, starts, ends = words.data, words.starts, words.ends
    if not len(starts):
        return np.zeros(0, np.uint64)

    def some(kind: np.ndarray) -> np.ndarray:
        return np.add.reduceat(kind[data], starts, dtype=np.int64)  # up to the next word; spaces are of no kind

    last = data[ends - 1]
    before_last = data[np.maximum(ends - 2, starts)]
    same = np.append(False, (hashes[1:] == hashes[:-1]) & (np.diff(words.text_of) == 0))
    parts = [
        np.minimum(some(_UPPER), 2),
        some(_LOWER) > 0,
        some(_DIGIT) > 0,
        np.minimum((ends - starts) // 4, 3),
        same,
        _MARK[before_last] > 0,
        np.where(_MARK[last] > 0, last, 0),
    ]
    form = np.zeros(len(starts), np.uint64)
    for part, size in zip(parts, (3, 2, 2, 4, 2, 2, 256), strict=True):
        form = form * np.uint64(size) + part.astype(np.uint64)
    return form


def features(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's different features, text by text, and where each of the n texts begins."""
    hashes, text_of = words.hashes(lower=True), words.text_of.astype(np.uint64)
    forms = word_forms(words, hashes)
    pairs = [text_of << np.uint64(32) | hashes % np.uint64(WORD_FEATURES)]
    for size in (1, 2, 3):
        runs = window_hashes(mix(forms + np.uint64(size)), size)
        inside = text_of[: len(runs)] == text_of[size - 1 :]
        slot = np.uint64(WORD_FEATURES) + runs % np.uint64(FORM_FEATURES)
        pairs.append((text_of[: len(runs)] << np.uint64(32) | slot)[inside])
    found = np.unique(np.concatenate(pairs))
    return (found & np.uint64(0xFFFFFFFF)).astype(np.int32), np.searchsorted(found, np.arange(n + 1, dtype=np.uint64) << np.uint64(32))


@dataclass(frozen=True)
class QualityModel:
    """ratios: each feature's log-count ratio. weights: its weight, ratio included. scale, shift: from margin to log odds."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    scale: float
    shift: float

    def margins(self, found: np.ndarray, first: np.ndarray) -> np.ndarray:
        """How far each text lies on the good side; its features count as a vector of length 1."""
        sums = np.append(0.0, np.cumsum(self.weights[found]))
        lengths = np.append(0.0, np.cumsum(self.ratios[found] ** 2))
        size = np.sqrt(np.maximum(lengths[first[1:]] - lengths[first[:-1]], 1e-12))
        return (sums[first[1:]] - sums[first[:-1]]) / size + self.bias

    def scores(self, found: np.ndarray, first: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.margins(found, first) + self.shift, -500, 500)))


def _descend(rows: list[np.ndarray], ratios: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and bias of the hinge-loss model, one dual variable at a time."""
    vectors = [ratios[r] / max(np.sqrt((ratios[r] ** 2).sum()), 1e-6) for r in rows]
    norms = [float((v**2).sum()) + 1 for v in vectors]
    weights, bias = np.zeros(len(ratios)), 0.0
    shares = np.zeros(len(rows))
    # Both classes weigh the same, however rare one is.
    most = PENALTY * len(labels) / (2 * np.where(labels > 0, (labels > 0).sum(), (labels < 0).sum()))
    order = np.random.default_rng(0)
    for _ in range(ROUNDS):
        largest = 0.0
        for i in order.permutation(len(rows)):
            row, vector, label = rows[i], vectors[i], labels[i]
            slope = label * (weights[row] @ vector + bias) - 1
            new = min(max(shares[i] - slope / norms[i], 0.0), most[i])
            step = (new - shares[i]) * label
            if step:
                weights[row] += step * vector
                bias += step
                shares[i] = new
                largest = max(largest, abs(step))
        if largest < 1e-3:
            break
    return weights, bias


def fit(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """The model of texts given by their features and whether each is good."""
    learn = np.arange(len(rows)) % CALIBRATION_EVERY != 0
    counts = np.ones((2, FEATURES))
    for row, label in zip((r for r, x in zip(rows, learn, strict=True) if x), good[learn].astype(int), strict=True):
        counts[label, row] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    weights, bias = _descend([r for r, x in zip(rows, learn, strict=True) if x], ratios, np.where(good[learn], 1.0, -1.0))
    model = QualityModel(ratios, weights * ratios, bias, 1.0, 0.0)

    rest = [r for r, x in zip(rows, learn, strict=True) if not x]
    first = np.append(0, np.cumsum([len(r) for r in rest])).astype(np.int64)
    margins = model.margins(np.concatenate([*rest, np.zeros(0, np.int32)]), first)
    target = good[~learn]
    # Logistic regression of the labels on the margins, with one made-up example of each class against certainty.
    x = np.append(margins, [1.0, -1.0])
    y = np.append(target, [1.0, 0.0])
    scale, shift = 1.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(scale * x + shift, -30, 30)))
        w = np.maximum(p * (1 - p), 1e-6)
        hessian = np.array([[(w * x * x).sum() + 1e-3, (w * x).sum()], [(w * x).sum(), w.sum() + 1e-3]])
        step = np.linalg.solve(hessian, [((y - p) * x).sum() - 1e-3 * scale, (y - p).sum() - 1e-3 * shift])
        scale, shift = scale + np.clip(step[0], -2, 2), shift + np.clip(step[1], -2, 2)
    return QualityModel(ratios, weights * ratios, bias, max(scale, 0.0), shift)


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", most: int = LABELLED_TEXTS) -> QualityModel:
    """Fit on the texts of docs that labels (id, good) names: at most `most`, picked by a hash of the id.

    Labels that are null or name no document teach nothing. Without labels of
    both classes every text gets about the same score.
    """
    labels = labels.where("id is not null and good is not null").distinct()
    chosen = labels.orderBy(F.xxhash64("id"), "good").limit(most)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, words in word_slices(batch.column(1)):
                found, first = features(words, b - a)
                lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(found))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), lists], ["good", "found"])

    known = texts.join(F.broadcast(chosen), "id").select("good", "text").mapInArrow(run, "good boolean, found array<int>").toArrow()
    rows = [row.values.to_numpy() for row in known["found"]]
    # In an order that doesn't depend on how Spark read the table.
    order = sorted(range(len(rows)), key=lambda i: (len(rows[i]), rows[i].tobytes()))
    return fit([rows[i] for i in order], np.array(known["good"].to_pylist(), bool)[order])


def score_quality(docs: DataFrame, model: QualityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(doc_id, score) for every row of docs: from 0 to 1, higher for better text.

    Only the text counts. Null and empty texts have no features and get the
    score of an undecided text. Repeated rows each get a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, words in word_slices(batch.column(1)):
                scores = shared.value.scores(*features(words, b - a))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(scores)], ["id", "score"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    scored = texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, score double")
    return scored.withColumnRenamed("id", id_column)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fifth of them, picked by a checksum of the id, is held out from learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    taught = labels.where(~held_out).select(F.col("doc_id").alias("id"), (F.col("quality") == 1).alias("good"))
    scored = score_quality(docs, fit_quality(docs, taught))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
