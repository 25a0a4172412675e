"""Remove passages that an earlier document already has, word for word.

A window is 13 consecutive words of one document. Every word that lies in a
window which also starts in a document with a smaller id is removed.

Few windows repeat, so sending all of them through a shuffle would mostly be
wasted. A count-min sketch comes first: each partition counts its windows into
cells, the partial counts are merged, and only windows whose cell was hit by
more than one document go on to the exact grouping. A cell can be shared by
different windows, which overestimates their counts, so no repeated window is
lost; a full sketch only lets more windows through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.staging import staged
from orderlens.llm.words import mix, window_hashes, word_slices

WINDOW_WORDS = 13

#: The counters are 2**32 cells in 2**8 shards; a task merges one shard at a time (32 MB).
SHARD_BITS = 8
#: What tasks look up is one bit for each 2**4 neighbouring cells: 32 MB, whatever the corpus.
FOLD_BITS = 4

#: Cells that a task gathers before it hands them on.
FLUSH_CELLS = 1 << 21


def window_cells(words: np.ndarray, size: int) -> np.ndarray:
    """The sketch cell of each window of `size` word hashes.

    It is taken from the smallest hash among the window's shorter runs.
    Neighbouring windows mostly share that run, so a document has far fewer
    cells than windows, while equal windows still have equal cells.
    """
    run = (size + 1) // 2
    runs = window_hashes(words, run)
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint32)
    smallest = runs[:n].copy()
    for k in range(1, size - run + 1):
        np.minimum(smallest, runs[k : k + n], out=smallest)
    return (mix(smallest) >> np.uint64(32)).astype(np.uint32)


def _windows(text_of: np.ndarray, size: int) -> np.ndarray:
    """Which runs of `size` words lie in one text."""
    return text_of[size - 1 :] == text_of[: max(0, len(text_of) - size + 1)]


def _count_cells(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """This partition's counts: each cell once, or twice if more than one of its documents has it."""
    gathered: list[np.ndarray] = []

    def flush() -> pa.RecordBatch:
        cells = np.sort(np.concatenate(gathered))
        third = np.append([False, False], cells[2:] == cells[:-2])[: len(cells)]
        cells = cells[~third]
        edges = np.searchsorted(cells, np.arange(1, 1 << SHARD_BITS, dtype=np.uint64) << np.uint64(32 - SHARD_BITS))
        blobs = [part.tobytes() for part in np.split(cells, edges)]
        gathered.clear()
        return pa.RecordBatch.from_arrays([pa.array(range(len(blobs)), pa.int32()), pa.array(blobs, pa.binary())], ["shard", "cells"])

    for batch in batches:
        for _, _, words in word_slices(batch.column(0)):
            text_of = words.text_of
            inside = _windows(text_of, size)
            cells = window_cells(words.hashes(), size)[inside]
            owner = text_of[: len(inside)][inside].astype(np.uint64)
            once = np.unique(owner << np.uint64(32) | cells)  # a document counts once for a cell
            gathered.append((once & np.uint64(0xFFFFFFFF)).astype(np.uint32))
            if sum(map(len, gathered)) > FLUSH_CELLS:
                yield flush()
    if gathered:
        yield flush()


def _merge_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the partitions' counts, shard by shard; a bit says whether any of its cells was counted twice."""
    width = 1 << (32 - SHARD_BITS)
    shard, once, twice = None, None, None

    def result() -> pa.RecordBatch:
        bits = np.packbits(twice.reshape(-1, 1 << FOLD_BITS).any(axis=1))
        return pa.RecordBatch.from_arrays([pa.array([shard], pa.int32()), pa.array([bits.tobytes()], pa.binary())], ["shard", "bits"])

    for batch in batches:
        for number, blob in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if number != shard:
                if shard is not None:
                    yield result()
                shard, once, twice = number, np.zeros(width, bool), np.zeros(width, bool)
            cells = np.frombuffer(blob.as_buffer(), np.uint32) & np.uint32(width - 1)
            twice[cells[once[cells]]] = True
            twice[cells[1:][cells[1:] == cells[:-1]]] = True
            once[cells] = True
    if shard is not None:
        yield result()


def repeated_cells(texts: DataFrame, size: int) -> np.ndarray:
    """The merged sketch of a one-column table of texts, as packed bits: which cells more than one text may share."""
    parts = texts.mapInArrow(lambda batches: _count_cells(batches, size), "shard int, cells binary")
    merged = parts.repartition("shard").sortWithinPartitions("shard").mapInArrow(_merge_cells, "shard int, bits binary")
    width = 1 << (32 - SHARD_BITS - FOLD_BITS - 3)
    bits = np.zeros((1 << SHARD_BITS, width), np.uint8)
    for shard, found in merged.toLocalIterator():
        bits[shard] = np.frombuffer(found, np.uint8)
    return bits.ravel()


def _maybe_repeated(cells: np.ndarray, bits: np.ndarray) -> np.ndarray:
    at = cells >> np.uint32(FOLD_BITS)
    return (bits[at >> np.uint32(3)] >> (np.uint32(7) - (at & np.uint32(7))).astype(np.uint8)) & 1 == 1


def repeated_windows(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """(id, key, at): each window of docs (id, key, text) that also starts in a document with a smaller id; at: its first word."""
    docs = docs.where("id is not null")
    spark = docs.sparkSession
    sketch = spark.sparkContext.broadcast(repeated_cells(docs.select("text"), size))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for start, _, words in word_slices(batch.column(2)):
                text_of, hashes = words.text_of, words.hashes()
                at = np.flatnonzero(_windows(text_of, size))
                at = at[_maybe_repeated(window_cells(hashes, size)[at], sketch.value)]
                first, second = window_hashes(hashes, size), window_hashes(mix(hashes), size)
                owner = text_of[at]
                places = (at - words.first[owner]).astype(np.int32)
                columns = [ids[start + owner], keys[start + owner], places, first[at].view(np.int64), (second[at] >> np.uint64(33)).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "key", "at", "h1", "h2"])

    windows = staged(docs.select("id", "key", "text").mapInArrow(candidates, "id long, key int, at int, h1 long, h2 int"), "passages")
    # The two hashes together have 95 bits: equal pairs are equal words.
    first = windows.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1")
    # As a table of its own, so that Spark can split the join at a window that very many documents share.
    first = staged(first.drop("n"), "passages")
    return windows.join(first, ["h1", "h2"]).where("id > first").select("id", "key", "at")


def later_copies(docs: DataFrame) -> DataFrame:
    """(id, key) of the documents (id, key, text) whose whole text a document with a smaller id has too."""
    prints = staged(docs.where("id is not null and text is not null").select("id", "key", F.sha2("text", 256).alias("print")), "passages")
    first = prints.groupBy("print").agg(F.min("id").alias("first"))
    return staged(prints.join(first, "print").where("id > first").select("id", "key").distinct(), "passages")


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = WINDOW_WORDS
) -> DataFrame:
    """(doc_id, n_words, n_removed, text) for every row of docs; text: the words kept, joined by one space.

    Null and empty texts have no words. Texts shorter than a window stay as
    they are. A row without an id has no place in the order: it keeps all
    words and removes none elsewhere. Rows with the same id don't remove each
    other's words, whether their texts differ or not. Other columns are
    ignored.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    # Tells the texts of a repeated id apart.
    docs = docs.withColumn("key", F.hash("text"))
    # All windows of a later copy repeat, and the first copy stands for it towards other documents.
    docs = docs.join(later_copies(docs).withColumn("copy", F.lit(True)), ["id", "key"], "left")
    removed = repeated_windows(docs.where("copy is null"), size).groupBy("id", "key").agg(F.collect_set("at").alias("starts"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, gone, texts = [], [], []
            for text, copy, starts in zip(batch.column(1), batch.column(2), batch.column(3), strict=True):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                count = 0
                if copy.is_valid and len(words) >= size:
                    count = len(words)
                    texts.append(b"")
                elif starts.is_valid:
                    at = starts.values.to_numpy()
                    covered = np.zeros(len(words) + size + 1, np.int32)
                    covered[at] += 1
                    covered[at + size] -= 1
                    kept = np.cumsum(covered)[: len(words)] == 0
                    count = len(words) - int(kept.sum())
                    texts.append(b" ".join([w for w, k in zip(words, kept.tolist(), strict=True) if k]))
                else:
                    texts.append(b" ".join(words))
                totals.append(len(words))
                gone.append(count)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(totals, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "text"],
            )

    result = docs.join(removed, ["id", "key"], "left").select("id", "text", "copy", "starts").mapInArrow(keep, "id long, n_words long, n_removed long, text string")
    return result.withColumnsRenamed({"id": id_column, "text": text_column})


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, how many words it has and loses, and the SHA-256 of the words kept."""
    kept = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
