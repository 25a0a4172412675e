"""Find license notices in texts, edited ones included.

A text is cut into overlapping blocks, and a block matches a notice if it holds
at least a given share of the notice's distinct words. This is a set-similarity
join of all blocks with all notices, and it is exact: three filters only rule
out pairs that cannot reach the share.

* Prefix: words are ordered by how often the whole corpus uses them, rarest
  first. A matching block holds one of the notice's rarest words, counting one
  more than may be missing. Blocks without any are never looked at.
* Length: a block with fewer known words than are needed can't match.
* Position: the first word that both share has a place in either order, and
  only words behind it can still be shared.

Notices are few and short, so every task has all of them and texts are never
shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.words import Words, alphanumeric, split_words, text_bytes, word_slices

#: The share of a notice's distinct words that a block must hold.
CONTAINMENT = 0.9

#: Words that name a license wherever they stand next to each other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Usual wordings of license notices, by SPDX identifier in lower case.
NOTICES = {
    "mit": (
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    "apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "gpl-2.0": ("This work is licensed under the GNU General Public License, version 2",),
    "gpl-3.0": (
        "This work is licensed under the GNU General Public License, version 3",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 "
        "of the License, or (at your option) any later version",
    ),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met",
    ),
    "isc": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "mpl-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "cc-by-4.0": ("This work is licensed under a Creative Commons Attribution 4.0 International License",),
    "cc-by-sa-4.0": ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",),
    "unlicense": ("This is free and unencumbered software released into the public domain",),
}


def _hashes(text: str) -> np.ndarray:
    return split_words(*text_bytes(pa.array([text])), alphanumeric).hashes(lower=True)


@dataclass(frozen=True)
class _Notice:
    label: str
    words: np.ndarray  # ranks of its distinct words, rarest first
    needed: int
    step: int  # its length in words; blocks have twice as many


class _Notices:
    """The notices in the form that blocks are compared with. A word's rank is its place in the order of frequency."""

    def __init__(self, notices: Mapping[str, Sequence[str]], containment: float, known: np.ndarray, counts: np.ndarray):
        ranks = np.empty(len(known), np.int64)
        ranks[np.lexsort((known, counts))] = np.arange(len(known))
        self.known, self.ranks = known, ranks
        self.notices, self.prefixes = [], np.zeros((0, len(known) + 1), bool)
        for label, texts in notices.items():
            for text in texts:
                hashes = _hashes(text)
                words = np.sort(ranks[np.searchsorted(known, np.unique(hashes))])
                if not len(words):
                    continue
                needed = max(1, math.ceil(containment * len(words) - 1e-9))
                self.notices.append(_Notice(label, words, needed, len(hashes)))
                prefix = np.zeros((1, len(known) + 1), bool)
                prefix[0, words[: len(words) - needed + 1]] = True
                self.prefixes = np.concatenate([self.prefixes, prefix])

    def rank(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's rank, or one beyond the last if no notice has it."""
        if not len(self.known):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.where(self.known[at] == hashes, self.ranks[at], len(self.known))

    def matches(self, ranks: np.ndarray) -> Iterator[tuple[str, int, int, float]]:
        """(label, first, last, share) for every block of a text that matches a notice; first and last: the block's words."""
        rare = np.flatnonzero(self.prefixes.any(axis=0)[ranks])
        if not len(rare):
            return
        for notice, prefix in zip(self.notices, self.prefixes, strict=True):
            blocks = rare[prefix[ranks[rare]]] // notice.step
            for block in np.unique([blocks, np.maximum(blocks - 1, 0)]).tolist():
                first = block * notice.step
                held = np.unique(ranks[first : first + 2 * notice.step])
                held = held[: np.searchsorted(held, len(self.known))]
                if len(held) >= notice.needed and (shared := self._shared(notice, held)) >= notice.needed:
                    yield notice.label, first, min(first + 2 * notice.step, len(ranks)) - 1, shared / len(notice.words)

    @staticmethod
    def _shared(notice: _Notice, held: np.ndarray) -> int:
        """How many words both have; 0 as soon as there can't be enough."""
        common = np.isin(notice.words[: len(notice.words) - notice.needed + 1], held)
        at = int(np.argmax(common))
        left = min(len(notice.words) - at, len(held) - int(np.searchsorted(held, notice.words[at])))
        return int(np.isin(notice.words, held).sum()) if common[at] and left >= notice.needed else 0


def _frequencies(texts: DataFrame, known: np.ndarray) -> np.ndarray:
    """How often the texts have each known word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            for _, _, words in word_slices(batch.column(0), alphanumeric):
                hashes = words.hashes(lower=True)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                counts += np.bincount(np.where(known[at] == hashes, at, len(known)), minlength=len(known) + 1)
        at = np.flatnonzero(counts[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(counts[at])], ["at", "n"])

    found = np.zeros(len(known), np.int64)
    if len(known):
        for at, n in texts.mapInArrow(count, "at int, n long").groupBy("at").agg(F.sum("n")).collect():
            found[at] = n
    return found


def _places(words: Words, ranks: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Where the ranks of a phrase stand next to each other within one text."""
    n = max(0, len(ranks) - len(phrase) + 1)
    here = np.ones(n, bool)
    for k, rank in enumerate(phrase):
        here &= ranks[k : k + n] == rank
    at = np.flatnonzero(here)
    text_of = np.searchsorted(words.first, at, "right")
    return at[at + len(phrase) <= words.first[text_of]]


def find_licenses(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    notices: Mapping[str, Sequence[str]] = NOTICES,
    phrases: Mapping[str, str] = PHRASES,
    containment: float = CONTAINMENT,
) -> DataFrame:
    """(doc_id, n_words, phrases, blocks) for every row of docs.

    Words are runs of letters, digits and characters beyond ASCII, with A-Z as
    a-z, numbered from 0. phrases: (label, at) for every place where a phrase
    stands. blocks: (label, first, last, share) for every matching block, with
    its first and last word. Blocks have twice as many words as the notice and
    start at every multiple of its length, so any run as long as the notice
    lies within one; the last ones may be cut short by the end of the text.

    notices and phrases must fit in each task's memory; those without words
    match nothing. Null and empty texts
    have no words. Repeated rows are each returned. Other columns are ignored.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    wordings = [*phrases, *(text for texts in notices.values() for text in texts)]
    known = np.unique(np.concatenate([_hashes(text) for text in wordings])) if wordings else np.zeros(0, np.uint64)
    ready = _Notices(notices, containment, known, _frequencies(docs.select("text"), known))
    sought = [(label, ready.rank(_hashes(phrase))) for phrase, label in phrases.items() if len(_hashes(phrase))]
    phrase_type = pa.list_(pa.struct([("label", pa.string()), ("at", pa.int64())]))
    block_type = pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("share", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, words in word_slices(batch.column(1), alphanumeric):
                ranks = ready.rank(words.hashes(lower=True))
                named: list[list[dict]] = [[] for _ in range(b - a)]
                for label, phrase in sought:
                    at = _places(words, ranks, phrase)
                    text_of = np.searchsorted(words.first, at, "right") - 1
                    for text, place in zip(text_of.tolist(), (at - words.first[text_of]).tolist(), strict=True):
                        named[text].append({"label": label, "at": place})
                blocks = [
                    [dict(zip(("label", "first", "last", "share"), match, strict=True)) for match in ready.matches(ranks[start:end])]
                    for start, end in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True)
                ]
                columns = [batch.column(0).slice(a, b - a), pa.array(np.diff(words.first)), pa.array(named, phrase_type), pa.array(blocks, block_type)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "phrases", "blocks"])

    found = docs.mapInArrow(
        scan,
        f"id {docs.schema['id'].dataType.simpleString()}, n_words long, phrases array<struct<label string, at long>>, "
        "blocks array<struct<label string, first long, last long, share double>>",
    )
    return found.withColumnRenamed("id", id_column)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the licenses it names and those whose notices it holds, with the best match's share."""
    found = find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    named = F.array_sort(F.array_distinct("phrases.label"))
    every = F.array_sort(F.array_distinct(F.concat("phrases.label", "blocks.label")))
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.at").alias("first_word"),
        F.array_max("phrases.at").alias("last_word"),
        F.array_join(named, ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.share"), F.lit(0.0))).alias("score"),
    )
