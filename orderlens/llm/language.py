"""Identify the language of texts by combining all evidence there is.

For each language, Bayes' rule adds up the logarithms of:

* how likely its texts have these words and word endings;
* how often its texts are declared the way this one is (a page's markup);
* how often they have this address suffix (.fr);
* how common the language is on the text's host. Hosts with few texts lean on
  their domain, domains on the whole corpus, and a text doesn't count for
  itself.

Everything is learned from the corpus: what texts declare is right often
enough to learn the words from, and the words then tell how far to trust
declarations, suffixes and hosts.
"""

from __future__ import annotations

import html
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from orderlens.llm.staging import staged
from orderlens.llm.words import Words, hash_spans, word_slices

#: Hashed words and hashed endings have this many counts each, for each language.
SLOTS = 1 << 16
ENDING_BYTES = 3
#: Languages whose words a task counts at a time; with more, it hands on what it has and starts again.
COUNTED_AT_ONCE = 64
#: Table entries that are added up at a time.
ENTRIES = 1 << 21
#: A smaller chance is lost in rounding beside a text's whole of 1.
ROUNDING = 2.0**-53
#: Neighbouring words depend on each other, so each counts less than a whole observation.
WORD_WEIGHT = 0.5
#: A host or domain leans on the level above as if it had this many texts from there.
PRIOR_TEXTS = 5.0
LEAST_CHANCE = 0.5


def _slots(words: Words) -> np.ndarray:
    """Two numbers for each word, of the word and of its ending; 0 to 2 * SLOTS."""
    endings = hash_spans(words.data, np.maximum(words.starts, words.ends - ENDING_BYTES), words.ends, lower=True)
    return np.stack([words.hashes(lower=True) % np.uint64(SLOTS), np.uint64(SLOTS) + endings % np.uint64(SLOTS)], axis=1).astype(np.int64)


@dataclass(frozen=True)
class TextModel:
    """How likely words are in each language, kept only where a language has the slot's words.

    For slot i, entries first[i] to first[i + 1] have the languages and how
    much the log-likelihood exceeds that of a slot the language never had.
    unseen: the latter, for a word and its ending together.
    """

    languages: list[str]
    first: np.ndarray
    language: np.ndarray
    more: np.ndarray
    unseen: np.ndarray

    def likelihoods(self, words: Words, n: int) -> np.ndarray:
        """Log-likelihood of each of n texts in each language."""
        size = len(self.languages)
        logs = np.zeros(n * size)
        slots, text_of = _slots(words).ravel(), np.repeat(words.text_of, 2)
        counts = self.first[slots + 1] - self.first[slots]
        ends = np.cumsum(counts)
        a = 0
        while a < len(slots):
            b = max(a + 1, int(np.searchsorted(ends, ends[a] - counts[a] + ENTRIES, "right")))
            some = counts[a:b]
            entry = np.repeat(self.first[slots[a:b]] - np.cumsum(some) + some, some) + np.arange(some.sum())
            low, high = int(text_of[a]), int(text_of[b - 1]) + 1
            cells = np.repeat((text_of[a:b] - low) * size, some) + self.language[entry]
            logs[low * size : high * size] += np.bincount(cells, self.more[entry], (high - low) * size)
            a = b
        return WORD_WEIGHT * (logs.reshape(n, size) + np.diff(words.first)[:, None] * self.unseen)


def learn_words(texts: DataFrame) -> TextModel:
    """The words of each declared language, from texts (text, declared)."""
    languages = sorted(row.declared for row in texts.where("declared is not null").select("declared").distinct().collect())
    number = {name: i for i, name in enumerate(languages)}

    def cells(counts: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        for language, own in counts.items():
            some = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array(some * len(languages) + language), pa.array(own[some])], ["cell", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, np.ndarray] = {}
        for batch in batches:
            own = np.array([number.get(name, -1) for name in batch.column(1).to_pylist()], np.int64)
            for a, _, words in word_slices(batch.column(0)):
                of, slots = own[a + words.text_of], _slots(words)
                for language in np.unique(of[of >= 0]).tolist():
                    if language not in counts and len(counts) == COUNTED_AT_ONCE:
                        yield from cells(counts)
                        counts = {}
                    found = np.bincount(slots[of == language].ravel(), minlength=2 * SLOTS)
                    counts[language] = counts[language] + found if language in counts else found
        yield from cells(counts)

    found = texts.select("text", "declared").mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    cell, n = found["cell"].to_numpy(), found["n"].to_numpy()
    order = np.argsort(cell)
    slot, language = np.divmod(cell[order], max(len(languages), 1))
    n = n[order]
    totals = np.bincount(language, n, len(languages)) / 2 + 0.5 * SLOTS  # as many words as endings
    return TextModel(
        languages,
        np.searchsorted(slot, np.arange(2 * SLOTS + 1)),
        language.astype(np.int32),
        np.log(2.0 * n + 1).astype(np.float32),
        2 * np.log(0.5 / totals),
    )


def chances(logs: np.ndarray) -> np.ndarray:
    """Turn rows of log-likelihoods into chances that add up to 1."""
    if not logs.shape[1]:
        return logs
    likely = np.exp(logs - logs.max(axis=1, keepdims=True))
    return likely / likely.sum(axis=1, keepdims=True)


def fuse(texts: np.ndarray, has_words: np.ndarray, counts: dict[str, np.ndarray], everywhere: np.ndarray) -> np.ndarray:
    """The chance of each language for each text, from all evidence.

    texts: log-likelihoods of the words. counts: for each kind of evidence,
    how many texts of each language share the text's value; zeros where it
    has none. everywhere: texts of each language in all.
    """
    own = chances(texts) * has_words[:, None]
    others = {kind: np.maximum(n - own, 0) for kind, n in counts.items()}
    prior = (everywhere + 1) / (everywhere + 1).sum()
    for level in ("domain", "host"):
        n = others[level]
        prior = (n + PRIOR_TEXTS * prior) / (n.sum(axis=1, keepdims=True) + PRIOR_TEXTS)
    logs = texts + np.log(prior)
    for kind in ("declared", "suffix"):
        given = counts[kind].any(axis=1)[:, None]
        logs += np.where(given, np.log((others[kind] + 0.5) / (everywhere + 1)), 0)
    return chances(logs)


def _dense(column: pa.Array, size: int) -> np.ndarray:
    """A row of `size` numbers for each list of (language, n); zeros for a null."""
    out = np.zeros((len(column), size))
    entries = column.flatten()
    row = np.repeat(np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy())
    out[row, entries.field("language").to_numpy()] = entries.field("n").to_numpy()
    return out


def identify_language(
    rows: DataFrame,
    text: Column,
    declared: Column | None = None,
    suffix: Column | None = None,
    host: Column | None = None,
    domain: Column | None = None,
    least_chance: float = LEAST_CHANCE,
) -> DataFrame:
    """rows with two more columns, language and chance.

    language is null, and the text rejected, where no language reaches
    least_chance or the text has no words (chance is then that of the best
    guess). Equal chances go to the first language by name. Any evidence can
    be null or left out, which speaks for no language. If nothing declares a
    language, all texts are rejected. Repeated rows count as often as they
    occur. Columns named language and chance are replaced.
    """
    own = [F.col(f"`{c}`") for c in rows.columns if c not in ("language", "chance")]
    kinds = {"declared": declared, "suffix": suffix, "host": host, "domain": domain}
    evidence = {f"_{kind}": (F.lit(None) if value is None else value).cast("string") for kind, value in kinds.items()}
    # The whole row is one column, so that no name of its columns can clash.
    texts = rows.select(F.struct(*own).alias("row"), text.cast("string").alias("_text"), *(value.alias(e) for e, value in evidence.items()))
    columns = list(evidence)
    model = learn_words(texts.select(F.col("_text").alias("text"), F.col("_declared").alias("declared")))
    size = len(model.languages)
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def by_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, words in word_slices(batch.column(0)):
                share = chances(shared.value.likelihoods(words, b - a)) * (np.diff(words.first) > 0)[:, None]
                text, language = np.nonzero(share > ROUNDING)
                own = {name: batch.column(name).take(pa.array(a + text)) for name in columns}
                yield pa.RecordBatch.from_pydict(own | {"language": pa.array(language), "share": pa.array(share[text, language])})

    # What the words alone say about each text tells how far to trust the other evidence.
    guessed = texts.select("_text", *columns).mapInArrow(by_words, ", ".join(f"{e} string" for e in columns) + ", language long, share double")
    guessed = staged(guessed, "languages")
    everywhere = np.zeros(size)
    for language, n in guessed.groupBy("language").agg(F.sum("share")).collect():
        everywhere[language] = n
    # Every combination of evidence gets its counts first, so that texts are joined only once.
    known = guessed.select(*columns).distinct()
    for name in columns:
        counts = guessed.where(F.col(name).isNotNull()).groupBy(name, "language").agg(F.sum("share").alias("n"))
        counts = staged(counts.groupBy(name).agg(F.collect_list(F.struct("language", "n")).alias(f"{name}_n")), "languages")
        known = known.join(counts, name, "left")
    known = staged(known.withColumnsRenamed({name: f"{name}_key" for name in columns}), "languages")
    same = reduce(and_, (F.col(name).eqNullSafe(F.col(f"{name}_key")) for name in columns))
    texts = texts.join(known, same, "left").select("row", "_text", *(f"{name}_n" for name in columns))

    def by_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = pa.array([*model.languages, None], pa.string())
        for batch in batches:
            for a, b, words in word_slices(batch.column("_text")):
                has_words = np.diff(words.first) > 0
                counts = {name[1:]: _dense(batch.column(f"{name}_n").slice(a, b - a), size) for name in columns}
                chance = fuse(model.likelihoods(words, b - a), has_words, counts, everywhere)
                best = chance.argmax(axis=1) if size else np.zeros(b - a, np.int64)
                top = chance[np.arange(b - a), best] if size else np.zeros(b - a)
                language = names.take(pa.array(np.where(has_words & (top >= least_chance), best, size)))
                yield pa.RecordBatch.from_pydict({"row": batch.column("row").slice(a, b - a), "language": language, "chance": pa.array(top)})

    schema = StructType([texts.schema["row"], StructField("language", StringType()), StructField("chance", DoubleType())])
    return texts.mapInArrow(by_all, schema).select("row.*", "language", "chance")


MARKUP = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"

#: A host's last two names, or three where the last two are shared by many owners, as in .co.uk.
DOMAIN = r"([^.]+\.(?:(?:ac|co|com|edu|go|gob|gov|gouv|ne|net|or|org)\.[a-z]{2}|[^.]+))$"


@F.pandas_udf(StringType())
def _without_entities(texts: pd.Series) -> pd.Series:
    return texts.map(html.unescape, na_action="ignore")


def page_texts(markup: Column) -> Column:
    """The text of HTML pages, with entities such as &eacute; as the characters they stand for."""
    return _without_entities(F.regexp_replace(markup, MARKUP, " "))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, with its address and what its markup declares."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([a-z]{2,3})\b", 1))
    host = F.lower(F.regexp_extract("url", r"^\w+://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select(
        "page_id", "url", F.nullif(declared, F.lit("")).alias("declared"), F.nullif(host, F.lit("")).alias("host"), page_texts(F.col("html")).alias("html")
    )
    found = identify_language(
        pages,
        F.col("html"),
        declared=F.col("declared"),
        suffix=F.substring_index("host", ".", -1),
        host=F.col("host"),
        domain=F.nullif(F.regexp_extract("host", DOMAIN, 1), F.lit("")),
    )
    return found.drop("html")
