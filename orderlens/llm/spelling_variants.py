"""Group words that are spelling variants of each other.

Two words are near if one inserted, deleted or replaced character turns one
into the other. To find all near pairs without comparing every word with every
other, words are indexed by grams of variable length:

* A dictionary holds the grams (runs of characters) that very many words
  share. From each place of a word, its gram grows by one character at a time
  until it is no longer in the dictionary or has the full length. Common
  beginnings so get longer grams, which fewer words share.
* Such a gram depends on no character outside it. One edit therefore changes
  only the grams that cover its place. The most that can be, for any place, is
  the word's bound of affected grams; all others are also in the near word.
* So two near words share one of their rarest grams, counting one more than the
  bound. Only these short lists are merged, and each pair found is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.staging import staged
from orderlens.llm.words import latin_letters, mix, word_slices

SHORTEST_GRAM, LONGEST_GRAM = 2, 5

#: A gram is common, and goes into the dictionary, if it has more places than this ...
COMMON_PLACES = 300
#: ... and than this share of all places, which bounds the dictionary to 2**20 grams of each length.
DICTIONARY_SHARE = 2**-20

_STEP = np.uint64(0x9E3779B97F4A7C15)


def count_words(texts: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, n) for the words of a one-column table of texts, with A-Z as a-z.

    A word is a longest run of A-Z, a-z and U+00C0 to U+00FF. Words with fewer than
    min_length characters or min_count occurrences are left out.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, words in word_slices(batch.column(0), latin_letters):
                characters = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
                long = np.flatnonzero(characters[words.ends] - characters[words.starts] >= min_length)
                _, at, n = np.unique(words.hashes(lower=True)[long], return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([words.lower_strings(long[at]), pa.array(n, pa.int64())], ["word", "n"])

    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, numbers of the words, their characters between a start and an end mark)."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        text = "".join(f"\x01{words[i]}\x02" for i in at.tolist())
        characters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        yield length, at, characters.reshape(len(at), length + 2).astype(np.uint64)


def _count_grams(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[pa.RecordBatch]:
    """(gram, n): the places of each gram, of every length, in this partition's batches."""
    for batch in batches:
        found = []
        for _, _, characters in _by_length(batch.column(0).to_pylist()):
            grams = characters
            for size in range(2, min(longest, characters.shape[1]) + 1):
                grams = grams[:, :-1] * _STEP + characters[:, size - 1 :]
                found.append(mix(grams).ravel())
        if found:
            grams, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n, pa.int64())], ["gram", "n"])


def common_grams(words: DataFrame, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The dictionary: hashes of the common grams in order, and how many places each has."""
    places = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    least = max(COMMON_PLACES, int(places * DICTIONARY_SHARE))
    counted = words.select("word").mapInArrow(lambda batches: _count_grams(batches, longest), "gram long, n long")
    common = counted.groupBy("gram").agg(F.sum("n").alias("n")).where(F.col("n") > least).toPandas()
    grams = common["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(grams)
    return grams[order], common["n"].to_numpy(np.int64)[order]


def _places_of(grams: np.ndarray, dictionary: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many places each gram has if it is common, else 0."""
    known, places = dictionary
    if not len(known):
        return np.zeros(grams.shape, np.int64)
    at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
    return np.where(known[at] == grams, places[at], 0)


def decompose(characters: np.ndarray, dictionary: tuple[np.ndarray, np.ndarray], longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For words of one length: the gram from each place, its places if common, and each word's bound of affected grams."""
    width = characters.shape[1]
    grams = characters[:, :-1] * _STEP + characters[:, 1:]
    sizes = np.full(grams.shape, SHORTEST_GRAM)
    places = _places_of(mix(grams), dictionary)
    for size in range(SHORTEST_GRAM, min(longest, width - 1)):
        reach = width - size  # grams from later places end with the word
        growing = (places[:, :reach] > 0) & (sizes[:, :reach] == size)
        longer = grams[:, :reach] * _STEP + characters[:, size:]
        grams[:, :reach] = np.where(growing, longer, grams[:, :reach])
        sizes[:, :reach] += growing
        places[:, :reach] = np.where(growing, _places_of(mix(longer), dictionary), places[:, :reach])
    covering = np.zeros(grams.shape, np.int64)  # for each place, the grams over it
    for back in range(min(longest, width - 1)):
        covering[:, back:] += sizes[:, : width - 1 - back] > back
    return mix(grams), places, covering[:, 1:].max(axis=1)


def _list_keys(grams: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """The list that holds words of a length with a gram at a place."""
    return mix(mix(grams * _STEP + places.astype(np.uint64)) * _STEP + np.uint64(length)).view(np.int64)


def _index(batches: Iterator[pa.RecordBatch], dictionary: tuple[np.ndarray, np.ndarray], longest: int) -> Iterator[pa.RecordBatch]:
    """(key, word, n, longer): the lists that each word is in, and (longer) those where near words with one more character are."""
    for batch in batches:
        keys, owners, longer = [], [], []
        for length, at, characters in _by_length(batch.column(0).to_pylist()):
            grams, common, bound = decompose(characters, dictionary, longest)
            order = np.argsort(grams, axis=1, kind="stable")
            order = np.take_along_axis(order, np.argsort(np.take_along_axis(common, order, 1), axis=1, kind="stable"), 1)
            row, rank = np.nonzero(np.arange(length + 1) <= bound[:, None])
            place = order[row, rank]
            gram = grams[row, place]
            # Behind an inserted character, the same gram stands one place further on.
            keys += [_list_keys(gram, place, length), _list_keys(gram, place, length + 1), _list_keys(gram, place + 1, length + 1)]
            owners += [at[row]] * 3
            longer += [np.zeros(len(row), bool), np.ones(2 * len(row), bool)]
        if keys:
            owner = pa.array(np.concatenate(owners))
            columns = [pa.array(np.concatenate(keys)), batch.column(0).take(owner), batch.column(1).take(owner), pa.array(np.concatenate(longer))]
            yield pa.RecordBatch.from_arrays(columns, ["key", "word", "n", "longer"])


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """(word, n, near, near_n), both ways round, for all near pairs of words (word, n) with at least min_length characters."""
    if min_length < SHORTEST_GRAM:
        raise ValueError(f"words need at least {SHORTEST_GRAM} characters")
    # A word has one gram more than characters, so one that no edit affects is always left.
    longest = min(LONGEST_GRAM, min_length)
    dictionary = words.sparkSession.sparkContext.broadcast(common_grams(words, longest))
    lists = staged(
        words.select("word", "n").mapInArrow(lambda batches: _index(batches, dictionary.value, longest), "key long, word string, n long, longer boolean"),
        "spelling",
    )
    # Nothing but the scan lies before the join, so Spark can split it at a list that many words are in.
    other = lists.where("NOT longer").select("key", F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = lists.join(other, "key").where("(longer OR word < near) AND levenshtein(word, near, 1) = 1")
    pairs = pairs.select("word", "n", "near", "near_n").distinct()
    both = F.explode(F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    return pairs.select(both.alias("pair")).select("pair.*")


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for forms (word, form): where following the forms ends.

    Each round doubles the steps taken. A form is at least twice as frequent as
    its word, so there are few.
    """
    current = staged(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        onwards = current.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if not current.join(onwards, "root", "left_semi").take(1):
            return current
        current = staged(current.join(onwards, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling")


def spelling_variants(docs: DataFrame, text_column: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the texts that is long and frequent enough (see count_words).

    n: occurrences. n_near: near words. form: the most frequent near word (of
    several, the first in code-point order) if it is at least twice as frequent as the word,
    else null; form_n: its occurrences. root: where following the forms from
    word ends; the word itself if it has none.

    Null and empty texts have no words. Copies of a text count each time.
    Other columns are ignored.
    """
    words = staged(count_words(docs.select(F.col(text_column).cast("string")), min_length, min_count), "spelling")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form")))
    found = near_words(words, min_length).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.rank") >= 2 * F.col("n")
    found = staged(
        found.select("word", "n_near", F.when(is_form, F.col("best.form")).alias("form"), F.when(is_form, -F.col("best.rank")).alias("form_n")), "spelling"
    )
    roots = _last_forms(found.where("form IS NOT NULL"))
    return (
        words.join(found, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n")
    )
