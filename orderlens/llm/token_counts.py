"""Count the tokens that a given tokenizer makes of each text, without keeping the tokens."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.vocabularies import SAFE_CUT, cuts_are_safe, read_file, vocabulary_folder

#: Characters that go to the tokenizer at a time.
BATCH_CHARACTERS = 1 << 20
#: Parts of texts whose token count a worker remembers, and their greatest length.
REMEMBERED = 400_000
REMEMBERED_CHARACTERS = 64

CONTEXT_TOKENS = 1024


def balanced(texts: Iterable[str], size: int = BATCH_CHARACTERS) -> Iterator[list[str]]:
    """texts in batches of about equal length; one that is longer than a batch is alone."""
    batch, length = [], 0
    for text in texts:
        if batch and length + len(text) > size:
            yield batch
            batch, length = [], 0
        batch.append(text)
        length += len(text)
    if batch:
        yield batch


class Counter:
    """Token counts by one tokenizer file: .json for tokenizers, .model for sentencepiece."""

    def __init__(self, definition: bytes, kind: str):
        self.known: dict[str, int] = {}
        self.in_parts = False
        if kind == ".json":
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_str(definition.decode())
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self.in_parts = cuts_are_safe(definition)
            self.lengths = lambda texts: [len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        elif kind == ".model":
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=definition)
            self.lengths = lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]
        else:
            raise ValueError(f"no tokenizer library for {kind!r} files")

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text.

        A text is cut wherever that can't change its tokens, which gives parts
        of about a word. Most parts recur, and each is encoded once.
        """
        if not self.in_parts:
            return [n for batch in balanced(texts) for n in self.lengths(batch)]
        counts = []
        for batch in balanced(texts):
            parts = [SAFE_CUT.split(text) for text in batch]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            known = self.known
            missing = {part for own in parts for part in own if part not in known}
            for new in balanced(missing):
                known.update(zip(new, self.lengths(new), strict=True))
            counts += [sum([known[part] for part in own]) for own in parts]
            for part in missing:
                if len(part) > REMEMBERED_CHARACTERS:
                    del known[part]
        return counts


@lru_cache(maxsize=2)
def _counter(definition: bytes, kind: str) -> Counter:
    return Counter(definition, kind)


def count_tokens(
    docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text", limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of docs.

    Tokens are those of the whole text, without any added at its begin or
    end. over_limit: more than `limit` tokens. Null and empty texts have no
    bytes and no tokens. Repeated rows each get a row; other columns are
    ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_file(tokenizer_file))
    kind = os.path.splitext(tokenizer_file)[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value, kind)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                counts = pa.array(counter.count(part.column(2).to_pylist()), pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), counts], ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_column).alias("id"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(run, f"id {id_type}, n_bytes long, n_tokens long")
    return counted.select(F.col("id").alias(id_column), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, and whether it fits a context of 1,024 tokens."""
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), f"{vocabulary_folder()}/byte_bpe_50k.json")
