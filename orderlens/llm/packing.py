"""Turn texts into token-id matrices for training, with little padding.

Documents are cut into segments of at most one sequence and packed into
sequences by best-fit decreasing: the longest segment first, each into the
fullest sequence that still has room. No token is lost or moved within its
document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.vocabularies import chunks, rank_encoder, read_file, vocabulary_folder

SEQUENCE_TOKENS = 2048
MATRIX_ROWS = 64

#: Tokens that a task gathers before it packs them.
PACK_TOKENS = 1 << 22
CHUNK_CHARACTERS = 1 << 18


class Rooms:
    """How many sequences have each amount of room, in a segment tree that finds the least sufficient room."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.counts = [0] * (2 * self.leaves)

    def add(self, room: int, n: int) -> None:
        at = self.leaves + room
        while at:
            self.counts[at] += n
            at >>= 1

    def least(self, needed: int) -> int | None:
        """The smallest room of at least `needed` that some sequence has."""
        at = self.leaves + needed
        while not self.counts[at]:
            while at & 1:  # a right child: nothing further right below this parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.counts[2 * at] else 2 * at + 1
        return at - self.leaves


def pack(lengths: list[int], size: int) -> list[list[int]]:
    """Sequences of segment numbers, each of at most `size` tokens in all, by best-fit decreasing."""
    rooms, sequences = Rooms(size), []
    with_room: dict[int, list[int]] = {}
    for segment in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room = rooms.least(lengths[segment])
        if room is None:
            room = size
            at = len(sequences)
            sequences.append([])
        else:
            rooms.add(room, -1)
            at = with_room[room].pop()
        sequences[at].append(segment)
        rooms.add(room - lengths[segment], 1)
        with_room.setdefault(room - lengths[segment], []).append(at)
    return sequences


def _matrices(segments: list[tuple[object, int, np.ndarray]], size: int, rows: int, end: int) -> Iterator[dict]:
    """Packed matrices of segments (id, place in its document, tokens)."""
    small = np.dtype("<u2") if end < 1 << 16 else np.dtype("<u4")
    sequences = pack([len(ids) for _, _, ids in segments], size)
    for at in range(0, len(sequences), rows):
        part = sequences[at : at + rows]
        ids = np.full((len(part), size), end, small)
        positions = np.zeros((len(part), size), np.dtype("<u4"))
        bounds, owners, places = [0], [], []
        for row, chosen in enumerate(part):
            column = 0
            for segment in chosen:
                owner, place, own = segments[segment]
                ids[row, column : column + len(own)] = own
                positions[row, column : column + len(own)] = np.arange(len(own))
                column += len(own)
                bounds.append(row * size + column)
                owners.append(owner)
                places.append(place)
            if column < size:
                positions[row, column:] = np.arange(size - column)
                bounds.append((row + 1) * size)
                owners.append(None)
                places.append(None)
        yield {"n_rows": len(part), "token_ids": ids.tobytes(), "positions": positions.tobytes(), "cu_seqlens": bounds, "segment_ids": owners, "segment_starts": places}


def pack_tokens(
    docs: DataFrame,
    rank_file: str,
    size: int = SEQUENCE_TOKENS,
    rows: int = MATRIX_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Matrices of token ids that hold every document of docs once, each followed by an end token.

    One row is one matrix of n_rows x size tokens:

    * token_ids: little-endian, 2 bytes each (4 if the vocabulary needs them);
      the end token's id is the number of ranks, and it also fills up rows.
    * positions: 4 bytes each, from 0 in every segment.
    * cu_seqlens: where segments end in the matrix read row by row, from 0.
    * segment_ids, segment_starts: each segment's document and where in its
      tokens it begins; null for filling.

    Documents over `size` tokens continue in further segments. Null and empty
    texts have no tokens and do not occur. Repeated rows are packed each time;
    a null id stays null, with a start. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_file(rank_file))
    rows_in = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).where("text != ''")
    id_type = rows_in.schema["id"].dataType.simpleString()
    names = ["n_rows", "token_ids", "positions", "cu_seqlens", "segment_ids", "segment_starts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = rank_encoder(shared.value)
        end = encoder.n_vocab
        segments: list[tuple[object, int, np.ndarray]] = []
        held, owner_type = 0, None

        def packed() -> Iterator[pa.RecordBatch]:
            kinds = [pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(owner_type), pa.list_(pa.int32())]
            for matrix in _matrices(segments, size, rows, end):
                yield pa.RecordBatch.from_arrays([pa.array([matrix[n]], kind) for n, kind in zip(names, kinds, strict=True)], names)
            segments.clear()

        for batch in batches:
            owner_type = batch.schema.field("id").type
            for owner, text in zip(batch.column(0), batch.column(1), strict=True):
                parts = [encoder.encode_to_numpy(part) for part in chunks(text.as_py(), CHUNK_CHARACTERS)]
                ids = np.concatenate([*parts, [end]]).astype(np.uint32)
                segments += [(owner.as_py(), at, ids[at : at + size]) for at in range(0, len(ids), size)]
                held += len(ids)
                if held >= PACK_TOKENS:
                    yield from packed()
                    held = 0
        if segments:
            yield from packed()

    return rows_in.mapInArrow(
        run,
        f"n_rows int, token_ids binary, positions binary, cu_seqlens array<int>, segment_ids array<{id_type}>, segment_starts array<int>",
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as packed sequences of 2,048 token ids."""
    return pack_tokens(spark.read.parquet(f"{folder}/documents.parquet"), f"{vocabulary_folder()}/byte_bpe_50k.tiktoken")
