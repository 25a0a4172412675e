"""Exact nearest vectors by integer inner product, skipping blocks that cannot hold any.

Vectors are laid out by id in blocks. For every block the index keeps the
largest and smallest value of each component; summed against a query they
bound the score of all vectors in the block. A query goes through the blocks
from the highest bound down and stops when the bound is below its k-th score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.llm.staging import staged

SCALE = 1024
NEIGHBOURS = 10
BLOCK_VECTORS = 128
#: Vectors that a task holds at a time. Every query is sent once for each such segment.
SEGMENT_VECTORS = 1 << 17
#: Queries that a task compares with the blocks at a time.
QUERY_VECTORS = 1 << 10


def quantised(rows: DataFrame, id_column: str, vector_column: str, scale: int = SCALE) -> DataFrame:
    """(id, vector) with each component x as floor(scale * x); vectors that are null or hold a null, NaN or infinity are left out."""
    values = F.transform(F.col(vector_column).cast("array<double>"), lambda x: F.floor(x * scale))
    usable = F.forall(F.col(vector_column).cast("array<double>"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(usable & F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), values.alias("vector"))


def _matrix(column: pa.Array, width: int, kind: type) -> np.ndarray:
    """One row for each vector, shorter ones filled up with zeros."""
    lengths = column.value_lengths().to_numpy()
    out = np.zeros((len(column), width), kind)
    out[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return out


class Segment:
    """Part of the vectors, in blocks by id, with the largest and smallest value of each component in every block."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.starts = np.arange(0, len(ids), BLOCK_VECTORS)
        self.most = np.maximum.reduceat(self.vectors, self.starts).astype(float)
        self.least = np.minimum.reduceat(self.vectors, self.starts).astype(float)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and block a score that none of the block's vectors exceeds."""
        wanted = queries.astype(float)
        bounds = np.maximum(wanted, 0) @ self.most.T + np.minimum(wanted, 0) @ self.least.T
        if queries.dtype == float:
            return bounds
        largest = np.maximum(abs(self.most), abs(self.least))
        return bounds + abs(wanted) @ largest.T * (len(largest.T) + 4) * 2.0**-52  # what rounding can take away

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the scores and ids of its k best vectors here, without the query's own."""
        for query_id, query, bound in zip(query_ids, queries, self.bounds(queries), strict=True):
            scores, found = np.zeros(0, queries.dtype), np.zeros(0, np.int64)
            blocks = np.argsort(-bound, kind="stable")
            for at in range(0, len(blocks), 4):
                if len(scores) >= k and bound[blocks[at]] < scores[-1]:
                    break
                rows = (self.starts[blocks[at : at + 4], None] + np.arange(BLOCK_VECTORS)).ravel()
                rows = rows[rows < len(self.ids)]
                new = self.vectors[rows] @ query
                if len(scores) >= k:
                    rows, new = rows[new >= scores[-1]], new[new >= scores[-1]]
                own = self.ids[rows] != query_id
                scores, found = np.append(scores, new[own]), np.append(found, self.ids[rows[own]])
                top = np.lexsort((found, -scores))[:k]
                scores, found = scores[top], found[top]
            yield scores, found


def _search_segments(batches: Iterator[pa.RecordBatch], width: int, kind: type, k: int) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by segment, its vectors before the queries: only one segment is held at a time."""
    number, held, segment = -1, [], None
    for batch in batches:
        part, asks = batch.column("segment").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
        cuts = np.flatnonzero((part[1:] != part[:-1]) | (asks[1:] != asks[:-1])) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows], strict=True):
            if a == b:
                continue
            if part[a] != number:
                number, held, segment = part[a], [], None
            if not asks[a]:
                held.append((batch.column("id")[a:b].to_numpy(), _matrix(batch.column("vector")[a:b], width, kind)))
                continue
            if segment is None and held:
                segment = Segment(np.concatenate([i for i, _ in held]), np.concatenate([v for _, v in held]))
                held = []
            for at in range(a, b if segment else a, QUERY_VECTORS):
                some = batch.slice(at, min(b - at, QUERY_VECTORS))
                ids = some.column("id").to_numpy()
                best = list(segment.search(ids, _matrix(some.column("vector"), width, kind), k))
                columns = [np.repeat(ids, [len(s) for s, _ in best]), np.concatenate([i for _, i in best])]
                scores = np.concatenate([s for s, _ in best]).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, scores)], ["query_id", "vec_id", "score"])


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, segment_vectors: int = SEGMENT_VECTORS) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its k highest inner products with the other vectors.

    vectors: (id, vector) with whole numbers; queries are the rows where
    is_query holds for the id. Equal scores go to the smaller id first. A
    query with fewer than k other vectors gets them all. Vectors of different
    lengths are compared as if filled up with zeros. Scores are exact as long
    as they fit a long. Rows repeated with the same id all take part, except
    against a query of that id. A query repeated with the same vector is one;
    with other vectors, their best scores go together.

    The vectors are dealt into segments of about segment_vectors, a block of
    neighbouring rows at a time, and every query is sent to each segment.
    """
    # The row numbers are written down, so that they are the same each time the rows are read.
    rows = staged(vectors.select("id", "vector", F.monotonically_increasing_id().alias("row")), "vectors")
    largest = F.greatest(F.array_max("vector").cast("double"), -F.array_min("vector").cast("double"))
    n, width, peak = rows.agg(F.count("*"), F.max(F.size("vector")), F.max(largest)).first()
    width, peak = width or 0, peak or 0.0
    kind = float if width * peak * peak < 2**53 else np.int64  # float is many times faster, and exact up to there
    blocks = -(-n // BLOCK_VECTORS)
    segments = max(1, -(-n // segment_vectors), min(blocks, rows.sparkSession.sparkContext.defaultParallelism))
    block = F.floor(F.col("row") / BLOCK_VECTORS)
    held = rows.select(F.pmod(F.xxhash64(block), F.lit(segments)).alias("segment"), F.lit(False).alias("asks"), "id", "vector")
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(segments - 1).cast("long"))).alias("segment")
    asked = rows.where(is_query).select("id", "vector").distinct().select(every, F.lit(True).alias("asks"), "id", "vector")
    met = held.unionByName(asked).repartition("segment").sortWithinPartitions("segment", "asks")
    found = met.mapInArrow(partial(_search_segments, width=width, kind=kind, k=k), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth embedding."""
    vectors = quantised(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")
    return nearest(vectors, F.col("id") % 100 == 0)
