"""Exact nearest vectors by inner product, merging sorted lists without random access.

The dimensions are split into a few segments, and each segment ranks all vectors of a block
by its part of the inner product. The ranked lists are read from the top in step. A vector
met so far has a lower and an upper score bound: its known parts plus the least, or the
last read, value of each list where it is still to come. Reading stops once a vector not
met anywhere can't reach the k-th best lower bound. The few vectors whose upper bound does
reach it then get their full scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = 4
BLOCK_ROWS = 8192
BLOCK_QUERIES = 1024
FOUND = "query_id long, vec_id long, score long"


def merge_lists(parts: np.ndarray, top: int) -> np.ndarray:
    """Positions that may be among the ``top`` highest column sums of ``parts``, a row for each list."""
    lists, size = parts.shape
    order = np.argsort(-parts, axis=1)
    met, known = np.zeros(size, dtype=np.uint8), np.zeros(size)
    least = parts[np.arange(lists), order[:, -1]]
    open_lists = ((np.arange(1 << lists)[:, None] >> np.arange(lists)) & 1) == 0
    low, high = 0, max(top, size // 16)
    while True:
        for row in range(lists):
            read = order[row, low:high]
            known[read] += parts[row, read]
            met[read] |= 1 << row
        last = parts[np.arange(lists), order[:, min(high, size) - 1]]
        seen = np.flatnonzero(met)
        lower = known[seen] + (open_lists @ least)[met[seen]]
        if len(seen) >= top:
            enough = np.partition(lower, len(seen) - top)[len(seen) - top]
            if high >= size or last.sum() < enough:
                return seen[known[seen] + (open_lists @ last)[met[seen]] >= enough]
        elif high >= size:
            return seen
        low, high = high, high + max(1, size // 16)


def _searcher(top: int) -> Callable:
    def search(table: pa.Table) -> pa.Table:
        asked = table["is_query"].to_numpy()
        ids = table["vec_id"].to_numpy()
        values = table["vector"].combine_chunks()
        vectors = values.flatten().to_numpy().reshape(len(ids), -1)
        rows, row_ids = vectors[~asked], ids[~asked]
        found = ([], [], [])
        exact = rows.astype(np.float64)
        edges = np.linspace(0, vectors.shape[1], min(SEGMENTS, max(1, vectors.shape[1])) + 1).astype(int)
        queries, query_ids = vectors[asked], ids[asked]
        for low in range(0, len(queries) if len(rows) else 0, 32):
            some = queries[low:low + 32]
            parts = np.stack([some[:, a:b].astype(np.float64) @ exact[:, a:b].T for a, b in zip(edges, edges[1:])], axis=1)
            for query, query_id, lists in zip(some, query_ids[low:low + 32].tolist(), parts):
                likely = merge_lists(lists, top + 1)  # the query itself may be among them
                likely = likely[row_ids[likely] != query_id]
                scores = rows[likely] @ query
                best = np.lexsort((row_ids[likely], -scores))[:top]
                found[0].extend([query_id] * len(best))
                found[1].extend(row_ids[likely][best].tolist())
                found[2].extend(scores[best].tolist())
        return pa.table([pa.array(column, pa.int64()) for column in found], names=["query_id", "vec_id", "score"])
    return search


def nearest_vectors(vectors: DataFrame, queries: DataFrame, top: int = 5, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """The ``top`` highest inner products of each query vector with all other vectors.

    Vectors hold whole numbers. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller id, and a query with fewer others has fewer rows. A
    query is not compared with rows of its own id. Rows with a NULL id, a NULL vector or
    NULL components take no part; rows that repeat an id count once, by their smallest
    vector. Vectors of different lengths are not compared.

    Rows and queries are dealt into blocks of fixed size, and each pair of blocks is one
    group. Only the best of each block go on to the final ranking.
    """
    def clean(frame: DataFrame) -> DataFrame:
        return (frame.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<long>").alias("vector"))
                .where("vec_id is not null and vector is not null and not exists(vector, x -> x is null)")
                .groupBy("vec_id").agg(F.min("vector").alias("vector")).withColumn("size", F.size("vector")))
    rows, asked = clean(vectors), clean(queries)
    blocks = math.ceil(vectors.count() / BLOCK_ROWS) or 1
    parts = math.ceil(queries.count() / BLOCK_QUERIES) or 1

    def dealt(frame: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return (frame.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_count - 1).cast("long")))))
    both = (dealt(rows, "block", blocks, "part", parts).withColumn("is_query", F.lit(False))
            .unionByName(dealt(asked, "part", parts, "block", blocks).withColumn("is_query", F.lit(True))))
    found = both.groupBy("block", "part", "size").applyInArrow(_searcher(top), FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("query_id", "rank", "vec_id", "score"))
