"""Exact top-k inner products with an impact-ordered, score-at-a-time index.

Vectors are turned into integers, and every non-zero component is a posting: the vector
under its dimension. In a block of vectors the postings are cut into segments by the
quantised size of the component, its impact. Segments are processed from the highest impact
down for all queries of a block at once, and add to the scores so far.

What the lower impacts can still add to a score is at most the length of the query times
the length of the vector's unprocessed part. With these bounds, a block stops once few
vectors of it can still be among the k best of its queries; those are scored exactly.

Vectors and queries are dealt into blocks, and each block of queries meets each block of
vectors in a task of its own. Only the k best of each meeting go on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.tables import stored


def integer_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and ``vector``, the components floor(scale * x) as little-endian 64-bit integers.

    Leaves out vectors that are NULL or hold a NULL, infinite or NaN component.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for vec_id, vector in zip(batch.column("vec_id").to_pylist(), batch.column("embedding")):
                if vec_id is None or not vector.is_valid or vector.values.null_count:
                    continue
                values = np.floor(scale * vector.values.to_numpy(zero_copy_only=False).astype(np.float64))
                if np.isfinite(values).all():
                    ids.append(vec_id)
                    found.append(values.astype("<i8").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["vec_id", "vector"])

    return vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), "embedding").mapInArrow(convert, "vec_id bigint, vector binary")


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    out = np.zeros((len(column), width), np.int64)
    for row, value in enumerate(column.to_pylist()):
        out[row, : len(value) // 8] = np.frombuffer(value, "<i8")
    return out


def _possible(vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
    """Which vectors (rows) can be among the k best of which queries (columns).

    ``own`` marks a query's own vector, which takes no part.
    """
    size = np.abs(vectors)
    top = max(1, int(size.max(initial=1)))
    # Impacts: components above 1/2, 1/4, 1/8 and 1/16 of the largest, and the rest.
    floors = [top >> shift for shift in range(1, 5)] + [0]
    scores = np.zeros((len(vectors), len(queries)))
    reach = np.sqrt((queries.astype(np.float64) ** 2).sum(1))
    weights = queries.T.astype(np.float64)
    ceiling = top
    for low in floors:
        segment = (size > low) & (size <= ceiling)
        for dimension in np.flatnonzero(segment.any(0)):
            postings = np.flatnonzero(segment[:, dimension])
            scores[postings] += np.multiply.outer(vectors[postings, dimension].astype(np.float64), weights[dimension])
        ceiling = low
        rest = np.sqrt((np.where(size <= low, vectors, 0).astype(np.float64) ** 2).sum(1))
        slack = np.multiply.outer(rest, reach) * (1 + 1e-9) + np.abs(scores).max(initial=0) * 1e-9
        least = np.where(own, -np.inf, scores - slack)
        if len(vectors) > k:
            kth = np.partition(least, len(vectors) - k, axis=0)[len(vectors) - k]
            possible = ~own & (scores + slack >= kth)
        else:
            possible = ~own
        if possible.mean() <= 0.02:
            break
    return possible


def top_inner_products(
    vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, block: int = 8192, query_block: int = 512
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Queries are the rows of ``vectors`` (vec_id, embedding) for which ``is_query`` holds;
    each is compared with all rows but its own. Components count as floor(scale * x).
    Returns query_id, rank (from 1), vec_id and score; equal scores go to the smaller
    vec_id, and a query with fewer than ``k`` other vectors returns them all.

    Vectors that are NULL or hold NULL or non-finite components take no part. A shorter
    vector counts as if filled up with zeros. Of the rows that repeat a vec_id one is kept,
    the smallest by its bytes.
    """
    whole = integer_vectors(vectors.select("vec_id", "embedding"), scale).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    whole = stored(whole, "vectors")
    asked = whole.where(is_query)
    n, m = whole.count(), asked.count()
    blocks, query_blocks = max(1, math.ceil(n / block)), max(1, math.ceil(m / query_block))
    dealt = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = whole.withColumn("block", dealt(blocks)).withColumn("query_block", every(query_blocks))
    right = asked.withColumn("query_block", dealt(query_blocks)).withColumn("block", every(blocks))

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if candidates.num_rows and queries.num_rows:
            width = max(pc.max(pc.binary_length(t["vector"])).as_py() for t in (candidates, queries)) // 8
            data, asked = _matrix(candidates["vector"], width), _matrix(queries["vector"], width)
            ids, query_ids = candidates["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            possible = _possible(data, asked, ids[:, None] == query_ids, k)
            best = []
            for column, query in enumerate(query_ids):
                rows = np.flatnonzero(possible[:, column])
                scores = data[rows] @ asked[column]
                order = np.lexsort((ids[rows], -scores))[:k]
                best.append((np.full(len(order), query), ids[rows][order], scores[order]))
            found = [np.concatenate(x) for x in zip(*best)]
        return pa.table([pa.array(x, pa.int64()) for x in found], ["query_id", "vec_id", "score"])

    keys = ("block", "query_block")
    met = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
