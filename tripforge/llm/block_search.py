"""Nearest neighbours by a block matrix join of int8 product tiles.

Each vector is rounded to int8 with its own scale.  The product of two rounded
blocks gives every inner product of the tile up to an error that the lengths of
the rounding residues bound.  Pairs whose upper limit reaches the query's k-th
best lower limit survive and are computed anew from the original vectors, so no
neighbour is missed.  Heaps of k entries merge the tiles of a query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm.scratch import Scratch
from tripforge.llm.vector_tiles import best_per_query, compare_tiles

NEIGHBOURS = 20
QUERY_STEP = 20


def _rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 values as floats, their scale, the rounded vectors' lengths and the residues' lengths."""
    scale = np.abs(vectors).max(axis=1, initial=0) / 127
    small = np.rint(vectors / np.where(scale > 0, scale, 1)[:, None]).astype(np.int8)
    back = small * scale[:, None]
    # Whole sums below 2 ** 24 are exact in single precision.
    kind = np.float32 if vectors.shape[1] * 127 ** 2 < 1 << 24 else np.float64
    return small.astype(kind), scale, np.linalg.norm(back, axis=1), np.linalg.norm(vectors - back, axis=1)


def _search(k: int):
    def kernel(query_ids, queries, ids, vectors):
        used, asked = vectors.any(axis=1), queries.any(axis=1)
        query_ids, queries, ids, vectors = query_ids[asked], queries[asked], ids[used], vectors[used]
        if not len(ids) or not len(query_ids):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        a, a_scale, a_length, a_rest = _rounded(queries)
        b, b_scale, b_length, b_rest = _rounded(vectors)
        near = (a @ b.T) * a_scale[:, None] * b_scale
        near[query_ids[:, None] == ids] = -np.inf
        error = a_length[:, None] * b_rest + a_rest[:, None] * (b_length + b_rest)
        error += 1e-9 * (a_length + a_rest)[:, None] * (b_length + b_rest)
        place = max(len(ids) - k, 0)
        certain = np.partition(near - error, place, axis=1)[:, place]
        query, member = np.nonzero((near + error >= certain[:, None]) & np.isfinite(near))
        exact = np.einsum("ij,ij->i", queries[query], vectors[member])
        return best_per_query(query_ids[query], ids[member], exact, k)
    return kernel


def _merge(k: int):
    """Keep a heap of the ``k`` best for each query of rows that arrive query by query."""
    def ranked(query: int, heap: list) -> pa.RecordBatch:
        best = sorted(heap, reverse=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([query] * len(best), pa.int64()), pa.array(range(1, len(best) + 1), pa.int32()),
             pa.array([-i for _, i in best], pa.int64()), pa.array([s for s, _ in best], pa.float64())],
            ["query_id", "rank", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, heap = None, []
        for batch in batches:
            for query, i, score in zip(*(batch.column(c).to_pylist() for c in ("query_id", "id", "score"))):
                if query != current:
                    if heap:
                        yield ranked(current, heap)
                    current, heap = query, []
                if len(heap) < k:
                    heapq.heappush(heap, (score, -i))
                else:
                    heapq.heappushpop(heap, (score, -i))
        if heap:
            yield ranked(current, heap)
    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query vector.

    ``vectors`` has ``id`` and ``embedding``; ``is_query`` is a condition on
    ``id``.  Every other row is a candidate; a query with fewer candidates gets
    them all, ties go to smaller ids.  Scores are computed in double precision.
    Rows without an id or a vector, zero vectors and vectors with null or
    non-finite components take no part; shorter vectors are filled up with
    zeros, and of rows that repeat an id one counts.  Returns ``query_id``,
    ``rank`` from 1, ``id`` and ``score``.
    """
    found = compare_tiles(vectors, is_query, _search(k), "double", Scratch(vectors.sparkSession, "block-search"))
    return (found.repartition("query_id").sortWithinPartitions("query_id")
            .mapInArrow(_merge(k), "query_id long, rank int, id long, score double"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth embedding the 20 others with the largest inner product."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), "embedding")
    return nearest(vectors, F.col("id") % QUERY_STEP == 0).withColumnRenamed("id", "vec_id")
