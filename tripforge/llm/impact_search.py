"""Exact top-k search by inner product over an impact-ordered index.

Components become integers, and every non-zero component is a posting whose
impact is its size.  A block of vectors keeps its postings in segments of equal
quantised impact.  A search adds the segments to the scores from the highest
impact down.  What a vector still has to come is bounded by the length of its
unread part, so each score has a lower and an upper limit; once few vectors can
still reach a query's k best, reading stops and just those are scored exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripforge.llm.scratch import Scratch
from tripforge.llm.vector_tiles import best_per_query, compare_tiles

SCALE = 256
SEGMENT_IMPACT = 16
QUERY_STEP = 50


def _segments(values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Postings (vector, dimension, value) by descending quantised impact."""
    row, dimension = np.nonzero(values)
    value = values[row, dimension]
    level = np.abs(value) // SEGMENT_IMPACT
    order = np.argsort(-level, kind="stable")
    cuts = np.flatnonzero(np.diff(level[order])) + 1
    return [(row[part], dimension[part], value[part]) for part in np.split(order, cuts) if len(part)]


def _search(k: int):
    def kernel(query_ids, queries, ids, vectors):
        queries, vectors = np.floor(SCALE * queries), np.floor(SCALE * vectors)
        scores = np.zeros((len(queries), len(vectors)))
        scores[query_ids[:, None] == ids] = -np.inf
        unread = (vectors ** 2).sum(axis=1)
        lengths = np.sqrt((queries ** 2).sum(axis=1))
        place = max(len(ids) - k, 0)
        possible = np.isfinite(scores)
        for row, dimension, value in _segments(vectors):
            segment = np.zeros_like(vectors)
            segment[row, dimension] = value
            scores += queries @ segment.T
            unread = unread - (segment ** 2).sum(axis=1)
            limit = lengths[:, None] * np.sqrt(np.maximum(unread, 0)) + 1e-6
            certain = np.partition(scores - limit, place, axis=1)[:, place]
            possible = scores + limit >= certain[:, None]
            if possible.sum() <= 4 * k * len(queries):
                break
        query, member = np.nonzero(possible & np.isfinite(scores))
        exact = np.einsum("ij,ij->i", queries[query], vectors[member])
        return best_per_query(query_ids[query], ids[member], exact.astype(np.int64), k)
    return kernel


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` highest integer inner products of each query vector.

    ``vectors`` has ``id`` and ``embedding``; ``is_query`` is a condition on
    ``id``.  Components x count as ``floor(256 * x)``.  Every other row is a
    candidate; a query with fewer candidates gets them all, ties go to smaller
    ids.  Rows without an id or a vector, and vectors with null or non-finite
    components, take no part; shorter vectors are filled up with zeros, and of
    rows that repeat an id one counts.  Scores have to fit in a long.
    Returns ``query_id``, ``rank`` from 1, ``id`` and ``score``.
    """
    found = compare_tiles(vectors, is_query, _search(k), "long", Scratch(vectors.sparkSession, "impact-search"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding the five others with the highest integer inner product."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), "embedding")
    return top_k(vectors, F.col("id") % QUERY_STEP == 0, 5).withColumnRenamed("id", "vec_id")
