"""Compare a stated set of query vectors with all vectors, tile by tile.

Vectors and queries are dealt into blocks of bounded size, and each pair of
blocks is one independent task group.  A kernel returns the best candidates of
each query within the tile; the caller merges them.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripforge.llm.scratch import Scratch

BLOCK_VECTORS = 8192
BLOCK_QUERIES = 256

#: (query ids, query matrix, candidate ids, candidate matrix) -> (query ids, candidate ids, scores)
Kernel = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite components, one per id.

    Of rows that repeat an id the one with the smallest vector counts.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return (vectors.select(F.col("id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.col("id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .groupBy("id").agg(F.min("embedding").alias("embedding")))


def _matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors; missing trailing components are 0."""
    ids = table.column("id").to_numpy()
    vectors = table.column("embedding").combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(ids), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    return ids[order], out[order]


def best_per_query(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` highest scores, ties to smaller ids."""
    order = np.lexsort((ids, -scores, queries))
    queries, ids, scores = queries[order], ids[order], scores[order]
    place = np.arange(len(queries)) - np.searchsorted(queries, queries)
    return queries[place < k], ids[place < k], scores[place < k]


def compare_tiles(vectors: DataFrame, is_query: Column, kernel: Kernel, score_type: str, scratch: Scratch) -> DataFrame:
    """Run ``kernel`` on every pair of a query block and a vector block."""
    vectors = scratch.keep(usable_vectors(vectors))
    rows, queries, width = vectors.agg(F.count("*"), F.count_if(is_query), F.max(F.size("embedding"))).first()
    blocks, query_blocks = -(-rows // BLOCK_VECTORS) or 1, -(-queries // BLOCK_QUERIES) or 1

    def deal(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64)] * 3
        if len(left) and len(right):
            found = kernel(*_matrix(left, width), *_matrix(right, width))
        return pa.table([pa.array(x, t) for x, t in zip(found, types)], names=["query_id", "id", "score"])

    types = [pa.int64(), pa.int64(), pa.int64() if score_type == "long" else pa.float64()]
    asked = vectors.where(is_query).withColumn("query_block", deal(query_blocks)).withColumn("block", every(blocks))
    given = vectors.withColumn("block", deal(blocks)).withColumn("query_block", every(query_blocks))
    return (asked.groupBy("block", "query_block").cogroup(given.groupBy("block", "query_block"))
            .applyInArrow(tile, f"query_id long, id long, score {score_type}"))
