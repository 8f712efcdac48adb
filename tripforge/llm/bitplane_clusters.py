"""Cluster vectors of whole numbers around centroids by popcounts of bit planes.

The components of a vector become whole numbers in two's complement, and each of
their bits a plane: one 64-bit word that holds this bit of all 64 components.
The product of two vectors is the sum, over all pairs of their planes, of the
planes' weights times the number of bits that both have set.  Products, and so
squared distances, are exact, and a stored vector takes 8 bytes a plane.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripforge.llm.scratch import Scratch

COMPONENTS = 64
SCALE = 64
CLUSTERS, ROUNDS = 16, 3
#: Components from 2 ** 26 on are left out, as squared distances between them may not fit in a long.
LARGEST = 1 << 26


def _weights(planes: int) -> np.ndarray:
    """What a set bit of each plane stands for; the last plane holds the sign."""
    weights = np.int64(1) << np.arange(planes, dtype=np.int64)
    weights[-1] = -weights[-1]
    return weights


def to_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """The bit planes of each row of 64 whole numbers."""
    bits = (values[:, None, :] >> np.arange(planes)[:, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=2, bitorder="little").view("<u8")[:, :, 0]


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The whole numbers that ``to_planes`` packed."""
    bits = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8).reshape(*planes.shape, 8), axis=2, bitorder="little")
    return np.einsum("npc,p->nc", bits, _weights(planes.shape[1]))


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The exact scalar product of every row of ``left`` with every row of ``right``, all as planes."""
    total = np.zeros((len(left), len(right)), np.int64)
    for i, a in enumerate(_weights(left.shape[1])):
        for j, b in enumerate(_weights(right.shape[1])):
            total += a * b * np.bitwise_count(left[:, i, None] & right[None, :, j]).astype(np.int64)
    return total


def nearest_centroid(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector, the smaller one on ties, and the squared distance."""
    # The nearest centroid has the smallest |c|^2 - 2xc; what |x|^2 adds is the same for all.
    partial = np.einsum("ii->i", products(centroids, centroids)) - 2 * products(vectors, centroids)
    cluster = partial.argmin(axis=1)
    weights = _weights(vectors.shape[1])
    own = sum(a * b * np.bitwise_count(vectors[:, i] & vectors[:, j]).astype(np.int64)
              for i, a in enumerate(weights) for j, b in enumerate(weights))
    return cluster, partial[np.arange(len(vectors)), cluster] + own


def _plane_rows(batch: pa.RecordBatch, planes: int) -> np.ndarray:
    return batch.column("planes").flatten().to_numpy().view(np.uint64).reshape(-1, planes)


Batches = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def _pack(planes: int) -> Batches:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = to_planes(batch.column("components").flatten().to_numpy().reshape(-1, COMPONENTS), planes)
            ends = np.arange(0, packed.size + 1, planes, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(ends, packed.ravel().view(np.int64))], ["id", "planes"])
    return run


def _add_up(centroids: np.ndarray) -> Batches:
    """One row a cluster and task: its vectors and the sum of each component."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), COMPONENTS), np.int64)
        for batch in batches:
            vectors = _plane_rows(batch, centroids.shape[1])
            cluster = nearest_centroid(vectors, centroids)[0]
            rows += np.bincount(cluster, minlength=len(rows))
            np.add.at(sums, cluster, from_planes(vectors))
        some = np.flatnonzero(rows)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(rows[some]), pa.array(sums[some].tolist(), pa.list_(pa.int64()))],
                                         ["cluster", "rows", "sums"])
    return run


def _assign(centroids: np.ndarray) -> Batches:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest_centroid(_plane_rows(batch, centroids.shape[1]), centroids)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])
    return run


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Assign every vector to one of ``clusters`` centroids, moved ``rounds`` times.

    ``vectors`` has ``id`` and ``embedding``.  Components x count as
    ``floor(scale * x)``.  The first centroids are the vectors whose
    ``seed:id`` has the smallest SHA-256; with fewer vectors there are fewer.
    A centroid moves to the rounded-down mean of its vectors, one without
    vectors stays.  Ties go to the smaller number.

    Vectors that are null, do not have 64 components, or hold null, non-finite
    or very large components (from ``LARGEST`` on) are left out.  Rows that
    repeat an id count one by one; a row without an id is never a first
    centroid.

    Returns the assignments (``id``, ``cluster``, ``distance``: squared) and
    one row for each cluster that has vectors (``cluster``, ``centroid``,
    ``size``, ``inertia``: its distances' sum, null beyond a long).
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "bitplane-clusters")
    kind = vectors.schema["id"].dataType.simpleString()
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.lit(float(scale)) * x)
    usable = (F.size("embedding") == COMPONENTS) & F.forall("scaled", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    whole = (vectors.select("id", "embedding", scaled.alias("scaled")).where(usable)
             .select("id", F.transform("scaled", lambda x: F.floor(x)).alias("components")))
    largest = whole.agg(F.max(F.greatest(F.array_max("components"), -F.array_min("components")))).first()[0]
    planes = int(largest or 0).bit_length() + 1
    packed = scratch.keep(whole.mapInArrow(_pack(planes), f"id {kind}, planes array<long>"))

    first = (packed.where("id is not null").orderBy(F.sha2(F.concat_ws(":", F.lit(seed), "id"), 256), "planes")
             .limit(clusters).select("planes").collect())
    if not first:
        return (packed.selectExpr("id", "0 as cluster", "0L as distance").limit(0),
                spark.createDataFrame([], "cluster int, centroid array<long>, size long, inertia long"))
    centroids = np.array([row.planes for row in first], np.int64).view(np.uint64)
    for _ in range(rounds):
        parts = packed.mapInArrow(_add_up(centroids), "cluster int, rows long, sums array<long>")
        # One row for each cluster and component, so at most clusters * 64.
        sums = (parts.select("cluster", "rows", F.posexplode("sums").alias("at", "part")).groupBy("cluster", "at")
                .agg(F.sum("rows").alias("rows"), F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect())
        values = from_planes(centroids)
        for row in sums:
            values[row.cluster, row.at] = int(row.total) // row.rows
        centroids = to_planes(values, planes)

    assigned = scratch.keep(packed.mapInArrow(_assign(centroids), f"id {kind}, cluster int, distance long"))
    places = spark.createDataFrame([(k, row) for k, row in enumerate(from_planes(centroids).tolist())], "cluster int, centroid array<long>")
    totals = assigned.groupBy("cluster").agg(F.count("*").alias("size"), F.try_sum("distance").alias("inertia"))
    return assigned, totals.join(F.broadcast(places), "cluster").select("cluster", "centroid", "size", "inertia")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with how tight the cluster and the whole clustering are."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), "embedding")
    assigned, clusters = cluster_vectors(vectors)
    # All clusters are a handful of rows, so one window may hold them.
    clusters = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), F.try_sum("inertia").over(Window.partitionBy()).alias("inertia"),
                               F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return (assigned.join(F.broadcast(clusters), "cluster")
            .select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
