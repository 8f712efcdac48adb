"""Deal records into shards of nearly equal bytes with sampled splitters.

Records are ordered by a key of their text and id.  A sample, in which a record
weighs as much as its size, gives the quantiles at which the key space is cut
into ranges; ranges that turn out overfull are sampled and cut again.  Exact
sums of the ranges and running sums inside them then place each record, so the
sample decides how the work is spread, not what comes out.

The key starts with the text's hash, so equal texts lie together, and ends with
the id's hash, so that even a text that fills many shards can be cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripforge.llm.scratch import Scratch

SHARDS = 16
SAMPLES_PER_RANGE = 32
ROWS_PER_RANGE = 100_000
MIN_RANGES, MAX_RANGES = 64, 8192
#: A group of equal texts up to this part of a shard is not cut at a shard's border.
WHOLE_GROUP = 1 / 20


def _splitters(records: DataFrame, ranges: int) -> list[int]:
    """Keys that cut ``records`` into ranges of about equal size, from a bounded weighted sample."""
    # The smallest exponential arrival times, at rates equal to the sizes, are such a sample.
    uniform = (F.shiftrightunsigned(F.xxhash64("key", "id", F.lit(7)), 11).cast("double") + 0.5) / F.lit(float(1 << 53))
    sample = records.select("key", (-F.log(uniform) / F.col("size")).alias("arrival")).orderBy("arrival").limit(ranges * SAMPLES_PER_RANGE)
    keys = np.sort(np.array([r.key for r in sample.collect()], dtype=np.int64))
    return [int(k) for k in keys[np.arange(1, ranges) * len(keys) // ranges]] if len(keys) else []


def _to_range(records: DataFrame, splitters: list[int]) -> DataFrame:
    cuts = np.array(splitters, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = np.searchsorted(cuts, batch.column("key").to_numpy(), side="right")
            yield batch.append_column("range", pa.array(place, pa.int32()))
    return records.mapInArrow(run, f"{', '.join(f'{c} {t}' for c, t in records.dtypes)}, range int")


def even_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Assign every row of ``docs`` (``id`` and ``text``; other columns are ignored) to a shard.

    A row's size is the number of UTF-8 bytes of its text plus one; a null text
    has none.  Shards are contiguous in the key order and differ by little more
    than one record or one small group of equal texts; larger groups are cut.
    Repeated rows each get a place; an empty table gives an empty result.
    Returns ``id``, ``size``, ``text_crc32``, ``shard`` from 0 and ``slot``, the
    row's place in its shard from 0 without gaps.
    """
    scratch = Scratch(docs.sparkSession, "sharding")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    low = F.lit((1 << 20) - 1)
    records = scratch.keep(docs.select(
        F.col("id").cast("long").alias("id"), (F.octet_length(text).cast("long") + 1).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).bitwiseAND(F.bitwise_not(low).cast("long")).bitwiseOR(F.xxhash64("id").bitwiseAND(low)).alias("key")))
    rows, total = records.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = min(max(rows // ROWS_PER_RANGE, MIN_RANGES), MAX_RANGES)

    splitters = _splitters(records, ranges)
    while True:
        placed = _to_range(records, splitters)
        full = placed.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.countDistinct("key").alias("keys")).collect()
        overfull = [r for r in full if r.bytes > 4 * total / ranges and r["keys"] > 1]
        more = {k for r in overfull for k in _splitters(placed.where(F.col("range") == r["range"]), 2 + int(r.bytes * ranges // total))}
        if more <= set(splitters):
            break
        splitters = sorted({*splitters, *more})

    before, so_far = [], 0
    for r in sorted(full, key=lambda r: r["range"]):
        before.append((r["range"], so_far))
        so_far += r.bytes
    starts = docs.sparkSession.createDataFrame(before, "range int, before long")
    order = Window.partitionBy("range").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, 0)
    placed = scratch.keep(placed.join(F.broadcast(starts), "range").withColumn("end", F.col("before") + F.sum("size").over(order)).drop("before"))

    # Small groups of equal texts that lie across a border go to the side of their middle.
    def shard_at(position) -> F.Column:
        return F.least(F.floor(position * shards / F.lit(float(max(total, 1)))), F.lit(shards - 1)).cast("int")

    placed = placed.withColumns({"shard": shard_at(F.col("end") - F.col("size") / 2), "group": F.shiftright("key", 20)})
    borders = placed.groupBy("shard").agg(F.min_by("group", "end").alias("group")).select("group").distinct()
    groups = placed.join(F.broadcast(borders), "group").groupBy("group").agg(
        F.min(F.col("end") - F.col("size")).alias("from"), F.max("end").alias("to"))
    groups = groups.where(F.col("to") - F.col("from") <= total / shards * WHOLE_GROUP)
    moved = groups.select("group", shard_at((F.col("from") + F.col("to")) / 2).alias("together"))
    placed = scratch.keep(placed.join(F.broadcast(moved), "group", "left").withColumn("shard", F.coalesce("together", "shard")).drop("together", "group"))

    counts = placed.groupBy("shard", "range").count()
    offsets = counts.withColumn("offset", F.sum("count").over(Window.partitionBy("shard").orderBy("range")) - F.col("count")).drop("count")
    place = F.row_number().over(Window.partitionBy("shard", "range").orderBy("key", "id", "end"))
    return placed.withColumn("place", place).join(F.broadcast(offsets), ["shard", "range"]).select(
        "id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write ``docs`` (with ``id`` and ``text``) as one folder per shard, ``shard=0`` and so on."""
    places = even_shards(docs, shards).select("id", "shard").distinct()
    docs.join(places, "id").repartition("shard", F.pmod(F.xxhash64("id"), F.lit(64))).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, by equal bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    return even_shards(docs).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
