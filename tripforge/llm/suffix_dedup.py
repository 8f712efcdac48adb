"""Remove every byte window that an earlier document holds, exactly.

Suffixes are sorted only as deep as the window is long, digit by digit from the
front, and a bucket that holds suffixes of one document only is finished after
any digit.  What remains in one bucket at full depth are the repeated windows.

The first digit is 20 bytes, taken only at anchors: in each window the place
whose 20 bytes hash lowest.  Equal windows have equal anchors, so a window whose
anchor stands in one document only cannot repeat, and most of a corpus ends
there with one suffix in sixteen looked at.  The second digit is the rest; the
windows of one anchor are sorted by it together as far as they repeat together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripforge.llm.scratch import Scratch
from tripforge.llm.text_bytes import SubstringHash, byte_view, mix, slices, sorted_distinct
from tripforge.operators.joins import join_dimension

WINDOW, DIGIT = 50, 20
SLICE = 1 << 20
#: Windows in a block at most.
BLOCK = 64


def _sliding(values: np.ndarray, width: int, best) -> np.ndarray:
    """``best`` (a minimum or maximum) of each ``width`` values in a row, by the first one's place."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = best(values[:-step], values[step:])
        done += step
    return values


def _anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lowest first digit of each window, the places that are anchors, and the first digits there.

    A first digit is known by 48 bits of its hash, as it only sorts out what to compare.
    """
    if len(data) < WINDOW:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    places = np.arange(len(data) - DIGIT + 1)
    digits = SubstringHash(data)(places, places + DIGIT) >> np.uint64(16)
    span = WINDOW - DIGIT + 1
    lowest = _sliding(digits, span, np.minimum)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    inside = ends[: len(lowest)] - np.arange(len(lowest)) >= WINDOW
    padded = np.zeros(len(digits) + span - 1, np.uint64)
    padded[span - 1: span - 1 + len(lowest)] = np.where(inside, lowest, 0)
    chosen = np.flatnonzero(_sliding(padded, span, np.maximum) == digits)
    return lowest, chosen, digits[chosen]


def _first_digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different first digits at each text's anchors."""
    for batch in slices(batches, "text", SLICE):
        data, offsets = byte_view(batch.column("text"))
        _, chosen, digits = _anchors(data, offsets)
        digits, bounds = sorted_distinct(digits, np.searchsorted(chosen, offsets))
        owner = np.repeat(np.arange(len(batch)), np.diff(bounds))
        yield pa.RecordBatch.from_arrays([pa.array(digits.view(np.int64)), batch.column("id").take(pa.array(owner))], ["digit", "id"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows with the same shared anchor: the bytes that they cover, and where in the text these stand."""
    for batch in slices(batches, "text", SLICE):
        data, offsets = byte_view(batch.column("text"))
        counts = np.maximum(np.diff(offsets) - (WINDOW - 1), 0)
        if not counts.any():
            continue
        text = np.repeat(np.arange(len(batch)), counts)
        place = np.arange(len(text)) + np.repeat(offsets[:-1] - (np.cumsum(counts) - counts), counts)
        own = _anchors(data, offsets)[0][place]
        first = np.concatenate(([0], np.flatnonzero((own[1:] != own[:-1]) | (text[1:] != text[:-1])) + 1))
        # Texts that repeat themselves have long runs, which are cut.
        parts = (np.diff(np.append(first, len(own))) + BLOCK - 1) // BLOCK
        first = np.repeat(first - BLOCK * (np.cumsum(parts) - parts), parts) + BLOCK * np.arange(parts.sum())
        ends = place[first] + np.diff(np.append(first, len(own))) + WINDOW - 1
        # A text's number is mixed in, as each text has shared digits of its own.
        digits, number = batch.column("digits"), mix(np.arange(len(batch)))
        wanted = digits.flatten().to_numpy().view(np.uint64) ^ np.repeat(number, digits.value_lengths().to_numpy())
        shared = np.isin(own[first] ^ number[text[first]], wanted)
        first, ends = first[shared], ends[shared]
        raw, places = data.tobytes(), {}
        for n, (i, start, end) in enumerate(zip(text[first].tolist(), place[first].tolist(), ends.tolist())):
            places.setdefault((i, raw[start:end]), []).append(n)
        once = first[np.fromiter((same[0] for same in places.values()), np.int64, len(places))]
        bounds = np.cumsum([0, *map(len, places.values())], dtype=np.int32)
        every = first[np.fromiter(chain.from_iterable(places.values()), np.int64, len(first))]
        starts = (place[every] - offsets[text[every]]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(own[once].view(np.int64)), batch.column("id").take(pa.array(text[once])),
             pa.ListArray.from_arrays(pa.array(bounds), pa.array(starts)), pa.array([covered for _, covered in places], pa.binary())],
            ["digit", "id", "starts", "bytes"])


def _repeated(blocks: DataFrame) -> DataFrame:
    """The runs of windows that a smaller id holds too: ``id`` and ``run``, which is start * BLOCK + number - 1.

    A block that an earlier text holds as a whole repeats as a whole.  Only the
    first holders' blocks are compared window by window, and only where an
    anchor still stands in several texts.  All of it happens within the buckets
    of the first digit, so the blocks are shuffled once.
    """
    bucket = Window.partitionBy("digit")
    blocks = blocks.withColumn("known", F.col("id") > F.min("id").over(Window.partitionBy("digit", "bytes")))
    first = F.when(~F.col("known"), F.col("id"))
    blocks = blocks.withColumns({"low": F.min(first).over(bucket), "high": F.max(first).over(bucket)})
    count = F.octet_length("bytes") - (WINDOW - 1)
    whole = F.array(F.struct(F.lit(None).cast("long").alias("window"), F.lit(0).alias("at"), count.alias("n")))
    single = F.transform(F.sequence(F.lit(0), count - 1), lambda at: F.struct(
        F.xxhash64(F.substring("bytes", at + 1, F.lit(WINDOW))).alias("window"), at.alias("at"), F.lit(1).alias("n")))
    windows = blocks.where("known or low < high").select("digit", "id", "starts", F.explode(F.when(F.col("known"), whole).otherwise(single)).alias("w"))
    windows = windows.select("digit", "id", "starts", "w.*")
    earliest = F.min("id").over(Window.partitionBy("digit", "window"))
    return windows.withColumn("low", earliest).where("window is null or low < id").select(
        "id", F.explode(F.transform("starts", lambda start: (start.cast("long") + F.col("at")) * BLOCK + F.col("n") - 1)).alias("run"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, offsets = byte_view(batch.column("text"))
        out = []
        for a, b, found, copy in zip(offsets[:-1].tolist(), offsets[1:].tolist(), batch.column("runs"), batch.column("copy").to_pylist()):
            edges = np.zeros(b - a + 1, np.int64)
            if copy and b - a >= WINDOW:
                edges[0], edges[-1] = 1, -1
            elif found.is_valid:
                start, more = np.divmod(found.values.to_numpy(), BLOCK)
                np.add.at(edges, start, 1)
                np.add.at(edges, start + more + WINDOW, -1)
            gone = np.cumsum(edges[:-1]) > 0
            runs = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
            out.append((b - a, int(gone.sum()), runs, hashlib.sha256(data[a:b][~gone].tobytes()).hexdigest()))
        columns = list(zip(*out)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string())],
                                         ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def drop_repeated_windows(docs: DataFrame) -> DataFrame:
    """What remains of ``docs`` (``id``, a long, and ``text``) without repeated 50-byte windows.

    A byte goes if a 50-byte string that covers it also starts in a text with a
    smaller id.  Texts are compared as UTF-8 bytes and as given, not as cut; a
    null text is empty.  Repeats inside a text stay.  Rows that repeat an id
    must be copies of each other; rows without an id are left out.  Returns
    ``id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and
    ``kept_sha256`` of the remaining bytes.
    """
    scratch = Scratch(docs.sparkSession, "suffix-dedup")
    docs = docs.select(F.col("id").cast("long").alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).where("id is not null")

    # A whole text seen before needs no sorting: every window of it repeats.
    texts = scratch.keep(docs.select("id", F.xxhash64("text").alias("a"), F.hash("text").alias("b"), F.octet_length("text").alias("size")))
    first = texts.groupBy("a", "b", "size").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = scratch.keep(texts.join(first, ["a", "b", "size"]).where("id > first").select("id", F.lit(True).alias("copy")).distinct())
    originals = join_dimension(docs, copies.select("id"), "id", "left_anti")

    bucket = Window.partitionBy("digit")
    digits = originals.mapInArrow(_first_digits, "digit long, id long")
    digits = digits.withColumns({"low": F.min("id").over(bucket), "high": F.max("id").over(bucket)}).where("low < high")
    digits = scratch.keep(digits.groupBy("id").agg(F.collect_set("digit").alias("digits")))

    # Both joins below shuffle the texts alike, so Spark does it once.
    blocks = docs.join(digits, "id").select("id", "text", "digits").mapInArrow(_blocks, "digit long, id long, starts array<int>, bytes binary")
    runs = _repeated(blocks).groupBy("id").agg(F.collect_set("run").alias("runs"))
    marks = runs.select("id", "runs", F.lit(False).alias("copy")).union(copies.select("id", F.lit(None), "copy"))
    return docs.join(marks, "id", "left").select("id", "text", "runs", F.coalesce("copy", F.lit(False)).alias("copy")).mapInArrow(
        _cut, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def unrepeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document remains without windows of earlier ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    return drop_repeated_windows(docs).withColumnRenamed("id", "doc_id")
