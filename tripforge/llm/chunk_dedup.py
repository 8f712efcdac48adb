"""Remove passages that repeat across documents, by content-defined chunks.

A gear hash rolls over the last 16 bytes; where five of its bits are zero a
chunk ends.  Cuts depend on the text around them only, so after an insertion the
chunks fall in step again and a repeated passage gives the same chunks wherever
it stands.  Chunks are compared by digest.  A chunk seen in an earlier document
is a copy, and neighbouring copies that make up a long enough run are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm.scratch import Scratch
from tripforge.llm.text_bytes import SubstringHash, byte_view, mix, slices
from tripforge.operators.joins import join_dimension

CHUNK_BITS = 5
MIN_RUN = 80
GEAR = (mix(np.arange(101, 357, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def chunk_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where chunks start in texts that lie end to end; every text starts one."""
    gear = GEAR[data]
    for k in (1, 2, 4, 8):  # each step doubles the bytes that the hash looks back on
        gear[k:] += gear[:-k] << np.uint32(k)
    starts = np.flatnonzero((gear >> np.uint32(16 - CHUNK_BITS)) & np.uint32((1 << CHUNK_BITS) - 1) == 0) + 1
    for _ in range(3):  # not inside a character
        inside = starts < len(data)
        starts = starts[inside]
        starts = starts + ((data[starts] & 0xC0) == 0x80)
    # Hashes that look back into the text before may cut here but not in a copy; drop those.
    owner = np.searchsorted(offsets, starts, side="right") - 1
    starts = starts[(starts < len(data)) & (starts - offsets[owner] > 16)]
    return np.unique(np.concatenate((starts, offsets[:-1][offsets[:-1] < offsets[1:]])))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, offsets = byte_view(batch.column("text"))
        starts = chunk_starts(data, offsets)
        ends = np.append(starts[1:], len(data))
        owner = np.searchsorted(offsets, starts, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(SubstringHash(data)(starts, ends).view(np.int64)), batch.column("id").take(pa.array(owner)),
             pa.array((starts - offsets[owner]).astype(np.int32)), pa.array((ends - offsets[owner]).astype(np.int32))],
            ["digest", "id", "start", "end"])


def _cut(min_run: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed, runs = [], [], []
            for text, copies in zip(batch.column("text"), batch.column("copies")):
                raw, out, last, count = (text.as_buffer().to_pybytes() if text.is_valid else None), [], 0, 0
                spans: list[list[int]] = []
                for span in copies.as_py() or []:
                    if spans and span["start"] <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], span["end"])
                    else:
                        spans.append([span["start"], span["end"]])
                for a, b in spans:
                    if b - a >= min_run or b - a == len(raw):
                        out.append(raw[last:a])
                        last, count = b, count + 1
                kept.append(None if raw is None else (b"".join(out) + raw[last:]).decode())
                removed.append(0 if raw is None else len(raw) - len(kept[-1].encode()))
                runs.append(count)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.string())],
                                             ["id", "n_removed", "n_runs", "text"])
    return run


def drop_repeated_passages(docs: DataFrame, min_run: int = MIN_RUN) -> DataFrame:
    """Cut passages out of ``docs`` (``id``, a long, and ``text``) that a document with a smaller id holds too.

    Only runs of at least ``min_run`` bytes of repeated chunks go, so short
    common phrases stay, and texts of repeated chunks alone, however short; with the default, repeated passages of over 50 words
    are caught but for what lies before the first and after the last cut in
    them, some 50 bytes on average at either end.  The first document keeps
    its text, and repeats inside one document stay.  Null texts stay null, rows
    that repeat an id are treated alike, rows without an id stay as they are.
    Returns ``id``, ``n_removed`` bytes in ``n_runs`` runs, and ``text``.
    """
    scratch = Scratch(docs.sparkSession, "chunk-dedup")
    docs = docs.select(F.col("id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    chunks = docs.where("id is not null").mapInArrow(_chunks, "digest long, id long, start int, end int")
    # Grouped minima are small per task even for a chunk that very many documents share.
    repeated = chunks.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").select("digest", "first")
    copies = chunks.join(scratch.keep(repeated), "digest").where("id > first").select("id", F.struct("start", "end").alias("span"))
    copies = scratch.keep(copies.groupBy("id").agg(F.array_sort(F.collect_set("span")).alias("copies")))
    return join_dimension(docs, copies, "id", "left", max_rows=20_000).select("id", "text", "copies").mapInArrow(
        _cut(min_run), "id long, n_removed long, n_runs long, text string")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one holds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    return drop_repeated_passages(docs).withColumnRenamed("id", "doc_id")
