"""Tell the language of texts with a string kernel.

The kernel of two texts is the number of byte n-grams of one to three bytes that
both hold, divided by the geometric mean of how many each of them holds: a
blended spectrum in which only presence counts.  A bounded sample of labelled
texts is compared with a few landmark texts, and ridge regression on these
kernel values learns one function for each language against the rest.

As the kernel is a scalar product of presences, the landmarks and what was
learned for them merge into one weight for each n-gram and language.  A batch of
texts then takes one product of its presence matrix with these weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripforge.llm.scratch import Scratch
from tripforge.llm.text_bytes import SLICE_BYTES, byte_view, slices
from tripforge.operators.joins import join_dimension

#: Labelled texts to learn from, for each language at most.
SAMPLE = 2000
#: Landmarks in all, shared evenly among the languages; each language has one at least.
LANDMARKS = 256
RIDGE = 1e-3
LONGEST = 3
#: Cells of one presence matrix.
CELLS = 1 << 22
UNKNOWN = "und"

#: ASCII letters as they are, other ASCII bytes as spaces.
LETTERS = np.full(256, 32, np.uint8)
LETTERS[97:123] = np.arange(97, 123)
LETTERS[128:] = np.arange(128, 256)


class Model(NamedTuple):
    """The n-grams that landmarks hold, and the weight of each for every language."""
    languages: list[str]
    grams: np.ndarray
    weights: np.ndarray


def _grams(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The n-grams of each length at every place as numbers, and the text of each place.

    Texts arrive in lower case.  Digits, signs and spaces are all the same.
    """
    data, offsets = byte_view(batch.column("text"))
    for start in range(0, len(data), SLICE_BYTES):
        # Pieces of a very long text overlap, so no n-gram is lost between them.
        part = LETTERS[data[start: start + SLICE_BYTES + LONGEST - 1]].astype(np.int32)
        owner = np.repeat(np.arange(len(batch)), np.diff(np.clip(offsets - start, 0, len(part))))
        grams = np.zeros(len(part), np.int32)
        for n in range(1, min(LONGEST, len(part)) + 1):
            # A leading 1 keeps n-grams of different lengths apart.
            grams = grams[: len(part) - n + 1] << 8 | part[n - 1:]
            inside = owner[: len(grams)] == owner[n - 1:]
            yield (grams + (1 << 8 * n))[inside], owner[: len(grams)][inside]


class _Presence:
    """Presence matrices over a fixed list of n-grams."""

    def __init__(self, grams: np.ndarray):
        self._column = np.zeros(2 << 8 * LONGEST, np.int32)
        self._column[grams] = np.arange(1, len(grams) + 1)
        self._width = len(grams) + 1

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Batches and their texts' presences, each text's divided by the root of their number."""
        rows = max(CELLS // self._width, 1)
        for part in slices(batches, "text"):
            for start in range(0, len(part), rows):
                batch = part.slice(start, rows)
                held = np.zeros((len(batch), self._width), np.float32)
                for grams, owner in _grams(batch):
                    held[owner, self._column[grams]] = 1
                held = held[:, 1:]  # the first column takes n-grams that no landmark has
                yield batch, held / np.sqrt(np.maximum(held.sum(axis=1, keepdims=True), 1))


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different n-grams of every text."""
    for batch in batches:
        lists = [np.unique(np.concatenate([np.unique(grams) for grams, _ in _grams(batch.slice(row, 1))])) for row in range(len(batch))]
        yield pa.RecordBatch.from_arrays([pa.array(lists, pa.list_(pa.int32()))], ["grams"])


def _normal_equations(landmarks):
    """Sums over texts of the products of their kernel values with each other and with their languages."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, grams, held = landmarks.value
        size = held.shape[0]
        total = np.zeros((size, size + len(languages)))
        for batch, presence in _Presence(grams).blocks(batches):
            kernel = (presence @ held.T).astype(np.float64)
            own = np.array(batch.column("lang").to_pylist())[:, None] == np.array(languages)
            total += kernel.T @ np.hstack((kernel, own))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["total"])
    return run


def learn(labelled: DataFrame, sample: int = SAMPLE, landmarks: int = LANDMARKS, ridge: float = RIDGE) -> Model:
    """Learn the languages of ``labelled`` (``id``, ``text``, ``lang``).

    Rows without an id, a language or a letter teach nothing.  Of every
    language ``sample`` texts at most are used, chosen by a hash of their ids.
    """
    scratch = Scratch(labelled.sparkSession, "string-kernel")
    labelled = _prepared(labelled).where("lettered and id is not null and lang is not null").withColumn("draw", F.xxhash64("id"))
    sizes = scratch.keep(labelled.groupBy("lang").count())
    # Twice the share that is needed, by which few rows are left to sort.
    drawn = F.col("draw") / 2.0 ** 64 + 0.5 <= 2 * sample / F.col("count")
    order = Window.partitionBy("lang").orderBy("draw", "id", "text")
    chosen = scratch.keep(join_dimension(labelled, sizes, "lang", "inner").where(drawn).withColumn("place", F.row_number().over(order))
                          .where(F.col("place") <= sample).select("text", "lang", "place"))
    languages = [row.lang for row in chosen.select("lang").distinct().orderBy("lang").collect()]
    if not languages:
        return Model([], np.zeros(0, np.int64), np.zeros((0, 0), np.float32))

    marks = chosen.where(F.col("place") <= max(landmarks // len(languages), 1)).mapInArrow(_distinct, "grams array<int>").toArrow()
    lists = marks["grams"].combine_chunks()
    grams, column = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    counts = lists.value_lengths().to_numpy()
    held = np.zeros((len(lists), len(grams)), np.float32)
    held[np.repeat(np.arange(len(lists)), counts), column] = 1
    held /= np.sqrt(counts)[:, None]

    shared = labelled.sparkSession.sparkContext.broadcast((languages, grams, held))
    parts = chosen.select("text", "lang").repartition(8).mapInArrow(_normal_equations(shared), "total binary").collect()
    total = sum(np.frombuffer(part.total) for part in parts).reshape(len(held), -1)
    products, targets = total[:, : len(held)], total[:, len(held):]
    own = (held @ held.T).astype(np.float64)
    rows = chosen.count()
    solved = np.linalg.lstsq(products + ridge * rows * own / len(held), targets, rcond=1e-10)[0]
    return Model(languages, grams, (held.T @ solved).astype(np.float32))


def _prepared(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select(*(F.col(c) for c in ("id", "lang") if c in docs.columns), F.lower(text).alias("text"),
                       F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("lettered"))


def _predict(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, grams, weights = model.value
        names = np.array([*languages, UNKNOWN], dtype=object)
        for batch, presence in _Presence(grams).blocks(batches):
            scores = presence @ weights
            best = scores.argmax(axis=1)
            score = np.clip(scores[np.arange(len(batch)), best], 0, 1).astype(np.float64)
            lettered = np.array(batch.column("lettered").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(names[np.where(lettered, best, len(languages))], pa.string()),
                                              pa.array(np.where(lettered, score, 0.0))], ["id", "lang_pred", "score"])
    return run


def predict(docs: DataFrame, model: Model) -> DataFrame:
    """The most likely language of every row of ``docs`` (``id``, ``text``).

    Null texts and texts without any letter are ``und`` with score 0, and so is
    everything where no language was learned.  Returns ``id``, ``lang_pred``
    and ``score`` from 0 to 1.
    """
    kind = docs.schema["id"].dataType.simpleString()
    docs = _prepared(docs.select("id", "text"))
    if not model.languages:
        return docs.select("id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    return docs.mapInArrow(_predict(shared), f"id {kind}, lang_pred string, score double")


def held_out(key: Column) -> Column:
    """Whether a row is kept from learning: a third of all rows, chosen by their key; rows without a key are."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text", "lang")
    model = learn(docs.where(~held_out(F.col("id"))))
    return predict(docs, model).select(F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "lang_pred", "score")
