"""Ranked search over whole texts by blocked matrix products of whole numbers.

A document's score for an item sums, over the item's terms, the term's weight
times the term's *impact* in the document, all whole numbers.  Items form blocks
with a compact vocabulary of their own terms only.  A tile of term weights times
a tile of document impacts is one product in double precision.  Where a bound on
its sums stays below 2 ** 53 that product is exact; any other tile is multiplied
in whole numbers.  Each task keeps the best documents of every item, ties
included, and the best of all tasks are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripforge.llm.scratch import Scratch
from tripforge.llm.text_bytes import LOWER, SubstringHash, byte_view, slices
from tripforge.llm.vector_tiles import best_per_query

BEST = 20
#: Different terms of the items that are searched for in one pass over the documents; the rest take further passes.
PASS_TERMS = 1_000_000
#: Tiles hold so many items, terms and documents at most.
TILE_ITEMS, TILE_TERMS, TILE_DOCUMENTS = 512, 4096, 1024
#: Every impact is below this.
LARGEST_IMPACT = 1_000_000

#: True for the bytes of terms: ASCII letters and digits, and all bytes of other characters.
IS_TERM = np.zeros(256, dtype=bool)
IS_TERM[[*b"0123456789", *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms in order, lower-cased in A to Z, and the number of each text's terms."""
    data, offsets = byte_view(batch.column("text"))
    # A space after every text keeps terms within their text.
    data = np.insert(LOWER[data], offsets[1:], 32)
    offsets = offsets + np.arange(len(offsets))
    edges = np.flatnonzero(np.diff(IS_TERM[data], prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    return SubstringHash(data)(starts, ends).view(np.int64), np.diff(np.searchsorted(starts, offsets))


def _counted(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each owner's different values, by owner, and how often each occurs."""
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    first = np.flatnonzero(np.concatenate(([True], (np.diff(owner) != 0) | (np.diff(values) != 0)))[:len(owner)])
    return owner[first], values[first], np.diff(np.append(first, len(owner)))


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        terms, counts = _terms(batch)
        owner, terms, times = _counted(np.repeat(np.arange(len(batch)), counts), terms)
        yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(owner)), pa.array(terms), pa.array(times)], ["id", "term", "times"])


def _postings(vocabulary):
    """Each document's number of terms, and the place and times of those in the vocabulary."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in slices(batches, "text"):
            terms, counts = _terms(batch)
            place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
            hit = known[place] == terms
            owner, places, times = _counted(np.repeat(np.arange(len(batch)), counts)[hit], place[hit])
            ends = pa.array(np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts), pa.ListArray.from_arrays(ends, pa.array(places.astype(np.int32))),
                 pa.ListArray.from_arrays(ends, pa.array(times))], ["id", "size", "places", "times"])
    return run


def exact_product(weights: np.ndarray, impacts: np.ndarray) -> np.ndarray:
    """The product of two matrices of whole numbers from 0, impacts below ``LARGEST_IMPACT``."""
    if weights.sum(axis=1).max(initial=0) < 2 ** 53 // LARGEST_IMPACT:
        return (weights.astype(np.float64) @ impacts.astype(np.float64)).astype(np.int64)
    return weights @ impacts


class _ItemBlock:
    """The items of one block, and their weights for each term of its compact vocabulary."""

    def __init__(self, ids: np.ndarray, item: np.ndarray, place: np.ndarray, weight: np.ndarray):
        self.ids = ids
        self.places = np.unique(place)
        self._item, self._column, self._weight = item, np.searchsorted(self.places, place), weight

    def scores(self, place: np.ndarray, doc: np.ndarray, impact: np.ndarray, documents: int) -> np.ndarray:
        """Scores of each item and document, from postings of a tile of documents."""
        column = np.minimum(np.searchsorted(self.places, place), len(self.places) - 1)
        own = self.places[column] == place
        column, doc, impact = column[own], doc[own], impact[own]
        total = np.zeros((len(self.ids), documents), np.int64)
        for start in range(0, len(self.places), TILE_TERMS):
            width = min(TILE_TERMS, len(self.places) - start)
            weights, impacts = np.zeros((len(self.ids), width), np.int64), np.zeros((width, documents), np.int64)
            here = (self._column >= start) & (self._column < start + width)
            weights[self._item[here], self._column[here] - start] = self._weight[here]
            here = (column >= start) & (column < start + width)
            impacts[column[here] - start, doc[here]] = impact[here]
            total += exact_product(weights, impacts)
        return total


def _blocks(items: np.ndarray, places: np.ndarray, weights: np.ndarray) -> list[_ItemBlock]:
    ids, item = np.unique(items, return_inverse=True)
    out = []
    for start in range(0, len(ids), TILE_ITEMS):
        here = (item >= start) & (item < start + TILE_ITEMS)
        out.append(_ItemBlock(ids[start: start + TILE_ITEMS], item[here] - start, places[here], weights[here]))
    return out


def _rank(items, documents: int, terms: int, k: int):
    """The ``k`` best documents of every item among those of one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros(0, np.int64)] * 3
        blocks = _blocks(*items.value)
        for whole in batches:
            for start in range(0, len(whole), TILE_DOCUMENTS):
                batch = whole.slice(start, TILE_DOCUMENTS)
                ids, sizes = batch.column("id").to_numpy(), batch.column("size").to_numpy()
                doc = np.repeat(np.arange(len(batch)), batch.column("places").value_lengths().to_numpy())
                place, times = batch.column("places").flatten().to_numpy(), batch.column("times").flatten().to_numpy()
                # 25 * size * documents would pass 2 ** 63 only for a text of more than 2 ** 58 / documents terms.
                length = 75 + 25 * sizes * documents // terms
                impact = 1_000_000_000 * times // (1000 * times + 12 * length[doc])
                for block in blocks:
                    scores = block.scores(place, doc, impact, len(batch))
                    place_k = max(len(batch) - k, 0)
                    least = np.partition(scores, place_k, axis=1)[:, place_k]
                    item, member = np.nonzero((scores >= least[:, None]) & (scores > 0))
                    found = (block.ids[item], ids[member], scores[item, member])
                    best = best_per_query(*(np.concatenate(pair) for pair in zip(best, found)), k)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["item_id", "id", "score"])
    return run


def rank_documents(docs: DataFrame, items: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item.

    ``docs`` and ``items`` have ``id`` (a whole number) and ``text``.  Terms are
    runs of ASCII letters, digits and characters beyond ASCII, lower-cased in A
    to Z and known by a 64-bit hash.  With N documents that have terms, L terms
    in them all, n terms in a document, df documents with a term and tf
    occurrences of it in the document, a term's weight is ``floor(1000 * ln((2N
    + 2) / (2df + 1)))`` and its impact ``10^9 tf div (1000 tf + 12 m)`` for
    ``m = 75 + 25 n N div L``.  A term that an item repeats counts as often.

    Ties go to smaller ids.  Rows without an id, and null or empty texts, take
    no part; of items that repeat an id the one with the smallest text counts,
    while documents that repeat an id are ranked one by one.  Returns
    ``item_id``, ``rank`` from 1, ``id`` and ``score``.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "term-ranking")
    docs = docs.where("id is not null").select(F.col("id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    items = items.where("id is not null").groupBy(F.col("id").cast("long").alias("id")).agg(F.min(F.col("text").cast("string")).alias("text"))
    terms = scratch.keep(items.mapInArrow(_item_terms, "id long, term long, times long"))
    passes = -(-terms.count() // PASS_TERMS)
    found = spark.createDataFrame([], "item_id long, id long, score long")
    for turn in range(passes):
        # An item goes to one pass with all its terms, so a pass holds about PASS_TERMS of them.
        asked = terms.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == turn).toArrow()
        vocabulary, places = np.unique(asked["term"].to_numpy(), return_inverse=True)
        if not len(vocabulary):
            continue
        postings = scratch.keep(docs.mapInArrow(_postings(spark.sparkContext.broadcast(vocabulary)), "id long, size long, places array<int>, times array<long>"))
        documents, size = postings.where("size > 0").agg(F.count("*"), F.sum("size")).first()
        if not documents:
            continue
        held = postings.select(F.explode("places").alias("place")).groupBy("place").count().toArrow()
        holders = np.zeros(len(vocabulary), np.int64)
        holders[held["place"].to_numpy()] = held["count"].to_numpy()
        weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holders + 1))).astype(np.int64)
        blocks = spark.sparkContext.broadcast((asked["id"].to_numpy(), places, weights[places] * asked["times"].to_numpy()))
        found = found.union(postings.where("size > 0").mapInArrow(_rank(blocks, documents, size, k), found.schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "id", "score")


def benchmark_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that share most with each benchmark item, to see where a benchmark leaks into the corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").select(F.col("item_id").alias("id"), "text")
    return rank_documents(docs, items).withColumnRenamed("id", "doc_id")


#: The same ranking in SQL, term by term.
BENCHMARK_SOURCES_SQL = r"""
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                             '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM documents
), asked AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                              '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
), sizes AS (
    SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id
), corpus AS (
    SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM sizes
), postings AS (
    SELECT doc_id, term, count(*) AS tf FROM words WHERE term IN (SELECT term FROM asked) GROUP BY ALL
), weights AS (
    SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus GROUP BY term
), scores AS (
    SELECT item_id, doc_id,
           sum(weight * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n * docs // terms))))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term) JOIN sizes USING (doc_id), corpus
    GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20
"""
