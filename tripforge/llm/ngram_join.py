"""Join documents whose sets of word n-grams are similar, with partition signatures.

Two sets of sizes a and b with Jaccard similarity s or more differ in at most
``(a + b) * (1 - s) / (1 + s)`` elements.  So if the feature domain is cut into
more partitions than that, some partition holds the same features of both sets.
A set's *signature* for a partition is the hash of its features there; similar
sets share one.  How this is used:

* Sizes fall in bands that double.  A pair is found in the band of its larger
  set, so a set also signs for the next band if a similar set can lie there.
* An empty partition says nothing and gets no signature.  Should a set have too
  few occupied partitions to be sure of a match, it signs again with the domain
  cut anew, until it is sure; two such sets meet in the same repetition.
* A set with d possible differences and e signatures agrees with any partner
  in all but d of them, so it may leave out its ``e - d - 1`` most shared
  ones.  Most sets share none of the rest and are done; boilerplate that many
  documents hold drops out, whatever its frequency.
* The remaining sets are compared exactly: first with the smallest set of each
  shared signature, then, while many are left over, with a member of the
  largest component there, another one each turn.  At last the few that are
  still outside it are compared with every set of another component.  A group
  of thousands of near copies thus costs some comparisons per copy.

Sets are known by a 64-bit key of their content, so exact copies are one set.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripforge.llm.components import connected_components
from tripforge.llm.scratch import Scratch
from tripforge.llm.text_bytes import byte_view, mix, slices, sorted_distinct, word_shingles
from tripforge.operators.joins import is_small, join_dimension

WORDS = 5
SIMILARITY = Fraction(3, 4)
#: All pairs that are left are compared once there are at most so many for each set, or turns stop halving them.
FEW_PAIRS = 8
#: Sets are compared in full only if bitmaps of so many 64-bit words do not tell them apart.
SKETCH = 16
#: Bitmaps of so many sets at most, about 30 MB, go to every task.
FEW_SETS = 200_000


def _set_keys(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit key of each set's content; 0 for an empty set."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams ^ np.uint64(0x5BD1E995)), dtype=np.uint64)))
    sizes = np.diff(bounds).astype(np.uint64)
    return np.where(sizes > 0, mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes), np.uint64(0)).view(np.int64)


def _signatures(grams: np.ndarray, bounds: np.ndarray, ceiling: np.ndarray, similarity: Fraction):
    """Signatures of each set for the size band up to ``ceiling``.

    Yields arrays (set, signature, spare): ``spare`` of the set's signatures in
    this repetition, those shared most, may be left out.
    """
    sizes = np.diff(bounds)
    gap = (1 - similarity) / (1 + similarity)
    partner = np.minimum(sizes * similarity.denominator // similarity.numerator, np.maximum(ceiling, sizes))
    differ = (sizes + partner) * gap.numerator // gap.denominator
    cuts = (ceiling * 2 * gap.numerator * 5 // (gap.denominator * 4)).astype(np.uint64) + np.uint64(3)
    left, repetition = np.flatnonzero(sizes > 0), 0
    while len(left):
        counts = sizes[left]
        owner = np.repeat(np.arange(len(left)), counts)
        at = np.repeat(bounds[left] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(len(owner))
        values = grams[at]
        if repetition:
            values, _ = sorted_distinct(mix(values + np.uint64(repetition)), np.searchsorted(owner, np.arange(len(left) + 1)))
        part = ((values >> np.uint64(32)) * cuts[left][owner]) >> np.uint64(32)
        new = np.ones(len(values), dtype=bool)
        new[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
        first = np.flatnonzero(new)
        place = part[first] + (ceiling[left][owner[first]].astype(np.uint64) << np.uint64(32)) + np.uint64(repetition << 20)
        signature = mix(np.add.reduceat(mix(values ^ np.uint64(0x2545F491)), first) + mix(place))
        spare = np.bincount(owner[first], minlength=len(left)) - differ[left] - 1
        # 48 bits: a chance match costs one comparison, and each byte counts here.
        yield left[owner[first]], (signature >> np.uint64(16)).view(np.int64), spare[owner[first]], repetition
        left, repetition = left[spare < 0], repetition + 1


def _sketches(grams: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A bitmap of each set: every gram flips one bit, so two bitmaps differ in no more bits than the sets in grams."""
    sizes, bit = np.diff(bounds), grams % np.uint64(64 * SKETCH)
    bits = np.zeros(len(sizes) * SKETCH, np.uint64)
    np.bitwise_xor.at(bits, np.repeat(np.arange(len(sizes)), sizes) * SKETCH + (bit >> np.uint64(6)).astype(np.int64), np.uint64(1) << (bit & np.uint64(63)))
    return pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1) * SKETCH, pa.int32()), pa.array(bits.view(np.int64)))


def _profile(words: int, keep_sets: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            grams, bounds = word_shingles(*byte_view(batch.column("text")), words)
            keys, sizes = _set_keys(grams, bounds), np.diff(bounds)
            if keep_sets:
                raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(bounds * 8), pa.py_buffer(grams)])
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(sizes), _sketches(grams, bounds), raw.cast(pa.binary())], ["key", "size", "bits", "grams"])
            else:
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(keys), pa.array(sizes)], ["id", "key", "size"])
    return run


def _sign(words: int, similarity: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            grams, bounds = word_shingles(*byte_view(batch.column("text")), words)
            keys, sizes = _set_keys(grams, bounds), np.diff(bounds)
            band = np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64)
            reach = sizes * similarity.denominator // similarity.numerator
            for step in range(1 + int(np.log2(float(1 / similarity)) + 1)):
                ceiling = np.int64(1) << (band + step)
                signs = (sizes > 0) & ((step == 0) | (reach > ceiling >> 1))
                chosen = np.flatnonzero(signs)
                counts = sizes[chosen]
                inside = np.repeat(signs, sizes)
                own = np.concatenate(([0], np.cumsum(counts)))
                for of, signature, spare, repetition in _signatures(grams[inside], own, ceiling[chosen], similarity):
                    code = spare * 4096 + (band[chosen[of]] + step) * 64 + min(repetition, 63)
                    yield pa.RecordBatch.from_arrays([pa.array(signature), pa.array(keys[chosen[of]]), pa.array(code)], ["signature", "key", "code"])
    return run


def _compare(similarity: Fraction):
    """Keep the pairs whose sets are similar enough, by exact set sizes."""
    num, den = similarity.numerator, similarity.denominator

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                a, b = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                a, b = (a, b) if len(a) <= len(b) else (b, a)
                shared = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
                keep.append(den * shared >= num * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def similar_sets(docs: DataFrame, words: int = WORDS, similarity: Fraction = SIMILARITY) -> DataFrame:
    """Group documents linked by similar sets of word n-grams.

    ``docs`` has ``id`` (long) and ``text``; other columns are ignored.  Two
    documents are linked when the Jaccard similarity of their sets of distinct
    ``words``-word shingles (lower-cased A to Z, split at ASCII white space) is
    at least ``similarity``.  A text of fewer words is one shingle.  Returns
    ``id``, ``n_shingles`` and ``component_id``, the smallest id reachable by
    links.  A null, empty or blank text has no shingles and links to nothing,
    not even to another such text.  Rows with a null id are left out; a
    repeated id counts as so many copies.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "ngram-join")
    docs = docs.select(F.col("id").cast("long").alias("id"), F.col("text").cast("string").alias("text")).where("id is not null")
    profiles = scratch.keep(docs.mapInArrow(_profile(words, False), "id long, key long, size long"))

    # One document stands for all with the same set.
    first = scratch.keep(profiles.where("size > 0").groupBy("key").agg(F.min("id").alias("id")))
    different = join_dimension(docs, first.select("id"), "id", "left_semi").select("text")
    signed = different.mapInArrow(_sign(words, similarity), "signature long, key long, code long")
    place = Window.partitionBy("signature")
    shared = (signed.withColumns({"low": F.min("key").over(place), "high": F.max("key").over(place), "holders": F.count("*").over(place)})
              .where("low <> high").select("signature", "key", "code", "holders").distinct())
    order = Window.partitionBy("key", "code").orderBy(F.desc("holders"), "signature")
    members = scratch.keep(shared.withColumn("rank", F.row_number().over(order)).where("rank > shiftright(code, 12)").select("signature", "key"))

    # From here on only sets that may have a partner count.
    places = members.groupBy("signature").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low <> high")
    members = scratch.keep(members.join(places.select("signature"), "signature", "left_semi"))
    chosen = first.join(members.select("key").distinct(), "key", "left_semi").select("id")
    sets = scratch.keep(join_dimension(docs, scratch.keep(chosen), "id", "left_semi").select("text")
                        .mapInArrow(_profile(words, True), "key long, size long, bits array<long>, grams binary"))
    sketches = sets.select("key", "size", "bits").distinct()
    few = is_small(sketches.select("key"), FEW_SETS)

    def verified(pairs: DataFrame) -> DataFrame:
        """The similar ones of ``pairs`` (``key``, ``size``, ``bits``, and ``other`` with the same of another set)."""
        num, den = similarity.numerator, similarity.denominator
        near = F.expr(f"{den} * least(size, other.size) >= {num} * greatest(size, other.size)")
        differ = sum((F.bit_count(F.col("bits")[k].bitwiseXOR(F.col("other.bits")[k])) for k in range(SKETCH)), F.lit(0))
        near &= differ * (den + num) <= (F.col("size") + F.col("other.size")) * (den - num)
        pairs = pairs.where((F.col("key") != F.col("other.key")) & near)
        pairs = pairs.select(F.least("key", "other.key").alias("a"), F.greatest("key", "other.key").alias("b")).distinct()
        pairs = scratch.keep(pairs)
        asked = scratch.keep(pairs.select(F.explode(F.array("a", "b")).alias("key")).distinct())
        grams = join_dimension(sets.select("key", "grams"), asked, "key", "left_semi")
        full = pairs.join(grams.toDF("a", "left"), "a").join(grams.toDF("b", "right"), "b")
        return scratch.keep(full.select("a", "b", "left", "right").mapInArrow(_compare(similarity), "a long, b long"))

    # A pair has many signatures in common, so it gets its bitmaps after it is made unique.
    partners = sketches.select(F.col("key").alias("partner"), F.struct("key", "size", "bits").alias("other"))

    def with_sketches(pairs: DataFrame) -> DataFrame:
        pairs = pairs.where("key <> partner").select("key", "partner").distinct()
        pairs = join_dimension(pairs, sketches, "key", "inner", small=few)
        return join_dimension(pairs, partners, "partner", "inner", small=few)

    links = verified(with_sketches(members.join(members.groupBy("signature").agg(F.min("key").alias("partner")), "signature")))

    # Only signatures that sets of several components share can still link something.
    groups = connected_components(links, scratch)
    parted = members.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    parted = parted.groupBy("signature").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    members = scratch.keep(members.join(parted.select("signature"), "signature", "left_semi").select("signature", "key"))
    work, last = None, False
    while not last:
        grouped = members.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
        # Each signature's largest component, and a member of it that differs by signature and turn.
        parts = grouped.groupBy("signature", "component").agg(
            F.count("*").alias("n"), F.min_by("key", F.xxhash64("key", "signature", F.lit(work or 0))).alias("partner"))
        largest = scratch.keep(parts.groupBy("signature").agg(
            F.max_by(F.struct("component", "partner"), F.struct("n", "component")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most"))
            .where("most < all").select("signature", "main.*", "all", (F.col("all") - F.col("most")).alias("outside")))
        pairs, rows = largest.agg(F.sum(F.col("outside") * F.col("all")), F.sum("all")).first()
        if not pairs:
            break
        last = pairs <= FEW_PAIRS * rows or (work is not None and pairs > work / 2)
        work = pairs
        outside = grouped.join(largest.withColumnRenamed("component", "main"), "signature").where("component <> main")
        if last:
            outside = join_dimension(outside.select("signature", "key", "component"), sketches, "key", "inner", small=few)
            everyone = join_dimension(grouped.select("signature", F.col("component").alias("main"), F.col("key").alias("partner")), partners, "partner", "inner", small=few)
            found = verified(outside.join(everyone, "signature").where("component <> main"))
        else:
            found = verified(with_sketches(outside))
        # The components so far stand for the links that made them.
        groups = connected_components(groups.union(found).toDF("a", "b"), scratch)

    labelled = profiles.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    first = first.join(groups.withColumnRenamed("node", "key"), "key", "left").groupBy(F.coalesce("component", "key").alias("component")).agg(F.min("id").alias("first"))
    return labelled.join(first, "component", "left").select(
        "id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("first")).otherwise(F.col("id")).alias("component_id"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near duplicates."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return similar_sets(docs.select(F.col("doc_id").alias("id"), "text")).withColumnRenamed("id", "doc_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row of each group of near duplicates.

    It is the one with the smallest ``doc_id``; rows without an id come last,
    and of rows that repeat an id any one may stay.  The columns stay as they
    are.  Documents without words are all kept.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    rows = scratch.keep(docs.withColumn("_row", F.monotonically_increasing_id()))
    groups = similar_sets(rows.select(F.col("_row").alias("id"), "text")).select(F.col("id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    kept = groups.join(rows.select("_row", "doc_id"), "_row").groupBy("component_id").agg(F.min(order).alias("first")).select("first._row")
    return join_dimension(rows, scratch.keep(kept), "_row", "left_semi").select(*docs.columns)
