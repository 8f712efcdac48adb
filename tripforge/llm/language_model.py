"""Keep documents that a Kneser-Ney model of trusted text finds likely.

The model is an interpolated, modified Kneser-Ney model of character n-grams, one
for each language.  It has no fixed vocabulary: its counts are tables keyed by
n-gram that grow with the trusted text, and every probability comes from joins of
these tables.  As texts share most of their n-grams, the tables stay far smaller
than the texts.

For scoring, the finished tables are dealt into shards by the character before
the predicted one, which all entries for a place in a text have in common.  Each
shard is small enough to go to every task, so documents are joined with it where
they lie, and only one sum a document and shard is shuffled.

A trusted document is rated as if n-grams that it alone holds were unknown.  A
quantile of these ratings in each language is the limit.  Ordinary words said over
and over are likely to any such model, so a text's *variety*, the part of its word
pairs that are different, has a limit of the same kind.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripforge.llm.scratch import Scratch
from tripforge.llm.text_bytes import IS_SPACE, SubstringHash, byte_view, mix, slices
from tripforge.operators.joins import join_dimension

#: Characters of the longest n-grams.
ORDER = 5
#: A text counts as if it went on for so many characters of average likelihood.
STEADY = 60
QUANTILE, MARGIN = 0.99, 1.1
#: Entries of the model that go to every task at once; a larger model takes several passes over the documents.
SHARD_ENTRIES = 4_000_000
#: Places of a text that are looked up at once.
PLACES = 1 << 22
#: Sums of log probabilities are whole numbers of this fraction, so their order does not matter.
UNIT = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
#: What an entry says: the chance of an n-gram's last character, or how much a context leaves to shorter ones.
_CHANCE, _REST = 0, 1


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the number of words before it (with the total last).

    Characters of scripts without spaces between words are words of their own.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    second = np.append(data[1:], 0)
    lead = (data & 0xC0) != 0x80
    alone = (data >= 0xE3) | ((data == 0xE0) & (second >= 0xB8) & (second <= 0xBB))  # CJK and beyond; Thai, Lao
    alone |= (data == 0xE1) & (np.isin(second, (0x80, 0x81, 0x82, 0x9E, 0x9F)))  # Burmese, Khmer
    alone = alone[np.maximum.accumulate(np.where(lead, np.arange(len(data)), 0))]
    inside = ~IS_SPACE[data]
    fresh = np.ones(len(data) + 1, dtype=bool)
    fresh[1:-1] = ~inside[:-1] | ~inside[1:] | (lead[1:] & (alone[1:] | alone[:-1]))
    fresh[offsets] = True
    starts, ends = np.flatnonzero(inside & fresh[:-1]), np.flatnonzero(inside & fresh[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _salts(batch: pa.RecordBatch) -> np.ndarray:
    """A number for the language of each row."""
    return mix(np.array([zlib.crc32(lang.encode()) + 1 for lang in batch.column("lang").to_pylist()], dtype=np.uint64))


def _characters(texts: pa.Array, padding: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, and where each text starts; ``padding`` line breaks stand before each."""
    data, offsets = byte_view(texts)
    starts = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets]
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    # Code 0 cannot stand inside fixed-width strings; it counts as a space.
    points = np.insert(np.where(points == 0, 32, points), np.repeat(starts[:-1], padding), 10)
    return points.astype(np.uint32), starts + padding * np.arange(len(starts))


def _places(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of every character that is no padding, and its text."""
    owner = np.repeat(np.arange(len(starts) - 1), np.maximum(np.diff(starts) - ORDER + 1, 0))
    return np.arange(len(owner)) + (ORDER - 1) * (owner + 1), owner


def _hash(points: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` characters up to each of the ascending ends."""
    first, last = (int(ends[0]), int(ends[-1])) if len(ends) else (0, -1)
    whole = last - first < 2 * len(ends)  # then neighbours are cheaper to read in a row
    total = np.full(last - first + 1 if whole else len(ends), length + 1, np.uint64)
    for back in range(length - 1, -1, -1):
        total *= _STEP
        total += points[first - back: last - back + 1] if whole else points[ends - back]
    return total[ends - first] if whole else total


def _key(hashes: np.ndarray, salts: np.ndarray, kind: int) -> np.ndarray:
    return mix(hashes ^ salts ^ np.uint64(kind << 63)) | np.uint64(1)


def _shard(before: np.ndarray, salts: np.ndarray, shards: int) -> np.ndarray:
    """The shard of places by the character before them."""
    return mix(before.astype(np.uint64) ^ salts) % np.uint64(shards)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different longest n-grams of a slice of texts, with the smallest and largest number of a text that has each."""
    for batch in slices(batches, "text"):
        points, starts = _characters(batch.column("text"), ORDER - 1)
        ends, owner = _places(starts)
        keys = _hash(points, ends, ORDER) ^ _salts(batch)[owner]
        order = np.argsort(keys, kind="stable")
        first = np.flatnonzero(np.diff(keys[order], prepend=keys[order[:1]] + np.uint64(1)))
        holder = (batch.column("key").to_numpy() >> 32).astype(np.int32)[owner[order]]
        at = order[first]
        grams = points[ends[at][:, None] + np.arange(1 - ORDER, 1)].view(f"<U{ORDER}")[:, 0]
        low, high = (np.minimum.reduceat(holder, first), np.maximum.reduceat(holder, first)) if len(first) else (holder, holder)
        yield pa.RecordBatch.from_arrays([batch.column("lang").take(pa.array(owner[at])), pa.array(grams.tolist(), pa.string()),
                                          pa.array(np.diff(np.append(first, len(order)))), pa.array(low), pa.array(high)], ["lang", "gram", "n", "low", "high"])


def _discounts(count: str) -> list[Column]:
    """Modified Kneser-Ney discounts for counts of one, two and more."""
    n1, n2, n3, n4 = (F.greatest(F.count_if(F.col(count) == k), F.lit(1)).cast("double") for k in (1, 2, 3, 4))
    y = n1 / (n1 + 2 * n2)
    cuts = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return [F.least(F.greatest(cut, F.lit(0.1)), F.lit(most)).alias(f"cut{k}") for k, (cut, most) in enumerate(zip(cuts, (0.95, 1.9, 2.9)), 1)]


def _cut(count: str) -> Column:
    return F.when(F.col(count) == 1, F.col("cut1")).when(F.col(count) == 2, F.col("cut2")).otherwise(F.col("cut3"))


def character_model(trusted: DataFrame, scratch: Scratch) -> DataFrame:
    """The model of ``trusted`` (``text``, ``lang`` and ``key``, a number of the text) as a table of entries.

    An entry has ``lang``, ``gram``, ``kind``, ``value`` and ``lone``, true where
    one text alone holds it.  A place's log probability is the chance of the
    longest known n-gram that ends there, plus what each longer context leaves
    to shorter ones, where the model has that context."""
    counted = trusted.mapInArrow(_count, "lang string, gram string, n long, low int, high int")
    level = scratch.keep(counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")))
    levels = [level]
    for _ in range(ORDER - 1):
        # Shorter n-grams count how many different characters stand before them.
        level = level.groupBy("lang", F.substring("gram", 2, ORDER).alias("gram")).agg(
            F.count("*").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
        levels.append(level)
    grams = reduce(DataFrame.unionAll, levels).withColumn("size", F.length("gram")).withColumn("context", F.expr("left(gram, size - 1)"))
    grams = scratch.keep(grams)
    cuts = scratch.keep(grams.groupBy("lang", "size").agg(*_discounts("n")))
    grams = join_dimension(grams, cuts, ["lang", "size"], "inner").withColumn("cut", _cut("n"))
    contexts = scratch.keep(grams.groupBy("lang", "size", "context").agg(
        F.sum("n").alias("all"), (F.sum("cut") / F.sum("n")).alias("rest"), (F.min("low") == F.max("high")).alias("lone")))
    shares = scratch.keep(grams.join(contexts.drop("lone"), ["lang", "size", "context"]).select(
        "lang", "size", "gram", "rest", ((F.col("n") - F.col("cut")) / F.col("all")).alias("share"), (F.col("low") == F.col("high")).alias("lone")))

    # An unseen character is one more than there are.
    below = shares.where("size = 1").groupBy("lang").agg((1 / (F.count("*") + 1)).alias("chance")).select("lang", F.lit("").alias("gram"), "chance", F.lit(False).alias("lone"))
    chances = [scratch.keep(below)]
    for size in range(1, ORDER + 1):
        shorter = chances[-1].select("lang", F.col("gram").alias("shorter"), F.col("chance").alias("below"))
        longer = shares.where(F.col("size") == size).withColumn("shorter", F.substring("gram", 2, ORDER)).join(shorter, ["lang", "shorter"])
        chances.append(scratch.keep(longer.select("lang", "gram", (F.col("share") + F.col("rest") * F.col("below")).alias("chance"), "lone")))
    return (reduce(DataFrame.unionAll, chances).select("lang", "gram", F.lit(_CHANCE).alias("kind"), F.log("chance").alias("value"), "lone")
            .unionAll(contexts.select("lang", F.col("context").alias("gram"), F.lit(_REST).alias("kind"), F.log("rest").alias("value"), "lone")))


def _entries(shards: int):
    """Keys and shards of entries; those without a character before the predicted one belong to all shards."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, starts = _characters(batch.column("gram"), 1)
            sizes, ends, salts = np.diff(starts) - 1, starts[1:] - 1, _salts(batch)
            kind = batch.column("kind").to_numpy()
            keys, before = np.zeros(len(batch), np.uint64), ends - (kind == _CHANCE)
            for size in range(ORDER + 1):
                for k in (_CHANCE, _REST):
                    here = (sizes == size) & (kind == k)
                    keys[here] = _key(_hash(points, ends[here], size), salts[here], k)
            shard = _shard(points[before], salts, shards).astype(np.int32)
            shard[sizes < np.where(kind == _CHANCE, 2, 1)] = -1
            yield pa.RecordBatch.from_arrays([pa.array(shard), pa.array(keys.view(np.int64)), batch.column("value"), batch.column("lone")], ["shard", "key", "value", "lone"])
    return run


class _Table:
    """Values by key, in slots that are three quarters free; a key lies in the first free slot from its own on."""

    def __init__(self, keys: np.ndarray, values: np.ndarray, lone: np.ndarray):
        self._last = np.uint64((1 << max(len(keys) * 4 - 1, 1).bit_length()) - 1)
        self._keys, self._values = np.zeros(int(self._last) + 1, np.uint64), np.zeros(int(self._last) + 1, np.float32)
        self._lone = np.zeros(int(self._last) + 1, bool)
        slot = keys >> np.uint64(1) & self._last
        while len(keys):
            free = self._keys[slot] == 0
            self._keys[slot[free]] = keys[free]
            put = self._keys[slot] == keys
            self._values[slot[put]], self._lone[slot[put]] = values[put], lone[put]
            keys, values, lone, slot = keys[~put], values[~put], lone[~put], (slot[~put] + np.uint64(1)) & self._last

    def find(self, keys: np.ndarray, trusted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values, 0 where a key is missing, and which keys are there; lone entries are missing to trusted texts."""
        slot = keys >> np.uint64(1) & self._last
        held = self._keys[slot]
        astray = np.flatnonzero((held != keys) & (held != 0))
        while len(astray):
            slot[astray] = (slot[astray] + np.uint64(1)) & self._last
            held[astray] = self._keys[slot[astray]]
            astray = astray[(held[astray] != keys[astray]) & (held[astray] != 0)]
        there = held == keys
        known = np.flatnonzero(there & trusted)
        there[known[self._lone[slot[known]]]] = False
        return np.where(there, self._values[slot], 0), there


def _rate(table, shard: int, shards: int):
    """The part of each text's log probability that one shard knows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = table.value
        for batch in slices(batches, "text"):
            points, starts = _characters(batch.column("text"), ORDER - 1)
            salts, known, total = _salts(batch), batch.column("key").to_numpy() & 1 == 1, np.zeros(len(batch))
            every, owners = _places(starts)
            for start in range(0, len(every), PLACES):
                ends, owner = every[start: start + PLACES], owners[start: start + PLACES]
                if shards > 1:
                    mine = _shard(points[ends - 1], salts[owner], shards) == shard
                    ends, owner = ends[mine], owner[mine]
                for size in range(ORDER, -1, -1):
                    trusted = known[owner]
                    value, there = model.find(_key(_hash(points, ends, size), salts[owner], _CHANCE), trusted)
                    total += np.bincount(owner, value, len(batch))
                    ends, owner, trusted = ends[~there], owner[~there], trusted[~there]
                    if size:
                        value, _ = model.find(_key(_hash(points, ends - 1, size - 1), salts[owner], _REST), trusted)
                        total += np.bincount(owner, value, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(np.rint(total * UNIT).astype(np.int64))], ["key", "part"])
    return run


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's key, characters and variety."""
    for batch in slices(batches, "text"):
        data, offsets = byte_view(batch.column("text"))
        starts, ends, bounds = _tokens(data, offsets)
        words = SubstringHash(data)(starts, ends)
        owner = np.repeat(np.arange(len(batch)), np.diff(bounds))
        within = np.flatnonzero(owner[1:] == owner[:-1])
        held = np.bincount(owner[within], minlength=len(batch))
        # One number sorts by text and then by pair; 40 bits tell the pairs of one text apart.
        pairs = np.sort(owner[within].astype(np.uint64) << np.uint64(40) | mix(words[within] * _STEP + words[within + 1]) >> np.uint64(24))
        different = pairs[np.flatnonzero(np.diff(pairs, prepend=~pairs[:1]))]
        variety = (np.bincount((different >> np.uint64(40)).astype(np.int64), minlength=len(batch)) + 1) / (held + 1)
        size = np.diff(np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))[offsets])
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("lang"), batch.column("key"), pa.array(size), pa.array(variety)],
                                         ["id", "lang", "key", "size", "variety"])


def rate_documents(docs: DataFrame, trusted: DataFrame, quantile: float = QUANTILE, margin: float = MARGIN) -> DataFrame:
    """Perplexity and decision for each row of ``docs`` (``id``, ``text``, ``lang``; other columns are ignored).

    ``trusted`` lists the ``id`` of documents to learn from, all of which are
    used.  A document is kept when its perplexity per character is at most
    ``margin`` times the ``quantile`` of its language's trusted documents, and
    its variety not below the same quantile from the other end, divided by
    ``margin``.  Null and empty texts get the average perplexity and are kept.
    Rows without a language are a language of their own.  Languages without
    trusted text cannot be judged: their documents are kept, with null
    perplexities.  Returns ``id``, ``model`` (the language), ``perplexity``,
    ``threshold``, ``variety``, ``least`` and ``keep``.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "language-model")
    trusted = trusted.select("id", F.lit(True).alias("known")).where("id is not null").distinct()
    docs = docs.select("id", F.make_valid_utf8(F.col("text").cast("string")).alias("text"), F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"))
    # The key of a text in its language is odd where the document is trusted.
    key = F.xxhash64("text", "lang").bitwiseAND(F.lit(-2)).bitwiseOR(F.coalesce("known", F.lit(False)).cast("int"))
    docs = join_dimension(docs, trusted, "id", "left").select("id", "text", "lang", key.alias("key"))
    model = scratch.keep(character_model(docs.where("key & 1 = 1"), scratch))

    shards = -(-model.count() // SHARD_ENTRIES) or 1
    entries = scratch.keep(model.mapInArrow(_entries(shards), "shard int, key long, value double, lone boolean"))
    parts = []
    for shard in range(shards):
        rows = entries.where(F.col("shard").isin(shard, -1)).select("key", "value", "lone").toArrow()
        table = _Table(rows["key"].to_numpy().view(np.uint64), rows["value"].to_numpy(), rows["lone"].to_numpy())
        rated = docs.mapInArrow(_rate(spark.sparkContext.broadcast(table), shard, shards), "key long, part long")
        # Equal texts have one key and the same sum.
        parts.append(rated.groupBy("key").agg(F.first("part").alias("part")))
    sums = reduce(DataFrame.unionAll, parts).groupBy("key").agg((-F.sum("part") / UNIT).alias("surprise"))

    kind = docs.schema["id"].dataType.simpleString()
    texts = scratch.keep(docs.mapInArrow(_profile, f"id {kind}, lang string, key long, size long, variety double"))
    rated = scratch.keep(texts.join(sums, "key"))
    learned = rated.where("key & 1 = 1")
    means = scratch.keep(learned.groupBy("lang").agg((F.sum("surprise") / F.sum("size")).alias("mean")))
    perplexity = F.exp((STEADY * F.col("mean") + F.col("surprise")) / (STEADY + F.col("size")))
    rated = join_dimension(rated, means, "lang", "left").withColumn("perplexity", perplexity)
    limits = scratch.keep(rated.where("key & 1 = 1").groupBy("lang").agg(
        (F.percentile_approx(F.when(F.col("size") > 0, F.col("variety")), 1 - quantile, 10_000) / margin).alias("least"),
        (F.percentile_approx("perplexity", quantile, 10_000) * margin).alias("threshold")))
    return join_dimension(rated, limits, "lang", "left").select(
        "id", F.col("lang").alias("model"), "perplexity", "threshold", "variety", "least",
        F.coalesce((F.col("perplexity") <= F.col("threshold")) & ((F.col("variety") >= F.col("least")) | (F.col("size") == 0)), F.lit(True)).alias("keep"))


def _trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.where("quality = 1 and toxic = 0").select(F.col("doc_id").alias("id"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The perplexity of every document and whether it passes as running text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text", "lang")
    return rate_documents(docs, _trusted(spark, data_dir)).withColumnRenamed("id", "doc_id")


def drop_unlikely(docs: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """``docs`` without the documents that the model of trusted text finds unlikely; rows without an id stay."""
    rated = rate_documents(docs.select(F.col("doc_id").alias("id"), "text", "lang"), _trusted(spark, data_dir))
    return join_dimension(docs, rated.where("not keep").select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti")
