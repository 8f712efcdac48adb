"""Mix sources to target weights by temperature.

A source with share p of all tokens gets a weight in proportion to p ** a.  The
exponent a = 1 keeps the shares, a = 0 makes all sources equal.  It is found by
bisection, as the flattest mix that keeps to a repetition limit or as the mix
of a given entropy.  Each source's budget of tokens is then read off in passes:
its documents lie in blocks, every pass goes through the blocks in a new
permuted order, and the last pass stops where the budget is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripforge.llm.scratch import Scratch
from tripforge.operators.joins import join_dimension

MAX_REPETITION = 2.0
BLOCK_TOKENS = 250_000
#: Each pass over the sources tries this many exponents, as so many halvings would.
TRIALS, ROUNDS = 31, 6


def _exponent(shares: DataFrame, fits) -> float:
    """The smallest exponent from 0 to 1 for which ``fits`` holds; it holds from there on.

    ``fits`` gets the sum of the powers, the sum of powers times their
    logarithm, and the smallest and largest share.
    """
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        trials = [low + (high - low) * k / (TRIALS + 1) for k in range(TRIALS + 1)]
        power = [F.pow("share", F.lit(a)) for a in trials]
        row = shares.agg(F.min("share"), F.max("share"), *(F.sum(p) for p in power), *(F.sum(p * F.log(p)) for p in power)).first()
        n = len(trials)
        good = [a for k, a in enumerate(trials) if fits(a, row[2 + k], row[2 + n + k], row[0], row[1])]
        step = (high - low) / (TRIALS + 1)
        high = good[0] if good else high
        low = max(low, high - step)
        if high == 0:
            break
    return high


def _inside(turn: str) -> Column:
    """A document's place in its block, from 0 to 1, new in every pass."""
    return F.pmod(F.xxhash64("doc_id", F.col(turn).cast("int")), F.lit(1 << 30)) / F.lit(float(1 << 30))


def mix_sources(docs: DataFrame, max_repetition: float = MAX_REPETITION, entropy: float | None = None, budget: int | None = None) -> DataFrame:
    """Repeat the rows of ``docs`` (``doc_id``, ``text``, ``source`` and others) as the mix asks.

    Tokens are words, ``budget`` of them in the whole mix, as near as whole
    documents allow; sources may then be read in part.  A budget beyond
    ``max_repetition`` times all tokens is lowered to that.  Without one, it is
    the smallest that reads every source at least once.  With ``entropy`` (in nats) the mix has at least that entropy,
    as near to the original shares as possible; otherwise it is the flattest in
    which no source is read more than ``max_repetition`` times.  Returns the
    columns of ``docs`` with ``n_tokens``, ``pass`` (from 0) and ``slot`` added
    (columns of those names are replaced; all others pass through, whatever their names).  Rows in order of ``slot``, from 0 to
    about 1, are the mixed stream, each source spread evenly over it.

    A null source is a source of its own.  Null and empty texts have no tokens
    and are read with their block; a source without tokens is read once.  Rows
    that repeat a ``doc_id`` share its place.
    """
    scratch = Scratch(docs.sparkSession, "mixing")
    docs = docs.drop("n_tokens", "pass", "slot")
    words = F.coalesce(F.regexp_count(F.col("text"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    origin = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # never null
    sized = scratch.keep(docs.select("doc_id", origin.alias("_source"), words.alias("n_tokens")))

    sources = scratch.keep(sized.groupBy("_source").agg(F.sum("n_tokens").alias("tokens")))
    total = sources.agg(F.sum("tokens")).first()[0] or 0
    shares = sources.where("tokens > 0").select((F.col("tokens") / F.lit(float(max(total, 1)))).alias("share"))
    readings = min((budget or 0) / max(total, 1), max_repetition)
    if total == 0:
        exponent, largest = 1.0, 1.0
    elif entropy is None and budget is not None:
        exponent = _exponent(shares, lambda a, s, t, low, high: readings * low ** (a - 1) / s <= max_repetition)
        largest = 1.0
    elif entropy is None:
        exponent = _exponent(shares, lambda a, s, t, low, high: (high / low) ** (1 - a) <= max_repetition)
        largest = shares.agg(F.max("share")).first()[0]
    else:
        # Entropy falls as the exponent grows: find where it first drops below the target.
        exponent = _exponent(shares, lambda a, s, t, low, high: math.log(s) - t / s <= entropy)
        largest = shares.agg(F.max("share")).first()[0]

    # A source is read scale * share ** (exponent - 1) times; without a budget that is once for the largest.
    scale, least = largest ** (1 - exponent), 1.0
    if budget is not None and total > 0:
        scale, least = readings / shares.agg(F.sum(F.pow("share", F.lit(exponent)))).first()[0], 0.0
    share = F.greatest("tokens", F.lit(1)) / F.lit(float(max(total, 1)))
    times = F.when(F.col("tokens") > 0, F.lit(scale) * F.pow(share, F.lit(exponent - 1))).otherwise(1.0)
    plan = sources.select(
        "_source", F.greatest(F.lit(least), times).alias("times"), F.ceil((F.col("tokens") + 1) / BLOCK_TOKENS).cast("int").alias("blocks"))
    plan = plan.join(sources, "_source").withColumns({
        "passes": F.floor("times"), "rest": F.round((F.col("times") - F.floor("times")) * F.col("tokens"))})

    def in_block(df: DataFrame) -> DataFrame:
        return join_dimension(df, plan, "_source", "inner").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))

    # Every pass has its own order of the blocks.  The last one takes whole blocks, then part of one.
    turns = plan.withColumn("pass", F.explode(F.sequence(F.lit(0), F.col("passes").cast("int"))))
    turns = turns.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    turns = scratch.keep(turns.select("_source", "pass", "passes", "rest", "block", (F.row_number().over(
        Window.partitionBy("_source", "pass").orderBy(F.xxhash64("block", "pass"), "block")) - 1).alias("turn")))
    last = turns.where("pass = passes").join(in_block(sized).groupBy("_source", "block").agg(F.sum("n_tokens").alias("tokens")), ["_source", "block"])
    so_far = F.sum("tokens").over(Window.partitionBy("_source").orderBy("turn"))
    blocks = scratch.keep(last.withColumn("left", F.col("rest") - so_far + F.col("tokens")).where("left > 0")
                          .select("_source", "block", "left", (F.col("left") >= F.col("tokens")).alias("whole")))
    cut = in_block(sized).join(F.broadcast(blocks.where("not whole")), ["_source", "block"])
    inner = Window.partitionBy("_source").orderBy(_inside("passes"), "doc_id")
    taken = scratch.keep(cut.withColumn("before", F.sum("n_tokens").over(inner) - F.col("n_tokens")).where("before < left")
                         .select("doc_id", F.lit(True).alias("_taken")).distinct())

    given = F.struct(*(docs[f"`{name}`"] for name in docs.columns))  # apart from the columns made here
    rows = in_block(docs.select(given.alias("given"), "doc_id", origin.alias("_source"), words.alias("n_tokens")))
    rows = join_dimension(rows, blocks.select("_source", "block", "whole"), ["_source", "block"], "left")
    rows = join_dimension(rows, taken, "doc_id", "left")
    copies = F.col("passes") + F.when(F.col("whole") | F.col("_taken"), 1).otherwise(0)
    rows = rows.withColumn("pass", F.explode(F.slice(F.sequence(F.lit(0), copies.cast("int")), F.lit(1), copies.cast("int"))))

    rows = join_dimension(rows, turns.select("_source", "pass", "block", "turn"), ["_source", "pass", "block"], "inner")
    slot = (F.col("pass") + (F.col("turn") + _inside("pass")) / F.col("blocks")) / F.col("times")
    return rows.withColumn("slot", slot).select("given.*", "n_tokens", "pass", "slot")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reading of each document in the mix of sources, with its place in the stream."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return mix_sources(docs).select("doc_id", "source", "n_tokens", "pass", "slot")
