"""Personal data in texts: fixed patterns, and contexts learned from what they find.

Email addresses, IP addresses, card and phone numbers are found by pattern, and
values that the text itself names as a key, token or password by that name.
They then seed a bootstrap over every possible identifier: a run of digit groups
such as ``(201) 555-9999``, or letters and digits joined by marks such as
``jane(at)home``.  The word before and the word after one are its patterns.  A
pattern is trusted as far as the identifiers it surrounds are known; those it
surrounds besides, if about as long as the known ones, become known in turn, until
no pattern is new.  That way a mistyped card number or a local phone number is
found where its context gives it away.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripforge.llm.scratch import Scratch
from tripforge.operators.joins import join_dimension

KINDS = ("email", "ip", "card", "phone")
#: Possessive forms, and starts only where a match can begin, keep the scan linear on long runs.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: What a text must hold to be searched for a kind at all.
HINTS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
BYTE = r"0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

WORD = r"[\p{L}\p{N}_]"
#: A possible identifier has a digit, or letters on both sides of a mark; only digit groups go on across spaces.
CANDIDATE = (r"(?<![\p{L}\p{N}])[+(]{0,2}+(?=[\p{L}\p{N}]\p{L}*+(?:[0-9]|[._%+@()-]++[\p{L}\p{N}])|[0-9])"
             r"(?:[\p{L}\p{N}]++|[._%+@()-]++(?=[\p{L}\p{N}])|(?<=[0-9])[ ().-]{1,3}+(?=[0-9]))++")
#: What stands before a value that is named as a credential.
NAMED = r"(?i)(?:key|token|secret|password|passwd)[\"']?\s*+[=:]\s*+[\"']?$"
SECRET = r"^(?=.*[0-9]).{8,}$"

#: A pattern needs so many different known identifiers, and so large a part of known ones, to be trusted.
MIN_KNOWN, MIN_TRUST = 5, 0.8
#: The least ratio between the lengths of a new identifier and the known ones of its kind.
MIN_FIT = 0.4
SPAN = "struct<kind:string,start:int,end:int>"
#: Numbers summed up in one go.
BLOCK = 128


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return F.regexp_like(value, F.lit(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
    if kind == "card":
        return F.length(_digits(value)).between(13, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def _running_sums(numbers: Column) -> Column:
    """The sums of an array's first one, two, three, ... numbers, made in blocks so that no long array is built by appending."""
    def step(done: Column, number: Column) -> Column:
        return F.concat(done, F.array(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)) + number))

    def cut(whole: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda start: F.aggregate(F.slice(whole, start, F.lit(BLOCK)), F.array().cast("array<int>"), step))

    def shift(done: Column, block: Column) -> Column:
        return F.struct(F.concat(done["offsets"], F.array(done["at"])).alias("offsets"),
                        (done["at"] + F.coalesce(F.try_element_at(block, F.lit(-1)), F.lit(0))).alias("at"))

    def join(blocks: Column) -> Column:
        start = F.struct(F.array().cast("array<int>").alias("offsets"), F.lit(0).alias("at"))
        offsets = F.aggregate(blocks, start, shift, lambda done: done["offsets"])
        return F.flatten(F.zip_with(blocks, offsets, lambda block, offset: F.transform(block, lambda number: number + offset)))

    return _once(_once(numbers, cut), join)


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _found(text: Column, pattern: str, hint: str, valid, make) -> Column:
    """An array of ``make(match)`` for the valid matches, in order.

    A match has its ``start`` and ``end`` in code points, its text as ``match``,
    the text ``before`` it back to the start of the previous match, and the text
    ``after`` it up to the next one.  Splitting at the matches gives what lies
    between them; running sums over the lengths of both give the places.
    """
    def placed(cut: Column) -> Column:
        gaps, matches = cut["gaps"], cut["matches"]
        size = F.size(matches)
        ends = _running_sums(F.zip_with(F.slice(gaps, 1, size), matches, lambda gap, match: F.length(gap) + F.length(match)))
        parts = F.arrays_zip(matches.alias("match"), ends.alias("end"), F.slice(gaps, 1, size).alias("gap"),
                             F.slice(F.concat(F.array(F.lit("")), matches), 1, size).alias("last"), F.slice(gaps, 2, size).alias("after"))
        return F.transform(F.filter(parts, lambda part: valid(part["match"])), lambda part: make(F.struct(
            (part["end"] - F.length(part["match"])).alias("start"), part["end"].alias("end"), part["match"].alias("match"),
            F.concat(part["last"], part["gap"]).alias("before"), part["after"].alias("after"))))

    cut = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches"))
    return F.when(F.regexp_like(text, F.lit(hint)) & F.regexp_like(text, F.lit(pattern)), _once(cut, placed))


def _patterned(text: Column) -> list[Column]:
    """One array of spans for each kind."""
    def spans(kind: str) -> Column:
        found = _found(text, PATTERNS[kind], HINTS[kind], lambda match: _valid(kind, match),
                       lambda match: F.struct(F.lit(kind).alias("kind"), match["start"].alias("start"), match["end"].alias("end")))
        return F.coalesce(found.cast(f"array<{SPAN}>"), F.array().cast(f"array<{SPAN}>"))
    return [spans(kind).alias(kind) for kind in KINDS]


def _mentions(docs: DataFrame) -> DataFrame:
    """Every possible identifier: its place, its length, its two patterns, and its kind where that is known from the start."""
    tokens = _found(F.col("text"), CANDIDATE, ".", lambda match: F.lit(True), lambda match: F.struct(
        match["start"].alias("start"), match["end"].alias("end"), match["match"].alias("token"),
        F.regexp_extract(match["before"], rf"(?<!{WORD}){WORD}++[^\p{{L}}\p{{N}}_]*+$", 0).alias("before"),
        F.regexp_extract(match["after"], rf"^[^\p{{L}}\p{{N}}_]*+({WORD}++)", 1).alias("after")))
    rows = docs.select("id", F.explode(tokens).alias("t")).select("id", "t.*")

    def holds(kind: str) -> Column:
        matches = F.regexp_extract_all("token", F.lit(PATTERNS[kind]), F.lit(0))
        return F.regexp_like("token", F.lit(HINTS[kind])) & F.exists(matches, lambda match: _valid(kind, match))

    kind = F.coalesce(*(F.when(holds(kind), F.lit(kind)) for kind in KINDS),
                      F.when(F.regexp_like("before", F.lit(NAMED)) & F.regexp_like("token", F.lit(SECRET)), F.lit("secret")))
    before = F.regexp_extract("before", rf"^{WORD}++", 0)
    sides = F.array(F.struct(F.lit("before").alias("side"), before.alias("word")), F.struct(F.lit("after").alias("side"), F.col("after").alias("word")))
    return rows.select("id", "start", "end", F.xxhash64("token").alias("token"), kind.alias("kind"), F.explode(sides).alias("s")).select(
        "id", "start", "end", "token", "kind",
        F.when(F.col("s.word") != "", F.xxhash64("s.side", F.regexp_replace(F.lower("s.word"), "[0-9]+", "9"))).alias("pattern"))


def _learned(mentions: DataFrame, scratch: Scratch) -> DataFrame:
    """Places of identifiers that no fixed pattern covers: those named as credentials, and those in trusted patterns."""
    size = F.col("end") - F.col("start")
    links = scratch.keep(mentions.where("pattern is not null").groupBy("pattern", "token").agg(F.min("kind").alias("kind"), F.max(size).alias("size")))
    known = scratch.keep(links.where("kind is not null").groupBy("token").agg(F.min("kind").alias("known"), F.max("size").alias("size")))
    sizes = F.broadcast(scratch.keep(known.groupBy(F.col("known").alias("label")).agg(F.avg("size").alias("usual"))))  # a row for each kind
    fits = F.least("size", "usual") >= MIN_FIT * F.greatest("size", "usual")
    while True:
        counts = links.select("pattern", "token").join(known.select("token", "known"), "token", "left").groupBy("pattern").agg(
            F.count("*").alias("tokens"), *(F.count_if(F.col("known") == kind).alias(kind) for kind in (*KINDS, "secret")))
        best = F.greatest(*(F.struct(F.col(kind).alias("hits"), F.lit(kind).alias("label")) for kind in (*KINDS, "secret")))
        trusted = scratch.keep(counts.select("pattern", "tokens", best.alias("b")).where(
            (F.col("b.hits") >= MIN_KNOWN) & (F.col("b.hits") >= MIN_TRUST * F.col("tokens"))).select("pattern", F.col("b.label").alias("label")).join(sizes, "label"))
        found = join_dimension(links, trusted, "pattern", "inner").where(fits).groupBy("token").agg(
            F.min("label").alias("known"), F.max("size").alias("size"))
        new = scratch.keep(found.join(known, "token", "left_anti"))
        if new.isEmpty():
            break
        known = known.unionByName(new)
    rest = mentions.where("kind is null").withColumn("size", size)
    return join_dimension(rest, trusted, "pattern", "inner").where(fits).select("id", F.col("label").alias("kind"), "start", "end").union(
        mentions.where("kind = 'secret'").select("id", "kind", "start", "end"))


def _apart(learned: DataFrame, based: DataFrame) -> DataFrame:
    """The learned spans that touch no span of a fixed pattern, one for each place."""
    learned = learned.groupBy("id", "start", "end").agg(F.min("kind").alias("kind"))
    fixed = based.select("id", F.explode(F.concat(*KINDS)).alias("s")).select("id", "s.start", "s.end", "s.kind", F.lit(True).alias("fixed"))
    rows = learned.withColumn("fixed", F.lit(False)).unionByName(fixed)
    up = Window.partitionBy("id").orderBy("start", F.desc("fixed")).rowsBetween(Window.unboundedPreceding, 0)
    down = Window.partitionBy("id").orderBy(F.desc("start"), F.desc("fixed")).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("reached", F.max(F.when(F.col("fixed"), F.col("end"))).over(up)).withColumn(
        "coming", F.min(F.when(F.col("fixed"), F.col("start"))).over(down))
    free = (F.coalesce("reached", F.lit(0)) <= F.col("start")) & (F.col("coming").isNull() | (F.col("coming") >= F.col("end")))
    return rows.where(~F.col("fixed") & free)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each row of ``docs`` (``id`` and ``text``; other columns are ignored).

    Returns ``id``, one array per kind (``email``, ``ip``, ``card``, ``phone``)
    with the spans of the fixed patterns, and ``learned`` with those found by
    context only, which may also be of kind ``secret``.  A span has ``kind``, ``start`` and ``end`` in code points,
    the end exclusive.  Null and empty texts have no spans.  Of rows that repeat
    an id, each gets the learned spans of all of them; rows without an id get none.
    """
    scratch = Scratch(docs.sparkSession, "personal-data")
    docs = docs.select(F.col("id").alias("id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    based = scratch.keep(docs.select("id", *_patterned(F.col("text"))))
    learned = _apart(_learned(scratch.keep(_mentions(docs)), scratch), based).groupBy("id").agg(
        F.array_sort(F.collect_set(F.struct("kind", "start", "end"))).cast(f"array<{SPAN}>").alias("learned"))
    return based.join(learned, "id", "left").withColumn("learned", F.coalesce("learned", F.array().cast(f"array<{SPAN}>")))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and a list of the personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(F.col("doc_id").alias("id"), "text")
    found = find_personal_data(docs)

    def learned(kind: str) -> Column:
        return F.filter("learned", lambda s: s["kind"] == kind)

    by_kind = F.concat(*(F.array_sort(F.concat(kind, learned(kind))) for kind in KINDS), learned("secret"))
    return found.select(
        F.col("id").alias("doc_id"), *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(_listed(F.concat(*KINDS)), 256).alias("base_sha256"), _listed(by_kind).alias("spans"),
        F.size(learned("secret")).cast("long").alias("n_secret"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind, as in ``[EMAIL]``.

    ``docs`` has ``doc_id``, ``text`` and any other columns, which stay as they
    are.  Overlapping spans become one, named after the first.  Texts without
    personal data do not change, null texts stay null.
    """
    key = F.md5(F.col("text").cast("binary"))  # spans depend on the text alone, and ids may be missing or repeated
    found = find_personal_data(docs.select(key.alias("id"), "text"))
    spans = F.array_sort(F.transform(F.concat(*KINDS, "learned"), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    found = found.select(F.col("id").alias("_text_key"), spans.alias("_spans")).where(F.size("_spans") > 0).dropDuplicates(["_text_key"])
    text = F.col("text")

    def step(done: Column, s: Column) -> Column:
        fresh = s["start"] >= done["at"]
        gap = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        out = F.when(fresh, F.concat(done["out"], gap, F.lit("["), F.upper(s["kind"]), F.lit("]"))).otherwise(done["out"])
        return F.struct(out.alias("out"), F.greatest(done["at"], s["end"]).alias("at"))

    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))
    masked = F.aggregate("_spans", start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))
    joined = join_dimension(docs.withColumn("_text_key", key), found, "_text_key", "left")
    return joined.withColumn("text", F.when(F.col("_spans").isNull(), text).otherwise(masked)).select(*docs.columns)
