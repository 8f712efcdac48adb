"""The text operators against plain renderings of what they promise, on small made-up texts."""

import hashlib
import random
import re
import tracemalloc
from fractions import Fraction
from types import SimpleNamespace

import pyarrow as pa
import pytest

from tripforge.llm import chunk_dedup, language_model, mixing, ngram_join, pii, segmentation, sharding, suffix_dedup
from tripforge.llm.text_bytes import byte_view

SCHEMA = "id long, text string, noise string"


def prose(seed, words):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "lo", "mi", "ne", "ru", "ta"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


def edited(text, seed, edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(1000)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    out = [None, "", " \t\n", "one", "ONE", "one two three four", "one two three four five", "one  two\nthree four FIVE", "é" * 70, "ab " * 400]
    for k in range(12):
        base = prose(k, 30 + 40 * k)
        out += [base, base.upper()] + [edited(base, n, 1 + n * k // 2) for n in range(4)]
    passage = prose(99, 60)
    out += [f"{prose(200 + k, 50)} {passage} {prose(300 + k, 50)}" for k in range(4)]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in texts], SCHEMA)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i: i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


@pytest.mark.parametrize("similarity", [Fraction(3, 4), Fraction(9, 10)])
def test_similar_sets_link_every_similar_pair(docs, texts, similarity):
    sets, group = {i: shingles(t) for i, t in texts}, {i: i for i, _ in texts}
    for i in sets:
        for j in sets:
            if i < j and len(sets[i] & sets[j]) >= similarity * len(sets[i] | sets[j]) > 0:
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    got = {r.id: (r.n_shingles, r.component_id) for r in ngram_join.similar_sets(docs, similarity=similarity).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_groups_of_near_copies_keep_every_link(spark):
    """Many copies with few to many edits: some are similar to a few of the others only."""
    base = prose(7, 90)
    texts = [edited(base, n, 1 + n % 9) for n in range(260)]
    sets, group = [shingles(t) for t in texts], list(range(260))
    for i in range(260):
        for j in range(i):
            if group[i] != group[j] and 4 * len(sets[i] & sets[j]) >= 3 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got = {r.id: r.component_id for r in ngram_join.similar_sets(docs).collect()}
    assert got == dict(enumerate(group)) and 1 < len(set(group)) < 200



def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert ngram_join.similar_sets(none).count() == 0
    assert suffix_dedup.drop_repeated_windows(none).count() == 0
    assert chunk_dedup.drop_repeated_passages(none).count() == 0
    assert sharding.even_shards(none).count() == 0
    assert pii.find_personal_data(none).count() == 0


def test_windows_of_earlier_texts_go(docs, texts):
    seen, want = set(), {}
    for i, text in texts:
        raw = (text or "").encode()
        gone, windows = bytearray(len(raw)), [raw[k: k + 50] for k in range(len(raw) - 49)]
        for k, window in enumerate(windows):
            if window in seen:
                gone[k: k + 50] = b"x" * 50
        seen.update(windows)
        rest = bytes(c for c, g in zip(raw, gone) if not g)
        want[i] = (len(raw), len(raw) - len(rest), len(re.findall(b"x+", bytes(gone))), hashlib.sha256(rest).hexdigest())
    assert {r[0]: tuple(r)[1:] for r in suffix_dedup.drop_repeated_windows(docs).collect()} == want


def test_blocks_of_many_short_texts_travel_together():
    # Made-up texts; every anchor of every text counts as shared.
    texts = pa.array([" ".join(str(n * k) for k in range(40)) for n in range(1, 200)])
    digits = []
    for i in range(len(texts)):
        chosen = suffix_dedup._anchors(*byte_view(texts.slice(i, 1)))[2]
        digits.append(chosen.view("int64").tolist())
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts))), texts, pa.array(digits, pa.list_(pa.int64()))], ["id", "text", "digits"])
    blocks, = suffix_dedup._blocks(iter([batch]))
    windows = {n: set() for n in range(len(texts))}
    for row in blocks.to_pylist():
        for start in row["starts"]:
            assert texts[row["id"]].as_py().encode()[start:].startswith(row["bytes"])
            windows[row["id"]].update(range(start, start + len(row["bytes"]) - 49))
    assert all(windows[n] == set(range(len(texts[n].as_py()) - 49)) for n in windows)


def test_repeated_passages_stay_once(docs, texts):
    got = {r.id: r for r in chunk_dedup.drop_repeated_passages(docs).collect()}
    plain = dict(texts)
    passage = prose(99, 60)
    holders = [i for i, t in texts if t and passage in t]
    assert got[holders[0]].text == plain[holders[0]]
    for i in holders[1:]:
        assert got[i].n_runs == 1 and got[i].n_removed >= chunk_dedup.MIN_RUN
        assert passage not in got[i].text
    assert got[0].text is None and got[1].text == ""


def test_shards_are_even_and_gapless(docs, texts):
    rows = sharding.even_shards(docs, shards=4).collect()
    sizes = {i: len((t or "").encode()) + 1 for i, t in texts}
    assert {r.id: r["size"] for r in rows} == sizes
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - sum(sizes.values()) / 4) <= 2 * max(sizes.values())


def test_mix_keeps_to_the_repetition_limit(spark):
    rows = [(i, "a b c d", "big") for i in range(400)] + [(1000 + i, "a b c d", "small") for i in range(20)]
    rows += [(2000, None, None), (2001, "", "blank")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, max_repetition=3.0).collect()
    tokens = {s: sum(r.n_tokens for r in got if r.source == s) for s in ("big", "small")}
    assert tokens["big"] == 1600 and abs(tokens["small"] - 240) <= 4
    assert {r.doc_id for r in got} == {r[0] for r in rows}


def test_mix_keeps_every_column_and_the_token_budget(spark):
    names = ["given", "tokens", "times", "turn", "block", "blocks", "passes", "rest", "whole", "left", "_source", "_taken", "a.b"]
    rows = [(i, "w " * 10, "big" if i < 300 else "small" if i < 400 else None, *(f"{n}{i}" for n in names)) for i in range(420)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"`{n}` string" for n in names))
    for budget in (1000, 6000, 50_000):
        mixed = mixing.mix_sources(docs, max_repetition=2.0, budget=budget)
        assert mixed.columns == [*docs.columns, "n_tokens", "pass", "slot"]
        got = mixed.collect()
        assert all(tuple(row)[:len(docs.columns)] == rows[row.doc_id] for row in got)
        assert abs(sum(row.n_tokens for row in got) - min(budget, 8400)) <= 30
        assert max(row["pass"] for row in got) <= 1 and abs(sum(row.slot for row in got) / len(got) - 0.5) < 0.1
    assert mixing.mix_sources(docs.limit(0), budget=10).count() == 0


def test_short_exact_copies_go(spark):
    docs = spark.createDataFrame([(1, "a short text", None), (2, "a short text", None), (3, "a short text too", None), (4, "", None), (5, "", None)], SCHEMA)
    assert {r.id: r.text for r in chunk_dedup.drop_repeated_passages(docs).collect()} == {1: "a short text", 2: "", 3: "a short text too", 4: "", 5: ""}


def test_model_rejects_marks_and_keeps_prose(spark):
    clean = [(i, prose(i, 60), "en") for i in range(80)]
    # Made-up noise for the test.
    junk = [(1000 + i, " ".join(w.upper() + "!!" for w in prose(i, 60).split()), "en") for i in range(10)]
    docs = spark.createDataFrame([*clean, *junk, (5000, None, None), (5001, "", "xx")], "id long, text string, lang string")
    trusted = spark.createDataFrame([(i,) for i in range(40)], "id long")
    kept = {r.id for r in language_model.rate_documents(docs, trusted).where("keep").collect()}
    assert len(kept & set(range(80))) >= 78 and not kept & {r[0] for r in junk} and {5000, 5001} <= kept
    assert language_model.rate_documents(docs, trusted.limit(0)).where("not keep").isEmpty()


def test_repeated_words_and_junk_in_any_script_go(spark):
    """Trusted prose in made-up Cyrillic words; the junk is made up too."""
    script = str.maketrans("kalomineruts", "каломинерутс")
    clean = [(i, prose(i, 80).translate(script), "ru") for i in range(120)]
    repeats = [(1000 + i, " ".join([prose(i, 1).translate(script)] * 80), "ru") for i in range(10)]
    junk = [(2000 + i, " ".join(w[::-1] + "жщ" for w in prose(i, 80).translate(script).split()), "ru") for i in range(10)]
    docs = spark.createDataFrame([*clean, *repeats, *junk], "id long, text string, lang string")
    kept = {r.id for r in language_model.rate_documents(docs, docs.where("id < 60").select("id")).where("keep").collect()}
    assert len(kept & set(range(120))) >= 112 and max(kept) < 1000


def test_every_language_has_a_model_and_limits_of_its_own(spark):
    """Seventy made-up languages; each one's prose is junk in the next."""
    def speak(k, seed):
        return " ".join(f"{w}{k}" for w in prose(seed, 40).split())

    rows = [(100 * k + i, speak(k, i), f"l{k}") for k in range(70) for i in range(12)]
    rows += [(100 * k + 99, speak(k + 1, 5), f"l{k}") for k in range(70)]
    docs = spark.createDataFrame(rows, "id long, text string, lang string")
    rated = language_model.rate_documents(docs, docs.where("id % 100 < 12").select("id")).collect()
    assert {r.model for r in rated} == {f"l{k}" for k in range(70)}
    assert not [r.id for r in rated if r.keep and r.id % 100 == 99]


def test_perplexity_is_that_of_a_kneser_ney_model(spark, monkeypatch):
    """Against the textbook formulas, whose probabilities add up to 1 after every context; a model in one shard or in many is the same."""
    from collections import Counter
    from math import exp, log

    def cuts(counts):
        n1, n2, n3, n4 = (max(sum(c == k for c in counts), 1) for k in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        found = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
        return [0] + [min(max(cut, 0.1), most) for cut, most in zip(found, (0.95, 1.9, 2.9))]

    def grams(text, size):
        text = "\n" * (size - 1) + text
        return [text[i: i + size] for i in range(len(text) - size + 1)]

    order, texts = language_model.ORDER, [prose(i, 90) for i in range(12)]
    levels = {order: Counter(g for t in texts for g in grams(t, order))}
    for size in range(order - 1, 0, -1):
        levels[size] = Counter(g[1:] for g in levels[size + 1])
    cut = {size: cuts(level.values()) for size, level in levels.items()}
    after = {}
    for size, level in levels.items():
        for g, n in level.items():
            after.setdefault((size, g[:-1]), []).append(n)

    def chance(gram):
        if not gram:
            return 1 / (len(levels[1]) + 1)
        size, below = len(gram), chance(gram[1:])
        counts = after.get((size, gram[:-1]))
        if not counts:
            return below
        n = levels[size][gram]
        return (n - cut[size][min(n, 3)] + sum(cut[size][min(k, 3)] for k in counts) * below) / sum(counts)

    assert all(abs(sum(chance(context + c) for c in [*levels[1], "?"]) - 1) < 1e-9 for context in ["\n\n\n\n", "kalo", "zzzz", "a lo"])
    monkeypatch.setattr(language_model, "STEADY", 0)
    new = prose(77, 50) + " Ünknown 😀 " + texts[3]
    docs = spark.createDataFrame([*((i, t, "en") for i, t in enumerate(texts)), (50, new, "en")], "id long, text string, lang string")
    expected = exp(-sum(log(chance(g)) for g in grams(new, order)) / len(new))
    for entries in (language_model.SHARD_ENTRIES, 500):
        monkeypatch.setattr(language_model, "SHARD_ENTRIES", entries)
        got = language_model.rate_documents(docs, docs.where("id < 50").select("id")).where("id = 50").first().perplexity
        assert abs(got / expected - 1) < 1e-4


def test_personal_data_by_pattern_and_context(spark):
    # Made-up addresses and numbers.
    rows = [(i, f"please dial +1 ({200 + i}) 555-{1000 + i} today", None) for i in range(12)]
    rows += [(50, "please dial (201) 555-9999 today or mail a@b.c_d@e.f", None), (51, "x@y@z.com 300.1.1.1 1.2.3.4.5.6.7.8", None),
             (52, "😀 4111 1111 1111 1111 and 4111 1111 1111 1112", None), (53, None, None), (54, "1 " * 9000, None), (55, "a@" + "b." * 5000, None),
             (56, "Dial 555.123.4567, or dial 3 times", None), (57, 'api_key = "9a8b7c6d5e4f" here', None), (58, "call it jane-like or 12 555", None)]
    found = {r.id: r for r in pii.find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [(s.start, s.end) for s in found[0].phone] == [(12, 29)]
    assert [(s.start, s.end) for s in found[50].email] == [(41, 46), (46, 52)]
    assert [(s.kind, s.start, s.end) for s in found[50].learned] == [("phone", 12, 26)]
    assert [(s.start, s.end) for s in found[51].email] == [(2, 9)] and len(found[51].ip) == 2
    assert [(s.start, s.end) for s in found[52].card] == [(2, 21)]
    assert found[53].phone == [] and found[54].card == []
    assert [(s.kind, s.start, s.end) for s in found[56].learned] == [("phone", 5, 17)]
    assert [(s.kind, s.start, s.end) for s in found[57].learned] == [("secret", 11, 23)]
    assert found[58].learned == []


def test_contexts_are_learned_until_none_is_new(spark):
    # Made-up numbers: each word surrounds numbers that the word before it gave away, and a few that only the next one repeats.
    rows, known = [], [f"+1 (201) 555-{1000 + i}" for i in range(500)]
    for turn, (word, fresh) in enumerate([("dial", 100), ("ring", 20), ("reach", 5), ("fax", 1)]):
        new = [f"555-{turn}-{1000 + i}" for i in range(fresh)]
        rows += [(len(rows) + i, f"{word} {number}", None) for i, number in enumerate(known + new)]
        known = new
    found = pii.find_personal_data(spark.createDataFrame(rows, SCHEMA)).where("id = %d" % (len(rows) - 1)).first()
    assert [(s.kind, s.start, s.end) for s in found.learned] == [("phone", 4, 14)]


def test_fixed_patterns_match_a_plain_search(spark):
    # Made-up texts of the characters that the patterns turn on.
    rng = random.Random(5)
    texts = [(i, "".join(rng.choice(["a", "b@", "@c.d", ".", "+", "+1 20", "-", " ", " (", ") ", "255", "7", "300.", "4111 1111 ", "x\n", "é"])
                         for _ in range(rng.randint(0, 60)))) for i in range(600)]
    docs = spark.createDataFrame([(*row, None) for row in texts], SCHEMA)

    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[^0-9]", "", m)) <= 19 and luhn(re.sub("[^0-9]", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    found = {r.id: r for r in pii.find_personal_data(docs).collect()}
    assert len(found) == len(texts)
    for key, text in texts:
        for kind, (pattern, valid) in rules.items():
            assert [(s.start, s.end) for s in found[key][kind]] == [m.span() for m in re.finditer(pattern, text or "") if valid(m[0])]


def test_masks_follow_the_text_not_the_id(spark):
    # Made-up addresses.
    rows = [(1, "mail me@home.org now", "x"), (2, None, "y"), (1, "no address in this one", "z"), (None, "me@home.org", "x"), (3, "", "x")]
    masked = pii.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string, kind string")).collect()
    assert sorted(map(tuple, masked), key=str) == sorted(
        [(1, "mail [EMAIL] now", "x"), (2, None, "y"), (1, "no address in this one", "z"), (None, "[EMAIL]", "x"), (3, "", "x")], key=str)


def test_sampled_encodings_differ_and_decode(docs, texts):
    rows = segmentation.decode(segmentation.sample_encodings(docs.withColumnRenamed("id", "key"), samples=4)).collect()
    plain, seen = dict(texts), {}
    for r in rows:
        assert r.text == plain[r.key]
        seen.setdefault(r.key, []).append(None if r.pieces is None else tuple(r.pieces))
    assert all(len(set(s)) == len(s) for s in seen.values())
    assert len(seen[9]) == 4 and len(seen[1]) >= 1 and seen[0] == [None]


def test_encoding_a_batch_takes_little_memory():
    # Made-up words, nearly all different, so that no lattice serves twice.
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices("etaoinshrdlu", k=6)) for _ in range(300)) for _ in range(500)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(500)), pa.array(texts)], ["key", "text"])
    vocabulary = SimpleNamespace(value=segmentation.Vocabulary(segmentation._model_path(None)))
    tracemalloc.start()
    rows = sum(len(out) for out in segmentation._encode(vocabulary, 2)(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 1000 and peak < 250e6


def test_samples_follow_the_model(spark):
    """The first sample of one short text, over many keys, falls on each segmentation by its probability."""
    docs = spark.createDataFrame([(k, "the") for k in range(4000)], "key long, text string")
    rows = segmentation.sample_encodings(docs, samples=2).where("sample = 1").groupBy("pieces").agg({"log_probability": "max", "*": "count"}).collect()
    from math import exp
    for r in rows:
        assert abs(r["count(1)"] / 4000 - exp(r["max(log_probability)"])) < 0.04


def test_long_runs_and_indentation_use_every_piece(spark):
    """The chance of a sample does not depend on how long the run is that it stands in."""
    import os

    import numpy as np

    words = segmentation.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], segmentation.MODEL))
    assert {raw for raw in words.bytes.values() if len(raw) > 1 and not raw.strip(b" ")}
    texts = ["的" * 40, "x" + " " * 12 + "y", "https://example.org/" + "information" * 12, "中文的人" * 30]
    docs = spark.createDataFrame([(1000 * k + i, t) for k, t in enumerate(texts) for i in range(40)], "key long, text string")
    rows = segmentation.decode(segmentation.sample_encodings(docs)).collect()
    assert all(r.text == texts[r.key // 1000] for r in rows)
    used = [[words.bytes[p] for r in rows if r.key // 1000 == k for p in r.pieces] for k in range(4)]
    assert any(len(p) > 2 and not p.strip(b" ") for p in used[1])
    # Besides the space before the text, single bytes come by chance only; no cut forces them.
    assert sum(len(p) == 1 and p != b" " for p in used[0]) < len(used[0]) / 50
    # Nothing that a piece reaches across is a cut.
    data = texts[2].encode()
    for cut in words.cuts(np.frombuffer(data, np.uint8)).tolist():
        assert not any(data[a:b] in set(words.bytes.values()) for a in range(max(cut - 20, 0), cut) for b in range(cut + 1, cut + 20))


def test_one_row_of_each_group_stays(spark):
    a, b = prose(1, 60), prose(2, 60)
    rows = [(5, a, "x"), (5, a, "y"), (7, edited(a, 1, 1), "x"), (None, a, "x"), (None, b, "x"), (None, b, "y"), (8, "", "x"), (9, None, "x")]
    kept = ngram_join.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, b), (5, a), (8, ""), (9, "")]
