"""Ranked search against plain whole-number arithmetic and its SQL."""

import math
import os
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.test_text_operators import prose
from tests.sql_compare import compare
from tripforge.llm import term_ranking as tr


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    counts = [(i, c) for i, c in counts if c]
    n, total = len(counts), sum(sum(c.values()) for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = {}
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 75 + 25 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m))
                        for t in terms(text) if c[t])
            if score:
                scores.append((-score, i))
        if scores:
            out[item] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


def ranked(df):
    out = {}
    for r in df.orderBy("item_id", "rank").collect():
        out.setdefault(r.item_id, []).append((r.id, r.score))
        assert len(out[r.item_id]) == r.rank
    return out


DOCS = [(i, prose(i % 37, 10 + i % 50)) for i in range(150)] + [
    (200, None), (201, ""), (202, "-- !"), (203, "ÉTÉ été Été"), (204, "ka ka ka ka ka"), (None, "ka lo"), (205, "lo " * 30_000), (206, "x9 ab-cd")]
ITEMS = [(0, prose(3, 20)), (1, "KA ka, lo"), (2, None), (3, "..."), (4, "ÉTÉ"), (5, "AB cd X9"), (6, "nowhere"), (7, "ka " * 9000)]


@pytest.mark.parametrize("sizes", [{}, {"PASS_TERMS": 3, "TILE_ITEMS": 2, "TILE_TERMS": 2, "TILE_DOCUMENTS": 7}])
def test_ranking_matches_plain_arithmetic(spark, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(tr, name, value)
    docs = spark.createDataFrame([(i, t, "s") for i, t in DOCS], "id long, text string, score string")
    items = spark.createDataFrame(ITEMS, "id long, text string")
    assert ranked(tr.rank_documents(docs, items, 6)) == plain_ranking(DOCS, ITEMS, 6)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame(DOCS, "id long, text string"), spark.createDataFrame(ITEMS, "id long, text string")
    assert ranked(tr.rank_documents(docs.limit(0), items)) == ranked(tr.rank_documents(docs, items.limit(0))) == {}


def test_products_stay_exact_beyond_double_precision():
    weights, impacts = np.full((1, 3), 2 ** 40 + 1), np.full((3, 2), 999_999)
    assert (tr.exact_product(weights, impacts) == 3 * (2 ** 40 + 1) * 999_999).all()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_benchmark_sources_match_sql(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    compare(tr.benchmark_sources(spark, data_dir), tr.BENCHMARK_SOURCES_SQL, data_dir)
