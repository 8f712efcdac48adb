"""Both vector searches against a full comparison, with ties and unusable vectors."""

import numpy as np
from pyspark.sql import functions as F

from tripforge.llm import block_search, impact_search


def table(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(300, 12)) / 4)]
    rows += [(1000 + i, rows[7][1]) for i in range(30)]  # ties
    rows += [(2000, None), (2001, [0.1, None] + [0.0] * 10), (2002, [float("nan")] * 12), (2003, [float("inf")] * 12), (2010, [0.0] * 12)]
    return spark.createDataFrame(rows, "id long, embedding array<double>"), rows[:330] + rows[-1:]


def expected(rows, k, change):
    vectors = {i: change(np.array(v)) for i, v in rows}
    out = {}
    for q in (i for i in vectors if i % 10 == 0):
        best = sorted((-float((vectors[q] * v).sum()), i) for i, v in vectors.items() if i != q)[:k]
        out[q] = [i for _, i in best]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.id)
    return out


def test_impact_search_is_exact(spark):
    df, rows = table(spark)
    assert found(impact_search.top_k(df, F.col("id") % 10 == 0, 5)) == expected(rows, 5, lambda v: np.floor(256 * v))


def test_block_search_is_exact(spark):
    df, rows = table(spark)
    rows = [r for r in rows if any(r[1])]
    assert found(block_search.nearest(df, F.col("id") % 10 == 0, 7)) == expected(rows, 7, lambda v: v)


def test_few_candidates(spark):
    df = spark.createDataFrame([(0, [1.0]), (1, [2.0])], "id long, embedding array<double>")
    assert found(block_search.nearest(df, F.col("id") == 0)) == {0: [1]}
    assert found(impact_search.top_k(df.limit(0), F.col("id") == 0, 5)) == {}
