"""The string kernel against its plain definition, and how well it tells made-up languages apart."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tripforge.llm import string_kernel as sk

SYLLABLES = {"a": "ka lo mi ne ru ta sha", "b": "ka lö mi nü ru tä sho", "c": "ка ло ми не ру та ша", "d": "天 地 玄 黄 宇 宙 洪"}


def text(lang, seed):
    rng = random.Random(f"{lang}{seed}")
    return " ".join("".join(rng.choice(SYLLABLES[lang].split()) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(3, 60)))


def presence(value):
    data = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in value.encode())
    return {data[i: i + n] for n in (1, 2, 3) for i in range(len(data) - n + 1)}


def as_number(gram):
    return int.from_bytes(b"\x01" + gram, "big")


def test_kernel_is_the_shared_share_of_grams():
    values = ["ka lo mi", "ka-ka", "天地", "x", "lo mi ka"]
    grams = np.array(sorted({as_number(g) for v in values for g in presence(v)}))
    batch = pa.RecordBatch.from_pydict({"text": values})
    held = np.concatenate([held for _, held in sk._Presence(grams).blocks([batch])])
    sets = [presence(v) for v in values]
    expected = [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in sets] for a in sets]
    assert np.allclose(held @ held.T, expected, atol=1e-6)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, text(lang, i), lang) for lang in SYLLABLES for i in range(30)]
    rows += [(None, "ka lo", "z"), (900, None, "z"), (901, "", "z"), (902, "12 34", "z"), (903, "ka lo", None)]
    return sk.learn(spark.createDataFrame(rows, "id long, text string, lang string"))


def test_only_usable_rows_teach(model):
    assert model.languages == list(SYLLABLES)


def test_unseen_texts_are_told_apart(spark, model, monkeypatch):
    rows = [(f"{lang}{i}", text(lang, 1000 + i), "b") for lang in SYLLABLES for i in range(50)]
    found = sk.predict(spark.createDataFrame(rows, "id string, text string, lang_pred string"), model).collect()
    assert len(found) == 200 and all(0 <= r.score <= 1 for r in found)
    assert np.mean([r.lang_pred == r.id[0] for r in found]) >= 0.97


def test_odd_texts(spark, model):
    rows = [(1, None), (2, ""), (3, " 12\n!"), (4, "KA LO MI RU SHA"), (None, "ша та ру"), (5, "ша та " * 500_000), (5, "ша та"), (6, "x")]
    found = [(r.id, r.lang_pred) for r in sk.predict(spark.createDataFrame(rows, "id long, text string"), model).collect()]
    assert found[:7] == [(1, "und"), (2, "und"), (3, "und"), (4, "a"), (None, "c"), (5, "c"), (5, "c")]
    assert found[7][1] in SYLLABLES


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "id long, text string, lang string")
    model = sk.learn(empty)
    assert sk.predict(empty, model).collect() == []
    assert [tuple(r) for r in sk.predict(spark.createDataFrame([(1, "ka")], "id long, text string"), model).collect()] == [(1, "und", 0.0)]


def test_held_out_documents_keep_their_language(spark, sf01):
    found = sk.document_languages(spark, sf01).where("held_out").join(
        spark.read.parquet(f"{sf01}/documents.parquet").where("text is not null and lang is not null"), "doc_id")
    right, rows = found.selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert right >= 0.98 * rows > 100
