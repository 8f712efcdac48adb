"""Prepare a text corpus for training, stage by stage.

``STAGES`` lists the stages in order.  Each is a function of the session, the
documents so far and the folder of the input tables.  ``run`` applies them to
the stored documents, and every stage's result is written to the shared folder
before the next one starts, so that a stop loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripforge.llm.language_model import drop_unlikely
from tripforge.llm.mixing import mix_sources
from tripforge.llm.ngram_join import drop_near_duplicates
from tripforge.llm.pii import mask_personal_data
from tripforge.llm.scratch import Scratch
from tripforge.llm.segmentation import encode_documents


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that do not read like trusted text."""
    return drop_unlikely(docs, spark, sf_dir)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with similar word n-grams."""
    return drop_near_duplicates(docs)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(docs)


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources so that no source drowns."""
    return mix_sources(docs).select(*docs.columns)


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text as sampled sequences of pieces."""
    return encode_documents(docs)


STAGES = [
    ("quality classifier", quality),
    ("n-gram Jaccard join", near_duplicates),
    ("personal data", personal_data),
    ("source mixing", mixture),
    ("SentencePiece encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir))
    return docs
