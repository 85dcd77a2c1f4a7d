"""From raw documents to token ids: the steps that prepare a training corpus.

Each step is a function of ``(spark, docs, folder)``.  Its result is written as Parquet, and the
next step reads that table, so a lost executor or a stop costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.llm import lines, mixing, pieces, quality, shingles
from storelens.plans.storage import join_path, materialize


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    return quality.good_documents(docs, spark.read.parquet(join_path(folder, "labels.parquet")))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat an earlier line; the first place of each stays."""
    return lines.drop_boilerplate(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return shingles.one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their source's weight asks for."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return pieces.encode_pieces(docs, pieces.read_model())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_shared_lines),
    ("n-gram Jaccard join", keep_one_of_each),
    ("mixing sources", mix),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All steps over ``documents``."""
    docs = spark.read.parquet(join_path(folder, "documents.parquet"))
    for _, step in STAGES:
        docs = materialize(step(spark, docs, folder))
    return docs
