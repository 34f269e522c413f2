"""Turns a document table into token files for training, stage by stage.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage before
left and ``sf_dir`` the folder with the ``labels`` and ``benchmark`` tables. All but the last return the columns of
``docs``. ``run`` writes each stage's result as Parquet and reads it again, so
a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftwise.llm import decontaminate, mixing, near_duplicates, quality_ranking, token_files
from draftwise.session import scratch_path
from draftwise.sources.tables import read_table


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that the quality ranking rejects."""
    return quality_ranking.keep_good(docs, quality_ranking.learn_ranking(docs, read_table(spark, sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops the documents that benchmark passages make up to 5% or more."""
    return decontaminate.remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Brings the sources to their target weights; documents may repeat, in shuffled shards."""
    return mixing.Mix(docs).documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes the token files in the order of the mix and returns each document's place in them."""
    return token_files.encoded_documents(spark, sf_dir, docs, in_order=False)


STAGES = [
    ("quality ranking", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixing", mix),
    ("token files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the ``documents`` table."""
    folder = scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
