"""Turns raw documents into a mixed, de-duplicated and encoded training corpus.

Each stage reads what its predecessor kept, in the columns of ``documents``.  Mixing adds each
document's position in the mix, since files of a table are read back in any order; the last stage puts the
documents in that order and returns their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from aqflow.llm import bpe, chunks, mixing, near_duplicates, quality
from aqflow.llm.workers import ship_package
from aqflow.session import new_run_dir
from aqflow.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the table ``labels``, rejects."""
    ship_package(spark)
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.keep_accepted(docs, quality.train(docs, labels))


def keep_distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    ship_package(spark)
    dropped = near_duplicates.near_duplicate_classes(docs).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that an earlier document holds; documents left without words go."""
    ship_package(spark)
    cut = chunks.without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document a ``mix_position``, by which every stretch holds the sources by target weight, and sort by it."""
    ship_package(spark)
    return mixing.with_position(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, in the order that mixing gave the documents."""
    ship_package(spark)
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    mixed = docs.repartitionByRange("mix_position").sortWithinPartitions("mix_position")
    return bpe.encode(mixed, vocabulary, "mix_position").withColumnRenamed("mix_position", "position")


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicate removal", keep_distinct),
    ("repeated passage removal", cut_repeats),
    ("source mixing", mix_sources),
    ("token encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's rows in the order of the mix.

    Each result is a table in the shared folder, so a lost executor costs one stage at most.
    """
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs.orderBy("position")
