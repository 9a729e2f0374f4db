"""The operators applied to the tables of one folder.

Each function takes a session and a folder of Parquet tables, reads whole tables
and returns the operator's full result.  Tokenizer files come from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from aqflow.llm import ball_tree, bpe, chunks, collocations, mixing, near_duplicates, ngram, quality, shards, token_files, toxicity, vector_pairs
from aqflow.llm.workers import ship_package
from aqflow.sources.tables import read_table


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return read_table(spark, sf_dir, name)


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document by a model of three-word runs trained outside one fold, beside a single-word baseline."""
    return ngram.held_out_scores(_table(spark, sf_dir, "documents"))


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.digests(_table(spark, sf_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"))


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, then list what the files hold."""
    files = token_files.write_token_files(_table(spark, sf_dir, "documents"), _tokenizer("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, files)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's text without passages that occur before, with what was taken out and where it stands first."""
    return chunks.remove_repeats(_table(spark, sf_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class of near duplicates of every document."""
    return near_duplicates.near_duplicate_classes(_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document in an even interleaving of the sources."""
    return mixing.mixed_order(_table(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document by a classifier trained on labels outside one fold."""
    return quality.quality_scores(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of near-equal embeddings of one label."""
    return vector_pairs.similar_vectors(_table(spark, sf_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches, by integer inner product, of every fiftieth embedding."""
    return ball_tree.top_products(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and slot of every document, with shards of equal bytes."""
    return shards.balanced_shards(_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document by a classifier trained on labels outside one fold."""
    return toxicity.toxicity_scores(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language that occur together most beyond chance."""
    return collocations.collocations(_table(spark, sf_dir, "documents"))
