"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from aqflow.llm.running_totals import with_running_totals

SHARDS = 24
# Bytes a document takes besides its text.
OVERHEAD = 8


def shard_of(before: Column, total: int, shards: int) -> Column:
    """Shard of a document with ``before`` of ``total`` bytes in front of it, in whole numbers."""
    return F.call_function("div", before.cast("decimal(20,0)") * F.lit(shards).cast("decimal(10,0)"), F.lit(total).cast("decimal(20,0)")).cast("int")


def balanced_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal all documents to ``shards`` runs whose sizes differ by less than two documents.

    Documents are ordered by a hash of their text, so that equal texts lie side by side and
    each shard is a random share of the corpus.  Running byte totals over all of them are cut
    at equal targets; a cut may fall between equal texts, which then lie in two neighbouring shards.  Returns ``doc_id``, ``size`` (UTF-8 bytes and ``OVERHEAD``; null text
    counts as none), ``text_crc32``, ``shard`` and ``slot``, the document's place in its shard.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), (F.octet_length(text) + OVERHEAD).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    placed = with_running_totals(rows, ["text_hash", "doc_id"], "size")
    total = placed.agg(F.max(F.col("before") + F.col("size"))).first()[0] or 1
    cut = shard_of(F.col("before"), total, shards)
    placed = placed.select("doc_id", "size", "text_crc32", "row", cut.alias("shard"))
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))
