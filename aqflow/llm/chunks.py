"""Substring de-duplication by content-defined chunks.

A gear rolling hash runs over the bytes of a text.  A chunk begins at a word where the
hash is the largest among the words around it, so the cuts depend only on nearby bytes:
an insertion moves the cuts next to it and no others, and a passage that two texts share
is cut alike in both.  Chunks are compared by digest, two neighbours at a time; every occurrence
of such a pair after the first, in order of document and position, is a repeat.  Runs of repeated
pairs long enough not to be chance are taken out of the text, so chunks that stood in
different places before never add up to a passage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from aqflow.llm.text_arrays import range_hashes, text_slices, word_hashes, word_spans

# A cut has the largest hash among this many words on either side.
REACH = 3
# Words in a chunk at most; where the text offers no cut, one is made.
LONGEST = 64
# Repeated words in a row that are taken out; shorter runs may be chance.
MIN_WORDS = 20

_WINDOW = 16
_GEAR = np.random.default_rng(20240611).integers(1 << 16, size=256, dtype=np.uint16)


def _gear(data: np.ndarray) -> np.ndarray:
    """Rolling hash after each byte, over the last 16 bytes: h = 2 h + gear[byte], modulo 2**16."""
    h, span = _GEAR[data], 1
    while span < _WINDOW:
        longer = h.copy()
        longer[span:] += h[:-span] << np.uint16(span)
        h, span = longer, 2 * span
    return h


def chunk_starts(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Places in ``starts`` of the words that begin a chunk; every text's first word does."""
    n = len(starts)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    inside = starts - offsets[text] >= _WINDOW
    value = np.where(inside, _gear(data)[starts - 1].astype(np.int32), -1)
    cut = inside.copy()
    for d in range(1, REACH + 1):
        same = text[d:] == text[:-d]
        cut[d:] &= ~same | (value[d:] > value[:-d])
        cut[:-d] &= ~same | (value[:-d] >= value[d:])
    cut[at[:-1][np.diff(at) > 0]] = True
    places = np.flatnonzero(cut)
    since = np.arange(n) - np.repeat(places, np.diff(np.append(places, n)))
    return np.flatnonzero(since % LONGEST == 0)


def _chunks(data: np.ndarray, offsets: np.ndarray):
    """Word spans, text offsets among the chunks, and each chunk's first and end word."""
    starts, ends, at = word_spans(data, offsets)
    first = chunk_starts(data, offsets, starts, at)
    return starts, ends, np.searchsorted(first, at), first, np.append(first[1:], len(starts))


def chunk_table(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, place, digest)`` of every pair of neighbouring chunks in ``text``, and of every chunk of ``min_words`` by itself.

    Chunks count from 0 in each document.  ``place`` is twice the number of a pair's second chunk, or twice a single one's and one.
    """
    def run(batches):
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1)):
                starts, ends, at, first, last = _chunks(data, offsets)
                words = word_hashes(data, starts, ends, lower=False)
                text = np.repeat(np.arange(end - row), np.diff(at))
                place = np.arange(len(first)) - at[text]
                second, single = np.flatnonzero(place > 0), np.flatnonzero(last - first >= min_words)
                # A pair's digest also tells where its border lies.
                pairs = range_hashes(words, first[second - 1], last[second]) ^ (first[second] - first[second - 1]).astype(np.uint64)
                digests = np.concatenate([pairs, range_hashes(words, first[single], last[single])])
                ids = batch.column(0).slice(row, end - row).take(pa.array(np.concatenate([text[second], text[single]])))
                places = np.concatenate([2 * place[second], 2 * place[single] + 1]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([ids, pa.array(places), pa.array(digests.view(np.int64))], ["doc_id", "place", "digest"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, place int, digest long")


def _cleaned(text_at: int, min_words: int):
    """Replace the text in column ``text_at`` and the last two columns, repeated places and their first documents."""
    def run(batches):
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(text_at)):
                part = batch.slice(row, end - row)
                places = part.column(part.num_columns - 2).fill_null([])
                starts, ends, at, first, last = _chunks(data, offsets)
                found = places.flatten().to_numpy(zero_copy_only=False)
                found_at = found // 2 + np.repeat(at[:-1], places.value_lengths().to_numpy())
                # Whether a chunk goes on from the one before it, and whether it is repeated at all.
                joined, marked = np.zeros(len(first) + 1, bool), np.zeros(len(first) + 1, bool)
                joined[found_at[found % 2 == 0]] = True
                marked[found_at] = True
                marked[:-1] |= joined[1:]
                opens = np.flatnonzero(marked[:-1] & ~joined[:-1])
                closes = np.flatnonzero(marked[:-1] & ~joined[1:])
                long = last[closes] - first[opens] >= min_words
                opens, closes = opens[long], closes[long]
                text = np.searchsorted(at, opens, "right") - 1
                # A run ends where the next chunk's first word begins, or with its text.
                from_byte = starts[first[opens]]
                to_byte = np.where(closes + 1 == at[text + 1], offsets[text + 1], np.append(starts, 0)[last[closes]])
                words = np.zeros(end - row, np.int64)
                np.add.at(words, text, last[closes] - first[opens])
                each = np.searchsorted(text, np.arange(end - row + 1))
                kept, spans = part.column(text_at).to_pylist(), [[] for _ in words]
                for i in np.flatnonzero(words):
                    a, left = offsets[i], []
                    for j in range(each[i], each[i + 1]):
                        left.append(data[a:from_byte[j]])
                        a = to_byte[j]
                        spans[i].append({"start": int(from_byte[j] - offsets[i]), "end": int(a - offsets[i])})
                    kept[i] = b"".join(p.tobytes() for p in [*left, data[a:offsets[i + 1]]]).decode()
                columns = part.columns
                columns[text_at] = pa.array(kept, pa.string())
                columns[-2:] = pa.array(words), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), columns[-1]
                yield pa.RecordBatch.from_arrays(columns, [str(i) for i in range(len(columns))])
    return run


def _with_repeats_cut(docs: DataFrame, min_words: int) -> DataFrame:
    """``docs`` with cleaned texts and the columns ``__words``, ``__spans`` and ``__first``."""
    chunks = chunk_table(docs, min_words)
    first = (chunks.groupBy("digest").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("digest", "first"))
    repeats = (chunks.join(first, "digest").where((F.col("doc_id") != F.col("first.doc_id")) | (F.col("place") != F.col("first.place")))
               .groupBy(F.col("doc_id").alias("__id")).agg(F.collect_set("place").alias("__places"), F.collect_set("first.doc_id").alias("__first")))
    rows = docs.join(repeats, F.col("doc_id").cast("long") == F.col("__id"), "left").select(*docs.columns, "__places", "__first")
    schema = T.StructType([*docs.schema.fields, *T._parse_datatype_string(
        "__words long, __spans array<struct<start: long, end: long>>, __first array<long>").fields])
    return rows.mapInArrow(_cleaned(docs.columns.index("text"), min_words), schema)


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Each document's text without passages that an earlier document or place holds already.

    Returns ``doc_id``, ``text``, ``removed_words``, ``removed`` (byte spans taken out of the UTF-8
    text) and ``first_docs`` (documents that hold the first copy of a repeated chunk).  The first
    copy of every chunk stays, so nothing is lost from the corpus.  A null text stays null.  Of rows
    with one ``doc_id``, each is cleaned; they count as one document, whose chunks lie at the same places.
    """
    return _with_repeats_cut(docs.select(F.col("doc_id").cast("long"), "text"), min_words).select(
        "doc_id", "text", F.col("__words").alias("removed_words"), F.col("__spans").alias("removed"),
        F.when(F.col("__words") > 0, F.col("__first")).otherwise(F.array().cast("array<long>")).alias("first_docs"))


def without_repeats(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All columns of ``docs`` with repeated passages taken out of ``text``; documents that consist of them go."""
    cut = _with_repeats_cut(docs, min_words)
    return cut.where((F.col("__words") == 0) | F.col("text").rlike(r"\S")).select(*docs.columns)
