"""Byte-level BPE encoding and decoding by recursive queries.

Each task runs DuckDB on the words of its partition.  A word is a set of rows, one for each
token position, that join the table of merges; every step contracts the leftmost pair of lowest
rank in each word, until no pair of any word is in the table.  Decoding joins token ids
with their bytes and aggregates them in order.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F

from aqflow.llm.segments import PATTERN, SegmentCache, written

# Words a query encodes together, in bytes; text a task decodes together, in tokens.
WORD_BYTES = 400_000
TOKENS = 1_000_000

# ``rank`` and ``pos`` share one number, so that the least is the leftmost pair of lowest rank.
# ``next`` is the token after a row's own, ``span`` the distance to its position.
ENCODE = """
WITH RECURSIVE step(word, pos, token, next, span, n) AS (
  SELECT word, pos, token, next, 1, 0 FROM words
  UNION ALL
  (WITH pair AS MATERIALIZED (
     SELECT step.*, merges.rank FROM step LEFT JOIN merges ON merges.pair = step.token * 4294967296 + step.next),
   least AS MATERIALIZED (
     SELECT word, min(rank::HUGEINT * 4294967296 + pos) AS at, arg_min(span, rank::HUGEINT * 4294967296 + pos) AS span
     FROM pair WHERE rank IS NOT NULL GROUP BY word),
   hit AS MATERIALIZED (
     SELECT least.word, (least.at % 4294967296)::BIGINT AS pos, (least.at // 4294967296)::BIGINT AS token,
            pair.pos AS gone, pair.next, pair.span
     FROM least JOIN pair ON pair.word = least.word AND pair.pos = least.at % 4294967296 + least.span)
   SELECT pair.word, pair.pos,
          CASE WHEN pair.pos = hit.pos THEN hit.token ELSE pair.token END,
          CASE WHEN pair.pos = hit.pos THEN hit.next WHEN pair.pos + pair.span = hit.pos THEN hit.token ELSE pair.next END,
          CASE WHEN pair.pos = hit.pos THEN pair.span + hit.span ELSE pair.span END,
          pair.n + 1
   FROM pair JOIN hit ON hit.word = pair.word WHERE pair.pos <> hit.gone))
SELECT word, list(token ORDER BY pos) AS ids
FROM step JOIN (SELECT word, max(n) AS n FROM step GROUP BY word) USING (word, n)
GROUP BY word ORDER BY word
"""

DECODE = """
SELECT text, string_agg(bytes, '' ORDER BY pos) AS bytes
FROM tokens JOIN vocabulary USING (token) GROUP BY text ORDER BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks, which are also their ids, from a tiktoken file."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


class RecursiveBpe:
    """Encoder and decoder for one vocabulary; every single byte must be a token."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [(ranks[token[:i]], ranks[token[i:]], rank) for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
        left, right, rank = np.array(pairs, np.int64).reshape(-1, 3).T
        self.connection = duckdb.connect(config={"threads": 1, "memory_limit": "200MB"})
        self._table("merges", pair=(left << 32) + right, rank=rank)
        # Latin-1 gives every byte a character, so that partial characters can be joined.
        self._table("vocabulary", token=np.array(list(ranks.values())), bytes=[t.decode("latin-1") for t in ranks])
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)])
        self.split = regex.compile(PATTERN)
        self.cache = SegmentCache(self._segments)

    def _table(self, name: str, **columns) -> None:
        self.connection.register("given", pa.table(columns))
        self.connection.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.connection.unregister("given")

    def _query(self, query: str, name: str, **columns) -> pa.Table:
        self.connection.register(name, pa.table(columns))
        found = self.connection.sql(query).to_arrow_table()
        self.connection.unregister(name)
        return found

    def words(self, words: list[str]) -> list[np.ndarray]:
        """Token ids of each word; words are not empty."""
        out: list[np.ndarray] = []
        data = [w.encode() for w in words]
        at = 0
        while at < len(data):
            end, size = at, 0
            while end < len(data) and (end == at or size + len(data[end]) <= WORD_BYTES):
                size += len(data[end])
                end += 1
            sizes = np.array([len(w) for w in data[at:end]])
            ends = np.cumsum(sizes)
            token = self.of_byte[np.frombuffer(b"".join(data[at:end]), np.uint8)]
            following = np.append(token[1:], -1)
            following[ends - 1] = -1
            found = self._query(ENCODE, "words", word=np.repeat(np.arange(len(sizes)), sizes), pos=np.arange(size) - np.repeat(ends - sizes, sizes),
                                token=token, next=following)["ids"].combine_chunks()
            out += np.split(found.flatten().to_numpy(), found.offsets.to_numpy()[1:-1] - found.offsets[0].as_py())
            at = end
        return out

    def _segments(self, new: list[str]) -> list[np.ndarray]:
        split = [self.split.findall(written(s)) for s in new]
        words = list(dict.fromkeys(w for ws in split for w in ws))
        ids = dict(zip(words, self.words(words)))
        return [ids[ws[0]] if len(ws) == 1 else np.concatenate([np.zeros(0, np.int32), *(ids[w] for w in ws)]) for ws in split]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and each text's offsets in it."""
        return self.cache.texts(texts)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """The bytes of each text's ids."""
        found = self._query(DECODE, "tokens", text=np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)), pos=np.arange(len(ids)), token=ids)
        out = [b""] * (len(offsets) - 1)
        for i, text in zip(found["text"].to_pylist(), found["bytes"].to_pylist()):
            out[i] = text.encode("latin-1")
        return out


@lru_cache(2)
def _tokenizer(path: str) -> RecursiveBpe:
    return RecursiveBpe(read_ranks(path))


def _runs(sizes: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Consecutive rows whose sizes add up to about ``most``."""
    group = np.cumsum(sizes) // most
    cuts = np.flatnonzero(np.diff(group)) + 1
    edges = [0, *cuts.tolist(), len(sizes)]
    return [(a, b) for a, b in zip(edges, edges[1:]) if b > a]


def _id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets - offsets[0], pa.int32()), pa.array(ids[offsets[0]:offsets[-1]], pa.int32()))


def encode(docs: DataFrame, vocabulary: str, *keep: str) -> DataFrame:
    """``(doc_id, ids)``: token ids of every whole text by the tiktoken file ``vocabulary``, without special tokens.

    Columns named in ``keep`` follow, and rows stay in order.  Null and empty texts have no ids.  The file
    must lie at the same path on all workers.
    """
    return _run(docs, vocabulary, False, *keep).select("doc_id", "ids", *keep)


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, ids, decoded)``: as ``encode``, with the bytes that the ids decode to."""
    return _run(docs, vocabulary, True)


def _run(docs: DataFrame, vocabulary: str, back: bool, *keep: str) -> DataFrame:
    def run(batches):
        bpe = _tokenizer(vocabulary)
        for batch in batches:
            sizes = batch.column(1).cast(pa.binary()).fill_null(b"")
            sizes = np.diff(np.frombuffer(sizes.buffers()[1], np.int32)[sizes.offset:sizes.offset + len(sizes) + 1])
            for a, b in _runs(sizes, 2 * TOKENS):
                ids, offsets = bpe.encode([t or "" for t in batch.column(1).slice(a, b - a).to_pylist()])
                decoded = bpe.decode(ids, offsets) if back else [None] * (b - a)
                kept = [c.slice(a, b - a) for c in batch.columns[2:]]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), _id_lists(ids, offsets), pa.array(decoded, pa.binary()), *kept],
                                                 ["doc_id", "ids", "decoded", *keep])
    rows = docs.select(F.col("doc_id").cast("long"), "text", *keep)
    return rows.mapInArrow(run, ", ".join(["doc_id long, ids array<int>, decoded binary", *(f"`{k}` {kind}" for k, kind in rows.dtypes[2:])]))


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, decoded)``: the bytes of ``encoded(doc_id, ids)``; null ids decode to no bytes, unknown ids to nothing."""
    def run(batches):
        bpe = _tokenizer(vocabulary)
        for batch in batches:
            lists = batch.column(1).fill_null([])
            offsets = lists.offsets.to_numpy().astype(np.int64)
            ids = lists.values.to_numpy(zero_copy_only=False)
            for a, b in _runs(np.diff(offsets), TOKENS):
                own = offsets[a:b + 1]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(bpe.decode(ids[own[0]:own[-1]], own - own[0]), pa.binary())], ["doc_id", "decoded"])
    return encoded.select(F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")).mapInArrow(run, "doc_id long, decoded binary")


def digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` of every text, to compare encoders and prove the round trip."""
    return encode_and_decode(docs, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
