"""Finds phrases whose words occur together more often than their parts would by chance.

Words are numbered by frequency, most frequent first, and a longer phrase is a pair: the number of
the phrase without its last word, and that word.  Such pairs are counted in square tiles of the
plane of both numbers.  Tiles near the origin hold most occurrences and are counted by direct
address in dense arrays; the others as sorted lists of pairs.  Spark adds up what the tasks
counted.  Frequent pairs are numbered by frequency in turn, and the next round extends them by
a word.  Every part of a frequent phrase is frequent, so nothing else needs a number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window as W, functions as F

from aqflow.functions.joins import dimension
from aqflow.llm.array_files import map_arrays, pack, unpack, write_arrays
from aqflow.llm.running_totals import with_running_totals
from aqflow.llm.text_arrays import LOWER, mixed, text_slices, word_hashes
from aqflow.session import new_run_dir

MIN_COUNT = 100
LONGEST = 5
TOP = 2000
UNKNOWN_LANGUAGE = "und"

# Numbers on a tile's side, as a power of two, and how many occurrences make a tile dense.
TILE_BITS = 10
DENSE = 1 << 16
# Pairs a task gathers before it counts them.
COUNT_AT = 4_000_000
# Groups in which each language's best phrases are chosen first.
RANK_GROUPS = 64

# Stands for an infrequent word and for the end of a piece of text: no phrase runs across either.
_NONE = 0xFFFFFFFF
_STEP = np.uint64(0xDA942042E4DD58B5)

_KIND = np.zeros(256, np.uint8)
_KIND[[9, 32]] = 1
_KIND[[*b".,;:!?", 10, 11, 12, 13]] = 2


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, the text it stands in, and whether it opens a piece."""
    kind = _KIND[data]
    gap = np.concatenate([[True], kind > 0, [True]])
    head = np.zeros(len(data) + 1, bool)
    head[offsets] = True
    starts = np.flatnonzero(~gap[1:-1] & (gap[:-2] | head[:-1]))
    ends = np.flatnonzero(~gap[1:-1] & (gap[2:] | head[1:])) + 1
    breaks = np.concatenate([[0], np.cumsum(kind == 2)])[starts]
    text = np.searchsorted(offsets, starts, "right") - 1
    opens = np.ones(len(starts), bool)
    opens[1:] = (breaks[1:] != breaks[:-1]) | (text[1:] != text[:-1])
    return starts, ends, text, opens


def _hashes(texts: list[bytes]) -> np.ndarray:
    """The hash of each text taken as one word."""
    ends = np.cumsum([0, *map(len, texts)])
    return word_hashes(np.frombuffer(bytearray(b"".join(texts)), np.uint8), ends[:-1], ends[1:])


def _word_keys(words: np.ndarray, languages: pa.DictionaryArray) -> np.ndarray:
    """A 64-bit key of each word hash in its language."""
    known = _hashes([x.encode() for x in languages.dictionary.to_pylist()])
    return mixed(words * _STEP + known[languages.indices.to_numpy(zero_copy_only=False)])


def _hashed_words(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Per slice of ``(lang, text)`` rows: bytes, word spans, languages, opened pieces and keys."""
    for row, end, data, offsets in text_slices(batch.column(1)):
        starts, ends, text, opens = _words(data, offsets)
        languages = batch.column(0).slice(row, end - row).dictionary_encode().take(pa.array(text))
        yield data, starts, ends, languages, opens, _word_keys(word_hashes(data, starts, ends), languages)


def _word_counts(batches):
    for batch in batches:
        for data, starts, ends, languages, _, keys in _hashed_words(batch):
            _, first, n = np.unique(keys, return_index=True, return_counts=True)
            lower = LOWER[data].tobytes()
            words = [lower[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist())]
            yield pa.RecordBatch.from_arrays([languages.take(pa.array(first)).dictionary_decode(), pa.array(words, pa.binary()).cast(pa.string()), pa.array(n)],
                                             ["lang", "word", "n"])


class _Numbers:
    """Finds the numbers of keys in sorted files; each file holds one range of keys."""

    def __init__(self, files: list[tuple[int, str, int]]):
        self.files = sorted(files)

    def find(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), _NONE, np.uint32)
        file = np.searchsorted(np.array([f for f, _, _ in self.files], np.uint64), keys, "right") - 1
        for i, (_, path, n) in enumerate(self.files):
            own = np.flatnonzero(file == i) if len(self.files) > 1 else np.flatnonzero(file >= 0)
            if len(own):
                known, numbers = map_arrays(path, n, np.uint64, np.uint32)
                at = np.minimum(np.searchsorted(known, keys[own]), n - 1)
                out[own] = np.where(known[at] == keys[own], numbers[at], _NONE)
        return out


def _write_numbers(rows: DataFrame, folder: str, keys) -> _Numbers:
    """Write the numbers of ``rows`` by key; ``keys`` turns an Arrow batch, whose last column is the number, into keys."""
    def key(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(keys(batch).view(np.int64) ^ np.int64(-1 << 63)), batch.column(batch.num_columns - 1)], ["key", "id"])

    def write(batches):
        parts = [(b.column(0).to_numpy() ^ np.int64(-1 << 63), b.column(1).to_numpy()) for b in batches if b.num_rows]
        if parts:
            own, numbers = (np.concatenate(x) for x in zip(*parts))
            own = own.view(np.uint64)
            yield pa.RecordBatch.from_pydict({"first": [str(own[0])], "path": [write_arrays(folder, own, numbers.astype(np.uint32))], "n": [len(own)]})

    # Signed keys sort as unsigned ones once their highest bit is turned.
    sorted_rows = rows.mapInArrow(key, "key long, id long").repartitionByRange("key").sortWithinPartitions("key")
    return _Numbers([(int(r["first"]), r["path"], r["n"]) for r in sorted_rows.mapInArrow(write, "first string, path string, n long").collect()])


def _numbered_texts(words: _Numbers):
    """Texts as arrays of word numbers."""
    def run(batches):
        for batch in batches:
            rows = []
            for *_, opens, keys in _hashed_words(batch):
                rows.append(pack(np.insert(words.find(keys), np.flatnonzero(opens), _NONE)))
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["ids"])
    return run


def count_pairs(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs, as ``first * 2**32 + second``, and how often each occurs."""
    side, bits = 1 << TILE_BITS, np.uint64(TILE_BITS)
    pairs = first.astype(np.uint64) << np.uint64(32) | second
    # Tiles whose place on either axis is below this can be dense.
    near = 16
    tile = np.where((first < near * side) & (second < near * side), (first >> TILE_BITS) * near + (second >> TILE_BITS), near * near)
    keys, counts = [], []
    sparse = np.ones(near * near + 1, bool)
    dense = np.flatnonzero(np.bincount(tile, minlength=near * near + 1)[:-1] >= DENSE)
    sparse[dense] = False
    if len(dense):
        order = np.argsort(tile.astype(np.uint16), kind="stable")
        cuts = np.searchsorted(tile[order], [dense, dense + 1])
        for t, a, b in zip(dense.tolist(), *cuts.tolist()):
            own = order[a:b]
            cells = np.bincount((first[own] & (side - 1)).astype(np.int64) << TILE_BITS | (second[own] & (side - 1)), minlength=side * side)
            full = np.flatnonzero(cells).astype(np.uint64)
            a, b = np.uint64(t // near * side), np.uint64(t % near * side)
            keys.append((full >> bits) + a << np.uint64(32) | (full & np.uint64(side - 1)) + b)
            counts.append(cells[full.astype(np.int64)])
    rest = np.unique(pairs[sparse[tile]], return_counts=True)
    return np.concatenate([*keys, rest[0]]), np.concatenate([*counts, rest[1]])


def _pair_counts(levels: list[_Numbers]):
    """Counts of pairs of a frequent phrase and the next word; ``levels`` numbers the phrases of two words, of three, and so on."""
    def run(batches):
        held, n = [], 0

        def counted():
            keys, counts = count_pairs(*(np.concatenate(x) for x in zip(*held)))
            for i in range(0, len(keys), 1 << 20):
                yield pa.RecordBatch.from_arrays([pa.array(keys[i:i + (1 << 20)].view(np.int64)), pa.array(counts[i:i + (1 << 20)])], ["pair", "n"])

        for batch in batches:
            for packed in batch.column(0):
                ids = unpack(packed.as_py(), np.uint32)
                at = np.flatnonzero(ids != _NONE)
                phrase = ids[at]
                for length, numbers in enumerate([*levels, None], 1):
                    there = at + length < len(ids)
                    at, phrase = at[there], phrase[there]
                    following = ids[at + length]
                    there = following != _NONE
                    at, phrase, following = at[there], phrase[there], following[there]
                    if numbers:
                        phrase = numbers.find(phrase.astype(np.uint64) << np.uint64(32) | following)
                        there = phrase != _NONE
                        at, phrase = at[there], phrase[there]
                held.append((phrase, following))
                n += len(phrase)
                if n >= COUNT_AT:
                    yield from counted()
                    held, n = [], 0
        if n:
            yield from counted()
    return run


def _ranked(rows: DataFrame, *ties: str) -> DataFrame:
    """Add ``id``: the place of each row by descending ``n``, from 0."""
    ranked = with_running_totals(rows.withColumn("less", -F.col("n")), ["less", *ties], "n")
    return ranked.withColumnRenamed("row", "id").drop("less", "before")


def _joined(words: Column, start: int | Column, length: int | Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def frequent_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """``(lang, phrase, words, n)`` of all phrases of 1 to ``longest`` words that occur ``min_count`` times, and ``(lang, total)`` words.

    Words are lower-cased in A-Z and parted by spaces and tabs; a phrase never runs across one of
    ``.,;:!?`` or a line end.  Each language is counted by itself; a null one is ``und``.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "phrases")
    texts = docs.select(F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    texts.mapInArrow(_word_counts, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    words = _ranked(counts.where(F.col("n") >= min_count), "lang", "word")

    def keys(batch):
        return _word_keys(_hashes(batch.column(1).cast(pa.binary()).to_pylist()), batch.column(0).dictionary_encode())

    texts.mapInArrow(_numbered_texts(_write_numbers(words.select("lang", "word", "id"), folder, keys)), "ids binary").write.parquet(f"{folder}/texts")
    numbered = spark.read.parquet(f"{folder}/texts")
    phrases = words.select("id", "lang", F.col("word").alias("phrase"), F.array("word").alias("words"), "n")
    out, levels = phrases, []
    for length in range(2, longest + 1):
        pairs = (numbered.mapInArrow(_pair_counts(levels), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))
        pairs = _ranked(pairs, "pair")
        named = (pairs.select("id", "n", F.shiftrightunsigned("pair", 32).alias("before"), F.col("pair").bitwiseAND(_NONE).alias("last"))
                 .join(phrases.select(F.col("id").alias("before"), "lang", "words"), "before")
                 .join(words.select(F.col("id").alias("last"), "word"), "last")
                 .select("id", "lang", F.concat("words", F.array("word")).alias("words"), "n"))
        phrases = named.select("id", "lang", F.array_join("words", " ").alias("phrase"), "words", "n").checkpoint()
        out = out.unionByName(phrases)
        if length < longest:
            levels.append(_write_numbers(pairs.select("pair", "id"), folder, lambda batch: batch.column(0).to_numpy().view(np.uint64)))
    return out.drop("id"), totals


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how much more often they occur than chance has it.

    A phrase that occurs ``a`` times among ``n`` words is cut in two parts occurring ``l`` and ``r`` times;
    its score is that of its weakest cut, ``1000 * a * n / (l * r)`` rounded down, the earliest of
    equal ones.  A phrase that only ever occurs inside one longer phrase is left out.  Null and empty texts hold no words.
    """
    found, totals = frequent_phrases(docs, min_count, longest)
    several = found.where(F.size("words") > 1)
    size = F.size("words")
    # If a longer phrase hides this one, so does one that is a word longer.
    inside = (several.where(size > 2).select("lang", "n", F.explode(F.array(_joined(F.col("words"), 1, size - 1), _joined(F.col("words"), 2, size - 1))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    kept = several.join(inside, ["lang", "phrase"], "left").where("longer IS NULL OR longer < n").select("lang", "phrase", "words", F.col("n").alias("a"))
    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _joined(F.col("words"), F.lit(1), F.col("k")).alias("left"), _joined(F.col("words"), F.col("k") + 1, size - F.col("k")).alias("right"))
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(found.select("lang", F.col("phrase").alias(side), F.col("n").alias(count)), ["lang", side])
    # Decimals of 38 digits hold the products exactly.
    score = F.expr("(CAST(1000 AS DECIMAL(4, 0)) * CAST(a AS DECIMAL(17, 0)) * CAST(total AS DECIMAL(17, 0))) DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    best = (cuts.join(dimension(totals), "lang").select("lang", "phrase", "a", F.struct(score.alias("score"), "k", "l", "r", F.col("total").alias("n")).alias("cut"))
            .groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    group = F.pmod(F.xxhash64("phrase"), F.lit(RANK_GROUPS))
    first = best.withColumn("place", F.row_number().over(W.partitionBy("lang", group).orderBy(*order))).where(F.col("place") <= top)
    return (first.withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
