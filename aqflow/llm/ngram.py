"""Language-model scores: an interpolated modified Kneser-Ney model over runs of words.

Training runs in Spark, in two steps.  The first counts words and numbers them by their
place among the sorted 64-bit hashes.  The second counts runs of ``order`` words, then goes
down one order at a time: each distinct run adds one to the count of the run without its
first word, and its own count to the figures of the context before its last word.  A run and
the context of the same words are one entry.  Tasks send these as compressed blocks of word
numbers to shards, and each shard is written as sorted arrays to the cluster's shared folder.
Scoring tasks map those arrays into memory and look up all tokens of a slice at once.

Runs are found by a 64-bit hash of all their words' numbers; files keep its first 48 bits or more.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from aqflow.llm.array_files import map_arrays, pack, unpack, write_arrays
from aqflow.llm.text_arrays import mixed, text_slices, word_hashes, word_spans
from aqflow.session import new_run_dir

# Words of a run, the scored one included.
ORDER = 3
# Tokens counted into one shard, about; bounds what a task holds.
SHARD_TOKENS = 4_000_000
# Keys a task gathers before it merges equal ones.
MERGE_AT = 6_000_000
# Runs a task gathers before it sends them on.
SEND_AT = 5_000_000
# Bytes of text scored together; each slice looks into all files of the model.
SCORE_BYTES = 1 << 21

_START, _END = np.uint64(0x5851F42D4C957F2D), np.uint64(0xD1342543DE82EF95)
_STEP = np.uint64(0xDA942042E4DD58B5)


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and text offsets."""
    starts, ends, at = word_spans(data, offsets)
    at = at + np.arange(len(at))
    out = np.empty(at[-1], np.uint64)
    last = np.zeros(at[-1], bool)
    last[at[1:] - 1] = True
    out[last] = _END
    out[~last] = word_hashes(data, starts, ends)
    return out, at


def _runs(ids: np.ndarray, at: np.ndarray, order: int, start: int) -> np.ndarray:
    """For each token a column of the ``order`` word numbers that end with it; ``start`` fills up before a text."""
    place = np.arange(len(ids)) - np.repeat(at[:-1], np.diff(at))
    out = np.full((order, len(ids)), start, ids.dtype)
    for row, back in zip(out, range(order - 1, -1, -1)):
        row[back:] = ids[:len(ids) - back]
        row[place < back] = start
    return out


def _keys(runs: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each column."""
    out = np.zeros(runs.shape[1], np.uint64)
    for row in runs:
        out = mixed(out * _STEP + row + np.uint64(1))
    return out


def _summed(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Distinct keys in order, with the sum of each array of values over equal keys."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return [keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)]


def _summed_runs(runs: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct columns of ``runs`` by ascending key: keys, columns, and the sums of each row of ``sums``."""
    keys = _keys(runs)
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], runs[:, order[first]], np.stack([np.add.reduceat(s[order], first) for s in sums])


class _Counter:
    """Counts of keys, merged whenever many have gathered."""

    def __init__(self) -> None:
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.loose = 0

    def add(self, keys: np.ndarray) -> None:
        self.parts.append(np.unique(keys, return_counts=True))
        self.loose += len(self.parts[-1][0])
        if self.loose > MERGE_AT:
            self.parts = [self.total()]
            self.loose = 0

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.parts:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        keys, counts = _summed(*(np.concatenate(x) for x in zip(*self.parts)))
        return keys, counts


def _cuts(keys: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard begins in sorted keys; a shard is an equal share of the key range."""
    bits = keys.itemsize * 8 - (shards - 1).bit_length()
    edges = np.arange(1, shards, dtype=np.uint64) << np.uint64(bits)
    return np.concatenate([[0], np.searchsorted(keys, edges.astype(keys.dtype)), [len(keys)]])


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``wanted`` in sorted keys, and whether each is there."""
    at = np.searchsorted(keys, wanted)
    at[at == len(keys)] = 0
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def _batch(rows: list[tuple], schema: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(schema.values())], list(schema))


_WORDS = {"shard": pa.int32(), "keys": pa.binary(), "counts": pa.binary()}
_WORD_FILES = {"shard": pa.int32(), "path": pa.string(), "n": pa.int64(), "total": pa.int64()}


def _counted_words(shards: int):
    def count(batches):
        words = _Counter()
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                words.add(_tokens(data, offsets)[0])
        keys, counts = words.total()
        cuts = _cuts(keys, shards)
        for s in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[s], cuts[s + 1])
            yield _batch([(int(s), pack(keys[part], True), pack(counts[part]))], _WORDS)
    return count


def _merged_words(folder: str):
    def merge(blocks: pa.Table) -> pa.Table:
        rows = blocks.to_pylist()
        keys, counts = _summed(np.concatenate([unpack(r["keys"], np.uint64, True) for r in rows]),
                               np.concatenate([unpack(r["counts"], np.int64) for r in rows]))
        row = (rows[0]["shard"], write_arrays(folder, keys, counts), len(keys), int(counts.sum()))
        return pa.Table.from_batches([_batch([row], _WORD_FILES)])
    return merge


# A row of the run counts is a block of runs on its way to their shard, or a file of them.
_BLOCK, _FILE = range(2)
_ROWS = {"kind": pa.int32(), "size": pa.int32(), "shard": pa.int32(), "ids": pa.binary(), "sums": pa.binary(), "path": pa.string(), "once": pa.bool_(),
         "n": pa.int64(), "seen": pa.int64(), "total": pa.int64(), "ones": pa.int64(), "twos": pa.int64(), "threes": pa.int64(), "fours": pa.int64()}
_ROWS_DDL = ("kind int, size int, shard int, ids binary, sums binary, path string, once boolean, "
             "n long, seen long, total long, ones long, twos long, threes long, fours long")
# The sums of a run: its count, then as a context the total count of what follows, and how many different words follow once, twice and more often.
# The longest runs have only a count.  These are the sums of one that occurs once.
_ONCE = np.array([1, 1, 1, 0, 0])


def _blocks(keys: np.ndarray, runs: np.ndarray, sums: np.ndarray, shards: int):
    """Rows that carry the sums of distinct runs, in the order of their keys, to their shards."""
    cuts = _cuts(keys, shards)
    for s in np.flatnonzero(np.diff(cuts)):
        ids, values = runs[:, cuts[s]:cuts[s + 1]], sums[:, cuts[s]:cuts[s + 1]]
        order = np.lexsort(ids[::-1])
        ids = ids[:, order]
        ids[0, 1:] = np.diff(ids[0])
        yield (_BLOCK, len(runs), int(s), pack(ids.ravel()), pack(values[:, order].ravel()), *[None] * 9)


def _counted_runs(model: NgramModel):
    def count(batches):
        held, n = [], 0
        for batch in batches:
            for _, _, data, offsets in text_slices(batch.column(0)):
                tokens, at = _tokens(data, offsets)
                words, where = np.unique(tokens, return_inverse=True)
                held.append(_runs(model.numbers(words)[0][where], at, model.order, model.start))
                n += len(tokens)
                if n > SEND_AT:
                    runs, held, n = np.concatenate(held, axis=1), [], 0
                    for row in _blocks(*_summed_runs(runs, np.ones((1, runs.shape[1]), np.int64)), model.shards):
                        yield _batch([row], _ROWS)
        if n:
            runs = np.concatenate(held, axis=1)
            for row in _blocks(*_summed_runs(runs, np.ones((1, n), np.int64)), model.shards):
                yield _batch([row], _ROWS)
    return count


def _index_bits(n: int) -> int:
    """Bits of a key that the index of ``n`` keys tells apart, so that 16 to 32 keys share an entry."""
    return max(n.bit_length() - 5, 0)


def _split_keys(keys: np.ndarray, shards: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Each key's entry in the index of its shard's ``n`` keys, and the 32 bits that follow."""
    rest, bits = keys << np.uint64((shards - 1).bit_length()), np.uint64(32 - _index_bits(n))
    return (rest >> np.uint64(32) >> bits).astype(np.int64), (rest >> bits).astype(np.uint32)


def _find_split(index: np.ndarray, low: np.ndarray, entry: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of split keys, and whether each is there, by a binary search of all entries at once."""
    at, end = index[entry].astype(np.int64), index[entry + 1].astype(np.int64)
    step = 1 << int((end - at).max()).bit_length()
    while step := step >> 1:
        ahead = at + step
        at += step * ((ahead <= end) & (low[np.minimum(ahead, len(low)) - 1] < wanted))
    return at, (at < end) & (low[np.minimum(at, len(low) - 1)] == wanted)


def _files(folder: str, shards: int, size: int, shard: int, keys: np.ndarray, sums: np.ndarray):
    """Write keys and sums; of runs that occur once, whose sums are known, only the keys."""
    once = (sums == _ONCE[:len(sums), None]).all(axis=0)
    for part in (once, ~once):
        n = int(part.sum())
        if n:
            counts = sums[0][part]
            entry, low = _split_keys(keys[part], shards, n)
            index = np.searchsorted(entry, np.arange((1 << _index_bits(n)) + 1)).astype(np.uint32)
            arrays = [] if part is once else [x[part].astype(np.float32) for x in sums]
            yield (_FILE, size, shard, None, None, write_arrays(folder, index, low, *arrays), part is once,
                   n, int((counts > 0).sum()), int(counts.sum()), *(int((counts == i).sum()) for i in (1, 2, 3, 4)))


def _shorter(runs: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What runs that occur ``c`` times add to runs one word shorter: distinct keys, runs and their sums."""
    before = _summed_runs(runs[:-1], np.stack([c, c == 1, c == 2, c > 2]).astype(np.int64))
    after = _summed_runs(runs[1:], np.ones((1, len(c)), np.int64))
    keys = np.sort(np.concatenate([before[0], after[0]]))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
    out, sums = np.empty((len(runs) - 1, len(keys)), runs.dtype), np.zeros((len(_ONCE), len(keys)), np.int64)
    for (own, ids, values), rows in ((before, slice(1, None)), (after, slice(0, 1))):
        at = np.searchsorted(keys, own)
        out[:, at], sums[rows, at] = ids, values
    return keys, out, sums


def _merged_runs(folder: str, shards: int, number: type):
    """Write the runs of one shard, and send on what they add to shorter ones."""
    def merge(blocks: pa.Table) -> pa.Table:
        kind, size, shard = (blocks.column(k)[0].as_py() for k in ("kind", "size", "shard"))
        if kind == _FILE:
            return blocks
        ids = [unpack(x.as_py(), number).reshape(size, -1) for x in blocks.column("ids")]
        ids = [np.concatenate([np.cumsum(x[:1], axis=1, dtype=number), x[1:]]) for x in ids]
        sums = [unpack(s.as_py(), np.int64).reshape(-1, i.shape[1]) for s, i in zip(blocks.column("sums"), ids)]
        keys, runs, sums = _summed_runs(np.concatenate(ids, axis=1), np.concatenate(sums, axis=1))
        del ids
        rows = list(_files(folder, shards, size, shard, keys, sums))
        if size > 1:
            seen = sums[0] > 0
            rows += _blocks(*_shorter(runs[:, seen], sums[0][seen]), shards)
        return pa.Table.from_batches([_batch(rows, _ROWS)])
    return merge


def _discounts(ones: int, twos: int, threes: int, fours: int) -> np.ndarray:
    """What modified Kneser-Ney takes from counts of 0, 1, 2 and more; fixed values where counts are too few."""
    if not (ones and twos and threes):
        return np.array([0, 0.5, 1.0, 1.5])
    y = ones / (ones + 2 * twos)
    d = [1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes]
    return np.array([0, *(min(max(x, 0.05), i + 0.95) for i, x in enumerate(d))])


@dataclass
class NgramModel:
    """Where the arrays of a trained model lie, and its totals.

    ``words`` maps a shard to its file, length and first word number.  ``runs`` maps the size of runs
    and a shard to files: path, length and whether all in it occur once.
    """

    order: int
    shards: int
    tokens: int = 0
    vocabulary: int = 0
    words: dict[int, tuple[str, int, int]] = field(default_factory=dict)
    runs: dict[tuple[int, int], list[tuple[str, int, bool]]] = field(default_factory=dict)
    discounts: dict[int, np.ndarray] = field(default_factory=dict)
    # Of single words: the sum of their counts, and the probability left to unseen ones.
    single_total: int = 1
    single_left: float = 1.0

    @property
    def start(self) -> int:
        """The number that stands before a text; the next one is that of all unseen words."""
        return self.vocabulary

    @property
    def number(self) -> type:
        """Type of word numbers."""
        return np.uint32 if self.vocabulary + 2 < 1 << 32 else np.uint64

    def numbers(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and exact training counts of sorted word hashes."""
        ids, counts = np.full(len(words), self.start + 1, self.number), np.zeros(len(words), np.int64)
        cuts = _cuts(words, self.shards)
        for s in np.flatnonzero(np.diff(cuts)):
            if s in self.words:
                path, n, first = self.words[s]
                keys, c = map_arrays(path, n, np.uint64, np.int64)
                part = slice(cuts[s], cuts[s + 1])
                at, there = _find(keys, words[part])
                ids[part], counts[part] = np.where(there, at + first, self.start + 1), np.where(there, c[at], 0)
        ids[words == _START] = self.start
        return ids, counts

    def _look_up(self, runs: np.ndarray, first: int, last: int) -> list[np.ndarray]:
        """The sums from ``first`` up to ``last`` of each column of ``runs``, 0 where it is absent."""
        wanted, where = np.unique(_keys(runs), return_inverse=True)
        out = np.zeros((last - first, len(wanted)))
        cuts, held = _cuts(wanted, self.shards), 1 if len(runs) == self.order else len(_ONCE)
        for s in np.flatnonzero(np.diff(cuts)):
            for path, n, once in self.runs.get((len(runs), int(s)), ()):
                index, low, *sums = map_arrays(path, n, (np.uint32, (1 << _index_bits(n)) + 1), np.uint32, *[np.float32] * (0 if once else held))
                at, there = _find_split(index, low, *_split_keys(wanted[cuts[s]:cuts[s + 1]], self.shards, n))
                there = np.flatnonzero(there)
                for i, o in enumerate(out, first):
                    o[cuts[s] + there] = _ONCE[i] if once else sums[i][at[there]]
        return list(out[:, where])

    def run_probabilities(self, runs: np.ndarray) -> np.ndarray:
        """P(last word | words before it) for columns of word numbers, interpolated through all lower orders."""
        p = np.full(runs.shape[1], 1 / (self.vocabulary + 1))
        # In a text, the context of a word is the run that ended before it, which has been looked up already.
        apart = np.flatnonzero(np.concatenate([[True], (runs[:-1, 1:] != runs[1:, :-1]).any(axis=0)])[:len(p)])
        for size in range(1, len(runs) + 1 if self.tokens else 1):
            own, d = runs[-size:], self.discounts[size]
            if size > 1:
                total, one, two, more = (np.roll(x, 1) for x in context)
                for x, found in zip((total, one, two, more), self._look_up(own[:-1, apart], 1, 5)):
                    x[apart] = found
            c, *context = self._look_up(own, 0, 5 if size < len(runs) else 1)
            kept = c - d[np.minimum(c, 3).astype(int)]
            if size == 1:
                p = kept / self.single_total + self.single_left * p
            else:
                p = np.where(total > 0, (kept + (d[1] * one + d[2] * two + d[3] * more) * p) / np.maximum(total, 1), p)
        return p

    def probabilities(self, *words: np.ndarray) -> np.ndarray:
        """P(last word | words before it) for up to ``order`` arrays of word hashes, in the order of the text."""
        own, where = np.unique(np.stack(words), return_inverse=True)
        return self.run_probabilities(self.numbers(own)[0][where.reshape(len(words), -1)])


def train(docs: DataFrame, order: int = ORDER, shard_tokens: int = SHARD_TOKENS) -> NgramModel:
    """Count runs of up to ``order`` words of ``text`` over all rows and write the model's arrays.

    Null and empty texts count as a text of one end token.  Without rows, the model gives every
    token probability 1.  The driver holds only the list of files, a few for each shard.
    """
    if order < 1:
        raise ValueError("order must be 1 or more")
    spark = docs.sparkSession
    folder = new_run_dir(spark, "ngrams")
    size = docs.select(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) / 6 + 1)).first()[0] or 0
    model = NgramModel(order, 1 << max(0, int(size // shard_tokens)).bit_length())
    texts = docs.select("text")
    words = (texts.mapInArrow(_counted_words(model.shards), "shard int, keys binary, counts binary")
             .groupBy("shard").applyInArrow(_merged_words(folder), "shard int, path string, n long, total long").collect())
    if not words:
        return model
    for r in sorted(words, key=lambda r: r["shard"]):
        model.words[r["shard"]] = r["path"], r["n"], model.vocabulary
        model.tokens, model.vocabulary = model.tokens + r["total"], model.vocabulary + r["n"]
    rows = texts.mapInArrow(_counted_runs(model), _ROWS_DDL)
    for _ in range(order):
        rows = rows.groupBy("kind", "size", "shard").applyInArrow(_merged_runs(folder, model.shards, model.number), _ROWS_DDL)
    files = rows.collect()
    for r in files:
        model.runs.setdefault((r["size"], r["shard"]), []).append((r["path"], r["n"], r["once"]))
    for k in range(1, order + 1):
        own = [r for r in files if r["size"] == k]
        n, total, *ranks = (sum(r[x] for r in own) for x in ("seen", "total", "ones", "twos", "threes", "fours"))
        model.discounts[k] = d = _discounts(*ranks)
        if k == 1:
            model.single_total = total
            model.single_left = float(d[1] * ranks[0] + d[2] * ranks[1] + d[3] * (n - ranks[0] - ranks[1])) / total
    return model


_SCORES = "doc_id long, n_tokens long, n_known long, base_score double, score double"


def score(docs: DataFrame, model: NgramModel) -> DataFrame:
    """Per row of ``docs``: token count, known tokens, and log10 probabilities of the whole text.

    ``base_score`` is that of single words with one added to each count; ``score`` that of the
    model.  A null text scores as an empty one.
    """
    def run(batches):
        for batch in batches:
            for row, end, data, offsets in text_slices(batch.column(1), SCORE_BYTES):
                tokens, at = _tokens(data, offsets)
                words, where = np.unique(tokens, return_inverse=True)
                ids, counts = model.numbers(words)
                base = np.log10((counts + 1) / (model.tokens + model.vocabulary + 1))[where]
                known = np.concatenate([[0], np.cumsum(counts[where] > 0)])
                p = np.log10(model.run_probabilities(_runs(ids[where], at, model.order, model.start)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(np.diff(at)), pa.array(known[at[1:]] - known[at[:-1]]),
                     pa.array(np.add.reduceat(base, at[:-1])), pa.array(np.add.reduceat(p, at[:-1]))],
                    ["doc_id", "n_tokens", "n_known", "base_score", "score"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _SCORES)


def held_out_scores(docs: DataFrame, folds: int = 7, fold: int = 2, order: int = ORDER) -> DataFrame:
    """Scores of all documents by a model trained on those outside one fold of ``doc_id``.

    The fold of a document is crc32 of its id as text, modulo ``folds``.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
    model = train(docs.where(~held_out), order)
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                     F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
