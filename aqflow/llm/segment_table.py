"""Encodes Arrow columns of text through a table of their space-delimited segments, in whole arrays.

Segments are found and hashed in numpy, and only those not met before are handed to the tokenizer.
The bytes of every segment are compared with those its ids were made from, so two
segments with one hash never share ids.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from aqflow.llm.text_arrays import range_hashes, text_slices

# Segments a process keeps; beyond, the table starts anew.
MOST = 1_000_000

_FIRST = np.uint64(0x9FB21C651E98DF25)
# Bytes that end or begin a white-space character, the rarer ones of several bytes included.
_ENDS_SPACE, _BEGINS_SPACE = np.zeros(256, bool), np.zeros(256, bool)
for _table in (_ENDS_SPACE, _BEGINS_SPACE):
    _table[[*range(9, 14), *range(28, 33)]] = True
_ENDS_SPACE[[*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True
_BEGINS_SPACE[[0xC2, 0xE1, 0xE2, 0xE3]] = True


def _take(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges of ``values`` one after another."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class SegmentTable:
    """Token ids of segments.

    ``encode`` maps texts to arrays of ids, each text by itself; ``token_bytes`` holds how many bytes each id stands for.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[np.ndarray]], token_bytes: np.ndarray, most: int = MOST):
        self.encode, self.token_bytes, self.most = encode, token_bytes, most
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.id_starts = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self.bytes, self.byte_starts = np.zeros(0, np.uint8), np.zeros(1, np.int64)

    def _add(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray) -> None:
        """Append segments of ``data`` whose hashes are new; all but a text's first have a space before them.

        Segments with visible characters at both ends encode alike in one long text, which spares a
        call for each; byte counts tell whose a token is.
        """
        joins = ~first & (ends > starts)
        joins[joins] = ~_BEGINS_SPACE[data[starts[joins]]] & ~_ENDS_SPACE[data[ends[joins] - 1]]
        order = np.concatenate([np.flatnonzero(joins), np.flatnonzero(~joins)])
        hashes, starts, ends, first = hashes[order], starts[order], ends[order], first[order]
        n = int(joins.sum())
        together, = self.encode([_take(data, starts[:n] - 1, ends[:n] - starts[:n] + 1).tobytes().decode()])
        stops = np.searchsorted(np.cumsum(self.token_bytes[together]), np.cumsum(ends[:n] - starts[:n] + 1)) + 1
        alone = self.encode([data[a - (not f):b].tobytes().decode() for a, b, f in zip(starts[n:].tolist(), ends[n:].tolist(), first[n:].tolist())])
        sizes = np.concatenate([np.diff(stops, prepend=0), np.array([len(x) for x in alone], np.int64)])

        at = np.argsort(hashes)
        into = np.searchsorted(self.hashes, hashes[at])
        self.place = np.insert(self.place, into, len(self.id_starts) - 1 + at)
        self.hashes = np.insert(self.hashes, into, hashes[at])
        self.ids = np.concatenate([self.ids, together, *alone])
        self.id_starts = np.concatenate([self.id_starts, self.id_starts[-1] + np.cumsum(sizes)])
        self.bytes = np.concatenate([self.bytes, _take(data, starts, ends - starts)])
        self.byte_starts = np.concatenate([self.byte_starts, self.byte_starts[-1] + np.cumsum(ends - starts)])

    def _slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the texts in ``data``, and how many each has."""
        space = np.flatnonzero(data == 32)
        text = np.searchsorted(offsets, space, "right") - 1
        # A space between white space, or between it and the end, belongs to a longer match: such texts are encoded whole.
        opens, closes = space == offsets[text], space + 1 == offsets[text + 1]
        before = _ENDS_SPACE[data[space - 1]] & ~opens
        after = closes | _BEGINS_SPACE[data[np.minimum(space + 1, len(data) - 1)]] if len(space) else closes
        whole = np.zeros(len(offsets) - 1, bool)
        whole[text[before & after]] = True

        starts = np.sort(np.concatenate([offsets[:-1], space + 1]), kind="stable")
        owner = np.repeat(np.arange(len(whole)), 1 + np.bincount(text, minlength=len(whole)))
        first = np.concatenate([[True], owner[1:] != owner[:-1]])
        ends = np.where(np.append(first[1:], True), offsets[owner + 1], np.append(starts[1:], 0) - 1)
        fast = ~whole[owner]
        starts, ends, owner, first = starts[fast], ends[fast], owner[fast], first[fast]
        hashes = range_hashes(data.astype(np.uint64) + np.uint64(1), starts, ends) ^ np.where(first, _FIRST, np.uint64(0))
        distinct, sample, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.hashes) > self.most:
            self._clear()
        at = np.minimum(np.searchsorted(self.hashes, distinct), max(len(self.hashes) - 1, 0))
        new = self.hashes[at] != distinct if len(self.hashes) else np.ones(len(distinct), bool)
        if new.any():
            own = sample[new]
            self._add(distinct[new], data, starts[own], ends[own], first[own])
        place = self.place[np.searchsorted(self.hashes, distinct)][which] if len(distinct) else which

        sizes = ends - starts
        known = self.byte_starts[place + 1] - self.byte_starts[place]
        if (known != sizes).any() or (_take(self.bytes, self.byte_starts[place], known) != _take(data, starts, sizes)).any():
            # Two segments share a hash: encode the slice without the table.
            whole[:], place, owner = True, place[:0], owner[:0]
        n = self.id_starts[place + 1] - self.id_starts[place]
        ids, counts = _take(self.ids, self.id_starts[place], n), np.bincount(owner, n, len(whole)).astype(np.int64)
        if whole.any():
            at = np.concatenate([[0], np.cumsum(counts)])
            odd = np.flatnonzero(whole)
            encoded = self.encode([data[offsets[i]:offsets[i + 1]].tobytes().decode() for i in odd.tolist()])
            parts, done = [], 0
            for i, own in zip(odd.tolist(), encoded):
                parts += [ids[done:at[i]], own]
                done, counts[i] = at[i], len(own)
            ids = np.concatenate([*parts, ids[done:]])
        return ids, counts

    def texts(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and each text's offsets in it.  Null counts as empty."""
        ids, counts = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for _, _, data, offsets in text_slices(column):
            own, n = self._slice(data, offsets) if len(data) else (ids[0], np.zeros(len(offsets) - 1, np.int64))
            ids.append(own)
            counts.append(n)
        return np.concatenate(ids), np.cumsum(np.concatenate(counts))
