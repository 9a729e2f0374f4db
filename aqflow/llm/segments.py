"""Encodes texts through a cache of their space-delimited segments.

Byte-level tokenizers of this family split a text by ``PATTERN`` and encode each match by
itself.  Matches never run across a space that has a visible character on either side, so a text
can be cut there and equal segments encoded once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

import numpy as np

#: The split pattern of the vocabularies, as published with them.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Segments a process keeps; beyond, those seen once make room.
MOST = 600_000

_CUT = re.compile(r"(?<=\S) | (?=\S)")
_WIDE_GAP = re.compile(r"\s (?:\s|\Z)")


def segments(text: str) -> list[str]:
    """Parts of ``text`` that encode independently; joined by one space they give the text again."""
    return _CUT.split(text) if _WIDE_GAP.search(text) else text.split(" ")


class SegmentCache:
    """Token ids of segments.  ``encode`` maps new segments, read by ``written``, to lists of ids."""

    def __init__(self, encode: Callable[[list[str]], Iterable], most: int = MOST):
        self.encode, self.most = encode, most
        self.place: dict[str, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)
        self.uses = np.zeros(0, np.int64)

    def _add(self, new: list[str | tuple[str]]) -> None:
        found = [np.asarray(x, np.int32) for x in self.encode(new)]
        self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
        self.ids = np.concatenate([self.ids, *found])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(x) for x in found], dtype=np.int64)])
        self.uses = np.concatenate([self.uses, np.zeros(len(new), np.int64)])

    def _gather(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = self.starts[places + 1] - self.starts[places]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.starts[places] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)], sizes

    def _make_room(self) -> None:
        keep = self.uses > 1
        if keep.sum() > self.most // 2:
            keep[:] = False
        places = np.flatnonzero(keep)
        self.ids, sizes = self._gather(places)
        self.starts = np.concatenate([[0], np.cumsum(sizes)])
        self.place = {s: i for i, s in enumerate(s for s, k in zip(self.place, keep.tolist()) if k)}
        self.uses = np.zeros(len(places), np.int64)

    def texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and each text's offsets in it."""
        if len(self.place) > self.most:
            self._make_room()
        parts: list[str | tuple[str]] = []
        ends = [0]
        for text in texts:
            # A first segment has no space before it, all others do; as a tuple it is another key.
            own = segments(text)
            parts.append((own[0],))
            parts += own[1:]
            ends.append(len(parts))
        new = list(dict.fromkeys(p for p in parts if p not in self.place))
        if new:
            self._add(new)
        places = np.fromiter(map(self.place.__getitem__, parts), np.int64, len(parts))
        self.uses += np.bincount(places, minlength=len(self.uses))
        ids, sizes = self._gather(places)
        return ids, np.concatenate([[0], np.cumsum(sizes)])[ends]


def written(segment: str | tuple[str]) -> str:
    """The text a cached segment stands for."""
    return segment[0] if isinstance(segment, tuple) else " " + segment
