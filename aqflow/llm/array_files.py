"""Numpy arrays that tasks write to the cluster's shared folder and other tasks map into memory.

A writer gives each file a fresh name and returns it with its result, so files of
failed or repeated attempts are never read.
"""

from __future__ import annotations

import os
import tempfile
import uuid

import numpy as np
import zstandard

_ALIGN = 64
_open: dict[tuple, np.ndarray] = {}


def local(path: str) -> str | None:
    """The path on the mounted file system, or None where ``path`` names another store."""
    if path.startswith("file:"):
        return "/" + path[5:].lstrip("/")
    return None if "://" in path else path


def open_output(path: str):
    """A binary stream that creates ``path``."""
    here = local(path)
    if here is not None:
        os.makedirs(os.path.dirname(here), exist_ok=True)
        return open(here, "wb")
    from pyarrow import fs
    store, name = fs.FileSystem.from_uri(path)
    store.create_dir(name.rpartition("/")[0], recursive=True)
    return store.open_output_stream(name)


def open_input(path: str):
    """A seekable binary stream of ``path``."""
    here = local(path)
    if here is not None:
        return open(here, "rb")
    from pyarrow import fs
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


def write_arrays(folder: str, *arrays: np.ndarray) -> str:
    """Write the arrays one after another to a new file; return its path."""
    path = f"{folder}/{uuid.uuid4().hex}.arrays"
    with open_output(path) as out:
        for a in arrays:
            out.write(memoryview(np.ascontiguousarray(a)).cast("B") if len(a) else b"")
            out.write(b"\0" * (-a.nbytes % _ALIGN))
    return path


def map_arrays(path: str, n: int, *kinds: type | tuple[type, int]) -> list[np.ndarray]:
    """The arrays of ``write_arrays``, each of ``n`` items or as many as stand beside its type, mapped into memory once per process.

    From a store that can't be mapped, the file is copied to local disk first; the copy has no
    name there, so it goes when the process ends.
    """
    key = (path, n, kinds)
    if key not in _open:
        raw = _map(path).view(np.ndarray) if n else np.zeros(0, np.uint8)
        out, at = [], 0
        for kind in kinds:
            kind, items = kind if isinstance(kind, tuple) else (kind, n)
            size = items * np.dtype(kind).itemsize
            out.append(raw[at:at + size].view(kind))
            at += size + -size % _ALIGN
        _open[key] = out
    return _open[key]


def _map(path: str) -> np.ndarray:
    here = local(path)
    if here is not None:
        return np.memmap(here, np.uint8, "r")
    with open_input(path) as f, tempfile.TemporaryFile() as copy:
        while part := f.read(1 << 24):
            copy.write(part)
        copy.flush()
        return np.memmap(copy, np.uint8, "r")


def pack(a: np.ndarray, ascending: bool = False) -> bytes:
    """Compress integers by byte planes; ``ascending`` ones by their differences."""
    if ascending and len(a):
        a = np.concatenate([a[:1], np.diff(a)])
    planes = np.ascontiguousarray(a).view(np.uint8).reshape(-1, a.itemsize).T
    return zstandard.ZstdCompressor(1).compress(planes.tobytes())


def unpack(packed: bytes, kind: type, ascending: bool = False) -> np.ndarray:
    """The integers of ``pack``."""
    size = np.dtype(kind).itemsize
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(size, -1)
    a = np.ascontiguousarray(planes.T).view(kind).ravel()
    return np.cumsum(a, dtype=kind) if ascending else a
