"""Token ids in compact binary files.

A file holds the ids of consecutive documents.  Ids are cut into blocks of fixed size; a block is
transposed into byte planes (all lowest bytes, then all next ones), and each plane is
compressed with zstandard.  High planes hold few distinct values and shrink to
almost nothing.  An index of the blocks and one of the documents end the file:

    blocks: planes of block 0, planes of block 1, ...
    index:  zstandard of 64-bit integers: for each block its start, ids and plane sizes;
            for each document its doc_id and number of ids; without a doc_id, 0 and the number's complement
    tail:   start of the index, blocks, documents (64-bit), then the eight bytes of MAGIC
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from aqflow.llm.array_files import open_input, open_output
from aqflow.llm.segment_table import SegmentTable
from aqflow.session import new_run_dir

BLOCK = 1 << 16
MAGIC = b"IDPLANE1"
END = 0


class TokenFileWriter:
    """Writes documents' ids to a binary stream."""

    def __init__(self, out, block: int = BLOCK):
        self.out, self.block = out, block
        self.held: list[np.ndarray] = []
        self.n_held = self.at = 0
        self.blocks: list[tuple[int, ...]] = []
        self.documents: list[np.ndarray] = []

    def add(self, doc_ids: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Append documents with ``sizes`` ids each; a size's complement marks a document without a doc_id."""
        self.documents.append(np.stack([doc_ids, sizes], axis=1))
        self.held.append(ids.astype("<u4"))
        self.n_held += len(ids)
        if self.n_held >= self.block:
            ids = np.concatenate(self.held)
            whole = len(ids) // self.block * self.block
            for i in range(0, whole, self.block):
                self._write(ids[i:i + self.block])
            self.held, self.n_held = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        planes = [zstandard.ZstdCompressor(3).compress(p.tobytes()) for p in ids.view(np.uint8).reshape(-1, 4).T]
        self.blocks.append((self.at, len(ids), *map(len, planes)))
        for plane in planes:
            self.out.write(plane)
            self.at += len(plane)

    def close(self) -> None:
        """Write what is left, and the index."""
        if self.n_held:
            self._write(np.concatenate(self.held))
        documents = np.concatenate([np.zeros((0, 2), np.int64), *self.documents])
        index = np.concatenate([np.array(self.blocks, "<i8").ravel(), documents.astype("<i8").ravel()])
        self.out.write(zstandard.ZstdCompressor(3).compress(index.tobytes()))
        self.out.write(np.array([self.at, len(self.blocks), len(documents)], "<i8").tobytes() + MAGIC)
        self.out.close()


class TokenFile:
    """Reads a file of ``TokenFileWriter`` block by block."""

    def __init__(self, stream):
        self.stream = stream
        end = stream.seek(0, 2)
        stream.seek(end - 32)
        tail = stream.read(32)
        if tail[24:] != MAGIC:
            raise ValueError("not a token file")
        start, blocks, documents = np.frombuffer(tail[:24], "<i8").tolist()
        stream.seek(start)
        index = np.frombuffer(zstandard.ZstdDecompressor().decompress(stream.read(end - 32 - start)), "<i8")
        self.blocks = index[:6 * blocks].reshape(-1, 6)
        self.doc_ids, sizes = index[6 * blocks:].reshape(documents, 2).T
        self.unnamed = sizes < 0
        self.sizes = np.where(self.unnamed, ~sizes, sizes)

    def block(self, i: int) -> np.ndarray:
        """The ids of one block."""
        start, n, *sizes = self.blocks[i].tolist()
        self.stream.seek(start)
        planes = [np.frombuffer(zstandard.ZstdDecompressor().decompress(self.stream.read(s)), np.uint8) for s in sizes]
        return np.stack(planes, axis=1).reshape(-1).view("<u4") if n else np.zeros(0, "<u4")

    def pieces(self) -> Iterator[tuple[int, np.ndarray]]:
        """``(document number, ids)`` in order; a document that crosses blocks comes in several pieces."""
        ends = np.cumsum(self.sizes)
        document = at = 0
        for i in range(len(self.blocks)):
            ids, done = self.block(i), 0
            while done < len(ids):
                while ends[document] <= at:
                    document += 1
                n = min(len(ids) - done, int(ends[document]) - at)
                yield document, ids[done:done + n]
                done, at = done + n, at + n


@lru_cache(2)
def _encoder(path: str) -> SegmentTable:
    """Ids by the tokenizers library; a token's written form has one character for each byte."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab()
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]
    return SegmentTable(lambda texts: [np.array(e.ids, np.int32) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], token_bytes)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str | None = None, end: int = END) -> list[tuple[str, int, int]]:
    """Encode every text and write the ids in ascending ``doc_id`` order, null first; return the files in that order.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file on all workers.  Each document ends with
    the id ``end``; a null or empty text is that id alone.  Files go to ``folder``, by default a new one in
    the cluster's shared folder, one for each range of ids.  Returns ``(path, documents, ids)`` of each.
    """
    folder = folder or new_run_dir(docs.sparkSession, "tokens")

    def write(batches):
        import uuid
        path, writer, n, total, first = f"{folder}/{uuid.uuid4().hex}.ids", None, 0, 0, None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids, offsets = _encoder(tokenizer).texts(part.column(1))
                doc_ids, sizes = part.column(0), np.diff(offsets) + 1
                if writer is None:
                    writer, first = TokenFileWriter(open_output(path)), doc_ids[0].as_py()
                sizes = np.where(doc_ids.is_null().to_numpy(zero_copy_only=False), ~sizes, sizes)
                writer.add(doc_ids.fill_null(0).to_numpy(), sizes, np.insert(ids.astype(np.int64), offsets[1:], end))
                n, total = n + part.num_rows, total + len(ids) + part.num_rows
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([first], pa.int64()), "path": [path], "documents": [n], "ids": [total]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.mapInArrow(write, "part long, path string, documents long, ids long").collect()
    return [(r["path"], r["documents"], r["ids"]) for r in sorted(files, key=lambda r: (r["part"] is not None, r["part"]))]


def read_token_files(spark, files: list[tuple[str, int, int]]) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of the documents in ``files``, in order.

    ``start`` counts the ids of all documents before; the checksum is over the ids as little-endian
    unsigned 32-bit integers.  A task reads one file, a block at a time.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if not files:
        return spark.createDataFrame([], schema)
    starts = np.concatenate([[0], np.cumsum([n for _, _, n in files])])

    def read(batches):
        for batch in batches:
            for i in batch.column(0).to_pylist():
                with open_input(files[i][0]) as stream:
                    file = TokenFile(stream)
                    sums = np.zeros(len(file.doc_ids), np.int64)
                    for document, ids in file.pieces():
                        sums[document] = zlib.crc32(ids.tobytes(), int(sums[document]))
                    before = np.cumsum(file.sizes) - file.sizes + starts[i]
                    yield pa.RecordBatch.from_pydict({"doc_id": pa.array(file.doc_ids, mask=file.unnamed), "start": before, "n_tokens": file.sizes, "ids_crc32": sums})
    return spark.range(0, len(files), 1, len(files)).mapInArrow(read, schema)
