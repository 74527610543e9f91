"""Packing documents into sequences of a fixed length while they stream by.

Each partition keeps a fixed number of open sequences. A document, or what is
left of it after whole sequences are cut off, goes to the open sequence that it
fills best. If it fits none, the fullest one is topped up with the document's
first ids and emitted. At the end, the open sequences are merged into full ones,
and the rest of the partition is cut at powers of two, lengths that need no
padding. Nothing is shuffled, and memory doesn't depend on the input.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.encoding import encoder_of
from tillroll.llm.token_files import id_lists
from tillroll.llm.words import slices

LENGTH = 1024
OPEN = 32

#: A piece: (document id, ids before it in its document, ids as bytes, ids of the document)
Piece = tuple[object, int, bytes, int]


class Packer:
    """Best-fit packing with at most `most_open` unfinished sequences; finished ones collect in `done`."""

    def __init__(self, length: int = LENGTH, most_open: int = OPEN):
        self.length, self.most_open = length, most_open
        self.open: list[tuple[int, list[Piece]]] = []  # (free places, pieces)
        self.done: list[list[Piece]] = []

    def add(self, doc_id: object, ids: bytes) -> None:
        total, at = len(ids) // 4, 0
        while total - at >= self.length:
            self.done.append([(doc_id, at, ids[4 * at : 4 * (at + self.length)], total)])
            at += self.length
        if at == total:
            return
        need = total - at
        fits = [(free, i) for i, (free, _) in enumerate(self.open) if free >= need]
        if not fits and len(self.open) == self.most_open:
            i = min(range(len(self.open)), key=lambda i: self.open[i][0])
            free, pieces = self.open.pop(i)
            self.done.append([*pieces, (doc_id, at, ids[4 * at : 4 * (at + free)], total)])
            at += free
        piece = (doc_id, at, ids[4 * at :], total)
        if not fits:
            self.open.append((self.length - (total - at), [piece]))
            return
        free, i = min(fits)
        self.open[i][1].append(piece)
        self.open[i] = (free - need, self.open[i][1])
        if free == need:
            self.done.append(self.open.pop(i)[1])

    def close(self) -> None:
        """Merge what is open into full sequences and one rest, which is cut at powers of two."""
        left = sum(self.length - free for free, _ in self.open)
        sizes = [self.length] * (left // self.length) + [1 << b for b in range(self.length.bit_length() - 1, -1, -1) if left % self.length >> b & 1]
        pieces = [p for _, ps in sorted(self.open, key=lambda x: x[0]) for p in ps][::-1]
        for size in sizes:
            sequence: list[Piece] = []
            while size:
                doc_id, at, ids, total = pieces.pop()
                if len(ids) > 4 * size:
                    pieces.append((doc_id, at + size, ids[4 * size :], total))
                    ids = ids[: 4 * size]
                sequence.append((doc_id, at, ids, total))
                size -= len(ids) // 4
            self.done.append(sequence)
        self.open = []


def pack(docs: DataFrame, tokenizer: Broadcast, length: int = LENGTH, end_id: int = 0, most_open: int = OPEN,
         id_col: str = "doc_id", text_col: str = "text", digest: bool = False) -> DataFrame:
    """Encode every whole text, append `end_id`, and pack all ids into sequences of at most `length`, a power of two.

    Returns a row per piece: doc_id, start (the document's ids before it), length,
    ids, doc_tokens, sequence_id and offset within the sequence. Every id is in one
    piece. Null and empty texts are one end id. Repeated and null document ids are
    packed like any other; other columns of `docs` are ignored; no rows give none.
    With `digest`, ids_crc32, the unsigned CRC-32 of a piece's little-endian 32-bit ids,
    takes the place of ids, to check a packing without moving its ids.
    """
    if length & (length - 1):
        raise ValueError("length must be a power of two")
    end = np.array([end_id], "<u4").tobytes()
    kind = docs.schema[id_col].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = encoder_of(tokenizer), Packer(length, most_open)
        following = TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            for doc_id, ids in zip(batch.column("id").to_pylist(), encoder.encode(batch.column("text")), strict=True):
                packer.add(doc_id, ids + end)
            yield _rows(packer.done, following, batch.schema.field("id").type, digest)
            following += len(packer.done)
            packer.done = []
        packer.close()
        if packer.done:
            yield _rows(packer.done, following, batch.schema.field("id").type, digest)

    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"doc_id {kind.simpleString()}, start long, length long, {'ids_crc32 long' if digest else 'ids array<int>'}, doc_tokens long, sequence_id long, offset long"))


def _rows(sequences: list[list[Piece]], first: int, id_type: pa.DataType, digest: bool) -> pa.RecordBatch:
    pieces = [p for s in sequences for p in s]
    sizes = np.array([len(p[2]) // 4 for p in pieces], np.int64)
    per = np.array([len(s) for s in sequences], np.int64)
    before = np.cumsum(sizes) - sizes
    starts = np.cumsum(per) - per
    offsets = before - np.repeat(before[starts] if len(per) else per, per)
    ids = pa.array([zlib.crc32(p[2]) for p in pieces], pa.int64()) if digest else id_lists([p[2] for p in pieces])
    return pa.RecordBatch.from_arrays([
        pa.array([p[0] for p in pieces], id_type), pa.array([p[1] for p in pieces], pa.int64()), pa.array(sizes), ids,
        pa.array([p[3] for p in pieces], pa.int64()), pa.array(first + np.repeat(np.arange(len(per)), per)), pa.array(offsets),
    ], ["doc_id", "start", "length", "ids_crc32" if digest else "ids", "doc_tokens", "sequence_id", "offset"])
