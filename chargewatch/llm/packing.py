"""Packing of tokenised documents into training sequences of one length.

Each task packs its own documents as they come. A document fills whole sequences first;
what is left of it goes to the open sequence, or a new one, for which the sum of squares
of the counts of open sequences per fill level grows least. That keeps all levels in use,
so a later rest finds a level that it completes.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from chargewatch.llm.byte_bpe import ByteBpe
from chargewatch.sources.tables import read_table

LENGTH = 1024
#: The id that ends each document.
END = 0

Piece = tuple[int, int, np.ndarray, int]  # document, start in it, ids, tokens of the document


class Packer:
    """Packs pieces for one task; calls ``emit(sequence, offset, piece)`` for each finished piece.

    Memory holds the open sequences. Their number grows with the square root of the number of
    documents: about 1,000 for 10,000 documents, of 4 KB each.
    """

    def __init__(self, emit: Callable[[int, int, Piece], None], length: int = LENGTH, first_sequence: int = 0):
        self.emit, self.length, self.next_sequence = emit, length, first_sequence
        self.counts = np.zeros(length + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(length)]

    def add(self, doc: int, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.length
        for start in range(0, whole, self.length):
            self._close([(doc, start, ids[start:start + self.length], len(ids))])
        if whole < len(ids):
            self._place((doc, whole, ids[whole:].copy(), len(ids)))  # a view would hold the whole document

    def _place(self, piece: Piece) -> None:
        size = len(piece[2])
        room = self.length - size
        # moving a sequence from level h to level h + size changes the sum by 2 * (counts[h + size] - counts[h]) + 2;
        # a new sequence only adds one, and a full one no longer counts
        growth = 2 * (self.counts[size:] - self.counts[:room + 1]) + 2
        growth[room] -= 1
        growth[1:][self.counts[1:room + 1] == 0] = np.iinfo(np.int64).max
        growth[0] -= 1
        level = room - int(np.argmin(growth[::-1]))
        pieces = self.open[level].pop() if level else []
        self.counts[level] -= bool(level)
        pieces.append(piece)
        if level + size == self.length:
            self._close(pieces)
        else:
            self.open[level + size].append(pieces)
            self.counts[level + size] += 1

    def _close(self, pieces: list[Piece]) -> None:
        offset = 0
        for piece in pieces:
            self.emit(self.next_sequence, offset, piece)
            offset += len(piece[2])
        self.next_sequence += 1

    def finish(self) -> None:
        """Cut the contents of all open sequences into full ones, and the rest into powers of two."""
        pieces = [piece for level in reversed(self.open) for pieces in level for piece in pieces]
        left = sum(len(piece[2]) for piece in pieces)
        pieces.reverse()
        while left:
            room = self.length if left >= self.length else 1 << (left.bit_length() - 1)
            left -= room
            taken = []
            while room:
                doc, start, ids, total = pieces.pop()
                taken.append((doc, start, ids[:room], total))
                if len(ids) > room:
                    pieces.append((doc, start + room, ids[room:], total))
                room -= len(taken[-1][2])
            self._close(taken)


def packed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", folder: str | None = None, length: int = LENGTH) -> DataFrame:
    """One row for each piece of a document, with its place in a sequence.

    Each document is the ids of its whole text (none for null or empty), as the ``tokenizers``
    library gives them with its special token, and one end id. Each id is in exactly one
    piece. Sequences are full, except for at most one of each smaller power of two for each
    task, so nothing is padded. Repeated and null ``doc_id``s are packed as they are. Sequence
    ids are unique over all tasks.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, rows = ByteBpe(folder, special=True), []

        def emit(sequence: int, offset: int, piece: Piece) -> None:
            doc, start, ids, total = piece
            rows.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, sequence, offset))

        def taken() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) or [()] * len(schema)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)

        packer = Packer(emit, length, TaskContext.get().partitionId() << 40)
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                packer.add(doc, np.append(bpe.encode(value.as_py() or ""), np.uint32(END)))
            yield taken()
        packer.finish()
        yield taken()

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
    schema = pa.schema([(name, pa.int64()) for name in names])
    rows = docs.select(docs[doc_id].cast("long").alias("doc_id"), docs[text].alias("text"))
    return rows.mapInArrow(pack, ", ".join(f"{name} long" for name in names))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into sequences of 1,024 tokens."""
    return packed(read_table(spark, tables_dir, "documents"))
