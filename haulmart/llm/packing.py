"""Harmonic packing of token sequences into training sequences of one capacity.

Pieces are classed by how many of their size fit a sequence: class ``k`` holds
lengths over capacity/(k+1) and up to capacity/k, and each of its sequences
takes exactly ``k`` pieces. Every task fills the classes of its own partition,
so nothing is shuffled and a task keeps at most one open sequence per class.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulmart.llm.tokens import encoder

Piece = tuple  # doc_id, start, ids as bytes, tokens of the document

PIECES = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
)


class HarmonicPacker:
    """Cut documents into pieces and yield complete sequences of pieces.

    Whole sequences are cut off first, then halves, quarters and so on down to
    ``capacity // finest``; these fill their classes without a gap. What is left
    is shorter, so its class wastes less than one piece in ``finest``.
    """

    def __init__(self, capacity: int, finest: int = 16):
        self._capacity, self._open = capacity, {}
        self._sizes = [capacity]
        while self._sizes[-1] // 2 >= max(1, capacity // finest):
            self._sizes.append(self._sizes[-1] // 2)

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list[Piece]]:
        """Take a document's little-endian 32-bit ids; yield the sequences it completes."""
        total, start = len(ids) // 4, 0
        for size in self._sizes:
            while total - start >= size:
                yield from self._put((doc_id, start, ids[4 * start : 4 * (start + size)], total))
                start += size
        if start < total:
            yield from self._put((doc_id, start, ids[4 * start :], total))

    def _put(self, piece: Piece) -> Iterator[list[Piece]]:
        fit = self._capacity // (len(piece[2]) // 4)
        sequence = self._open.setdefault(fit, [])
        sequence.append(piece)
        if len(sequence) == fit:
            yield self._open.pop(fit)

    def finish(self) -> Iterator[list[Piece]]:
        """The sequences of the classes' last, incomplete rounds.

        Their pieces are laid end to end and cut where a sequence is full. The
        very last tokens are cut into lengths that are powers of two, which
        need no padding.
        """
        waiting = [p for fit in sorted(self._open) for p in self._open[fit]]
        rest = sum(len(p[2]) // 4 for p in waiting)
        room, sequence = 0, []
        for doc_id, start, ids, total in waiting:
            while ids:
                if not room:
                    room = size = self._capacity if rest >= self._capacity else 1 << (rest.bit_length() - 1)
                    rest -= size
                part, ids = ids[: 4 * room], ids[4 * room :]
                sequence.append((doc_id, start, part, total))
                start += len(part) // 4
                room -= len(part) // 4
                if not room:
                    yield sequence
                    sequence = []
        self._open = {}


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Pack every document of ``docs`` (doc_id, text); one row for each piece.

    A null or empty text is just its end id. Rows that share a doc_id are
    packed one by one. An empty table gives no piece. Columns: doc_id, start
    (ids of the document before the piece), length, ids (little-endian unsigned
    32-bit), doc_tokens, sequence_id and offset (of the piece there).
    """

    def pack(batches):
        encode_all, end = encoder(tokenizer).encode_all, struct.pack("<I", end_id)
        packer, sequence_id = HarmonicPacker(capacity), TaskContext.get().partitionId() << 40

        def rows(sequences):
            nonlocal sequence_id
            columns = [[] for _ in range(7)]
            for sequence in sequences:
                offset = 0
                for doc_id, start, ids, total in sequence:
                    length = len(ids) // 4
                    row = (doc_id, start, length, ids, total, sequence_id, offset)
                    for column, value in zip(columns, row, strict=True):
                        column.append(value)
                    offset += length
                sequence_id += 1
            kinds = [pa.binary() if k == 3 else pa.int64() for k in range(7)]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(columns, kinds, strict=True)],
                [field.split(" ")[0] for field in PIECES.split(", ")],
            )

        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                documents = zip(some["doc_id"].to_pylist(), encode_all(some["text"].to_pylist()), strict=True)
                yield rows(s for doc_id, ids in documents for s in packer.add(doc_id, ids + end))
        yield rows(packer.finish())

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)
