"""Texts as numbers: blocks of documents whose words are numbered within the block.

A task holds one block at a time. What all blocks together know about a word or a
passage travels between them as rows of (block, key), at most one per block and
key, so even what a third of all texts share is never gathered in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 16 << 20
END = b""  # ends each text; has number 0 in every block


def pack(values: np.ndarray) -> bytes:
    """Compress an array, all first bytes of its items before all second ones, and so on."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T if values.size else values
    return zstandard.ZstdCompressor(level=3).compress(planes.tobytes())


def unpack(data: bytes, kind: str) -> np.ndarray:
    """The array that ``pack`` compressed."""
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def one_row(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: [v] for k, v in columns.items()})


class _Numbers(dict):
    """Numbers words in order of appearance."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def number_words(docs: DataFrame, lower: bool = False, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per block of texts: its documents, its words, and the texts as numbers of these words.

    Words end at ASCII white space. With ``lower``, ASCII capitals are lowered.
    """

    def number(batches):
        block = TaskContext.get().partitionId() << 32
        ids, sizes, texts, numbers, held = [], [], [], _Numbers({END: 0}), 0

        def done():
            words = np.frombuffer(b" ".join(numbers), np.uint8)  # words hold no space
            known = np.array([i is not None for i in ids])
            return one_row(
                block=block, known=pack(known), ids=pack(np.array([i or 0 for i in ids], np.int64)),
                sizes=pack(np.array(sizes, np.int64)), words=pack(words), tokens=pack(np.concatenate(texts)),
            )

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                text = text or b""
                words = (text.lower() if lower else text).split()
                words.append(END)
                ids.append(doc_id)
                sizes.append(len(words))
                texts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                held += len(text)
                if held >= block_bytes:
                    yield done()
                    block += 1
                    ids, sizes, texts, numbers, held = [], [], [], _Numbers({END: 0}), 0
        if ids:
            yield done()

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(number, "block long, known binary, ids binary, sizes binary, words binary, tokens binary")


class Block:
    """A block's texts, unpacked. ``sizes`` count the end of each text too."""

    def __init__(self, row: dict):
        known = unpack(row["known"], "?")
        self.ids = [i if k else None for i, k in zip(unpack(row["ids"], "<i8").tolist(), known, strict=True)]
        self.sizes, self.tokens = unpack(row["sizes"], "<i8"), unpack(row["tokens"], "<i4")
        self.words = unpack(row["words"], "u1").tobytes().split(b" ")

    def bounds(self) -> Iterator[tuple[int, int]]:
        """Start and end of each text's words among ``tokens``."""
        ends = np.cumsum(self.sizes)
        return zip((ends - self.sizes).tolist(), (ends - 1).tolist(), strict=True)
