"""Token files with directly addressable codes.

An id is split into bytes, lowest first. Level 0 holds the first byte of every
id, level 1 the second byte of those that have one, and so on; a bitmap per
level says which ids continue, and a rank directory counts the set bits before
every 512th one. The byte of id ``i`` on the next level stands at the rank of
bit ``i``, so any id is read with a few short reads and no block is decoded.

A file is a row of segments (of bounded size, so that a writer's memory is
bounded too), a table of documents and a footer that locates both. Integers are
little-endian.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulmart.llm.shared_files import new_file, open_file
from haulmart.llm.tokens import encoder

MAGIC = b"DACTOK01"
LEVELS = 4
RANK_BITS = 512
SEGMENT_IDS = 1 << 20
_FOOTER = struct.Struct("<4Q8s")  # segments, documents, tokens, start of the tables
_HEADER = struct.Struct(f"<{LEVELS}Q")  # ids on each level
_NULL_ID = np.iinfo(np.int64).min


def _level_sizes(counts: Iterable[int]) -> Iterator[tuple[int, int, int]]:
    """Bytes of each level's rank directory, bitmap and chunks, in file order."""
    for n in counts:
        yield 4 * (-(-n // RANK_BITS)), -(-n // 8), n


def encode_segment(ids: np.ndarray) -> bytes:
    """The levels of these ids."""
    rest, counts, parts = ids.astype("<u4"), [], []
    for _ in range(LEVELS):
        more = rest > 0xFF
        padded = np.zeros(-(-len(rest) // RANK_BITS) * RANK_BITS, dtype=bool)
        padded[: len(more)] = more
        ones = padded.reshape(-1, RANK_BITS).sum(axis=1)
        ranks = (np.cumsum(ones) - ones).astype("<u4")
        counts.append(len(rest))
        parts += [ranks.tobytes(), np.packbits(more, bitorder="little").tobytes(), rest.astype(np.uint8).tobytes()]
        rest = rest[more] >> 8
    return _HEADER.pack(*counts) + b"".join(parts)


def decode_segment(data: bytes) -> np.ndarray:
    """All ids of a segment."""
    counts, at, levels = _HEADER.unpack_from(data), _HEADER.size, []
    for (ranks, bitmap, chunks), n in zip(_level_sizes(counts), counts, strict=True):
        bits = np.frombuffer(data, np.uint8, bitmap, at + ranks)
        more = np.unpackbits(bits, count=n, bitorder="little").astype(bool)
        levels.append((np.frombuffer(data, np.uint8, n, at + ranks + bitmap), more))
        at += ranks + bitmap + chunks
    above = np.zeros(0, dtype="<u4")
    for chunks, more in reversed(levels):
        ids = chunks.astype("<u4")
        ids[more] |= above << 8
        above = ids
    return above


class TokenWriter:
    """Write documents' ids to an open file, a segment at a time."""

    def __init__(self, out):
        self._out, self._at = out, 0
        self._waiting: list[bytes] = []
        self._n_waiting = self.n_tokens = 0
        self._segments: list[tuple[int, int]] = []
        self._documents: list[tuple[int, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        """Append a document, given as little-endian unsigned 32-bit ids."""
        self._documents.append((_NULL_ID if doc_id is None else doc_id, self.n_tokens))
        self._waiting.append(ids)
        self._n_waiting += len(ids) // 4
        self.n_tokens += len(ids) // 4
        if self._n_waiting >= SEGMENT_IDS:
            self._flush(SEGMENT_IDS)

    def _flush(self, least: int) -> None:
        ids = np.frombuffer(b"".join(self._waiting), "<u4")
        start = 0
        while len(ids) - start >= least and start < len(ids):
            part = ids[start : start + SEGMENT_IDS]
            data = encode_segment(part)
            self._segments.append((self._at, len(data)))
            self._out.write(data)
            self._at += len(data)
            start += len(part)
        self._waiting, self._n_waiting = [ids[start:].tobytes()], len(ids) - start

    def close(self) -> None:
        """Write what waits, the tables and the footer."""
        self._flush(1)
        self._out.write(np.array(self._segments, "<i8").tobytes())
        self._out.write(np.array(self._documents, "<i8").tobytes())
        self._out.write(_FOOTER.pack(len(self._segments), len(self._documents), self.n_tokens, self._at, MAGIC))


class TokenReader:
    """Read single ids, or documents in turn, from an open token file."""

    def __init__(self, file: pa.NativeFile):
        self._file, size = file, file.size()
        tail = file.read_at(_FOOTER.size, size - _FOOTER.size)
        segments, documents, self.n_tokens, at, magic = _FOOTER.unpack(tail)
        if magic != MAGIC:
            raise ValueError("not a token file")
        table = np.frombuffer(file.read_at(16 * (segments + documents), at), "<i8").reshape(-1, 2)
        self._segments, self._documents = table[:segments], table[segments:]

    def token(self, i: int) -> int:
        """The id at position ``i`` of the file."""
        if not 0 <= i < self.n_tokens:
            raise IndexError(i)
        at, i = int(self._segments[i // SEGMENT_IDS][0]), i % SEGMENT_IDS
        counts = _HEADER.unpack(self._file.read_at(_HEADER.size, at))
        at, value = at + _HEADER.size, 0
        for level, (ranks, bitmap, chunks) in enumerate(_level_sizes(counts)):
            value |= self._file.read_at(1, at + ranks + bitmap + i)[0] << (8 * level)
            block = i // RANK_BITS
            bits = self._file.read_at(i // 8 - block * RANK_BITS // 8 + 1, at + ranks + block * RANK_BITS // 8)
            if not bits[-1] >> (i % 8) & 1:
                return value
            (before,) = struct.unpack("<I", self._file.read_at(4, at + 4 * block))
            within = int.from_bytes(bits, "little") & ((1 << (i % RANK_BITS)) - 1)
            i, at = before + within.bit_count(), at + ranks + bitmap + chunks
        return value

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's id, start in the file and token ids, in file order."""
        segments, buffer, at = iter(self._segments), np.zeros(0, "<u4"), 0  # buffer begins at token `at`
        ends = np.append(self._documents[1:, 1], self.n_tokens)
        for (doc_id, start), end in zip(self._documents.tolist(), ends.tolist(), strict=True):
            parts = [buffer[start - at :]]
            have = len(parts[0])
            while have < end - start:
                offset, size = next(segments)
                parts.append(decode_segment(self._file.read_at(int(size), int(offset))))
                have += len(parts[-1])
            buffer, at = np.concatenate(parts) if len(parts) > 1 else parts[0], start
            yield None if doc_id == _NULL_ID else doc_id, start, buffer[: end - start]


MANIFEST = "shard int, path string, n_documents long, n_tokens long"


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int, files: int) -> list:
    """Encode every document of ``docs`` (doc_id, text) into token files.

    Files follow each other in ascending doc_id order, null ids first; rows of
    one id are ordered by text. A null or empty text is just its end id. An
    empty table makes no file. Returns one manifest row for each file.
    """

    def write(batches):
        shard = TaskContext.get().partitionId()
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        encode_all, end = encoder(tokenizer).encode_all, struct.pack("<I", end_id)
        path, documents = f"{folder}/tokens-{shard:06d}.dac", 0
        with new_file(path) as out:
            writer = TokenWriter(out)
            batch = first
            while batch is not None:
                for at in range(0, batch.num_rows, 1000):
                    some = batch.slice(at, 1000)
                    for doc_id, ids in zip(some["doc_id"].to_pylist(), encode_all(some["text"].to_pylist()), strict=True):
                        writer.add(doc_id, ids + end)
                documents += batch.num_rows
                batch = next(batches, None)
            writer.close()
        yield pa.RecordBatch.from_pydict(
            {"shard": pa.array([shard], pa.int32()), "path": [path], "n_documents": [documents], "n_tokens": [writer.n_tokens]}
        )

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(files, "doc_id")
    written = ordered.sortWithinPartitions("doc_id", "text").mapInArrow(write, MANIFEST).collect()
    return sorted(written, key=lambda file: file["shard"])


def read_token_files(spark, manifest: list) -> DataFrame:
    """One row per document of the files: doc_id, start over all files, n_tokens, ids.

    ``ids`` holds the token ids as little-endian unsigned 32-bit integers.
    """
    starts = np.cumsum([0, *(m["n_tokens"] for m in manifest)]).tolist()
    files = spark.createDataFrame(
        [(m["path"], start) for m, start in zip(manifest, starts, strict=False)], "path string, start long"
    ).repartition(max(1, len(manifest)))

    def rows(found: list) -> pa.RecordBatch:
        doc_ids, at, sizes, ids = zip(*found, strict=True)
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.array(at, pa.int64()), pa.array(sizes, pa.int64()), pa.array(ids, pa.binary())],
            ["doc_id", "start", "n_tokens", "ids"],
        )

    def read(batches):
        for batch in batches:
            for path, base in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                found, size = [], 0
                with open_file(path) as file:
                    for doc_id, start, ids in TokenReader(file).documents():
                        found.append((doc_id, base + start, len(ids), ids.tobytes()))
                        size += len(ids)
                        if size > SEGMENT_IDS:
                            yield rows(found)
                            found, size = [], 0
                if found:
                    yield rows(found)

    return files.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
