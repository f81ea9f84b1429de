"""Web archives as bundles of independent Zstandard frames with a seek table.

Records are grouped into frames of bounded size, each compressed by itself. A
skippable frame at the end lists the frames' sizes (the seekable Zstandard
format), so a reader decompresses only the frame that holds a record, while any
Zstandard tool still reads the file from front to back. The index maps a record
to its file, frame and place within the decompressed frame.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulmart.llm.shared_files import new_file, open_file

FRAME_BYTES = 1 << 20
SALTS = 64
_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_ENTRY, _TABLE_END = struct.Struct("<II"), struct.Struct("<IBI")
_DATE = "1970-01-01T00:00:00Z"  # pages carry no time of capture

INDEX = "page_id long, path string, frame int, offset long, length long"
RECORDS = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


class SeekableWriter:
    """Append records to an open file; ``add`` tells in which frame and where they stand."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES):
        self._out, self._limit = out, frame_bytes
        self._compress = zstandard.ZstdCompressor(level=3).compress
        self._frame, self._size, self._table = [], 0, []

    def add(self, record: bytes) -> tuple[int, int]:
        """Frame number and offset of the record in the decompressed frame."""
        if self._size and self._size + len(record) > self._limit:
            self._end_frame()
        place = len(self._table), self._size
        self._frame.append(record)
        self._size += len(record)
        return place

    def _end_frame(self) -> None:
        data = self._compress(b"".join(self._frame))
        self._out.write(data)
        self._table.append(_ENTRY.pack(len(data), self._size))
        self._frame, self._size = [], 0

    def close(self) -> None:
        """Write the last frame and the seek table."""
        if self._frame:
            self._end_frame()
        table = b"".join(self._table) + _TABLE_END.pack(len(self._table), 0, _SEEKABLE)
        self._out.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)


class SeekableReader:
    """Read single frames of an open bundle."""

    def __init__(self, file: pa.NativeFile):
        self._file, size = file, file.size()
        count, _, magic = _TABLE_END.unpack(file.read_at(_TABLE_END.size, size - _TABLE_END.size))
        if magic != _SEEKABLE:
            raise ValueError("no seek table")
        table = file.read_at(count * _ENTRY.size, size - _TABLE_END.size - count * _ENTRY.size)
        self._frames, at = [], 0
        for packed, unpacked in _ENTRY.iter_unpack(table):
            self._frames.append((at, packed, unpacked))
            at += packed

    def __len__(self) -> int:
        return len(self._frames)

    def frame(self, number: int) -> bytes:
        """The decompressed bytes of one frame."""
        at, packed, unpacked = self._frames[number]
        return zstandard.ZstdDecompressor().decompress(self._file.read_at(packed, at), max_output_size=unpacked)


def record_uri(page_id: int | None) -> str:
    """The record id of a page: a UUID that holds the page's number, or a fixed one for null."""
    return f"<urn:uuid:{uuid.UUID(int=1 << 64 if page_id is None else page_id % (1 << 64))}>"


def page_of(uri: str) -> int | None:
    """The page whose record id this is."""
    number = uuid.UUID(uri[10:-1]).int
    return None if number >> 64 else number - (1 << 64 if number >> 63 else 0)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(page_id: int | None, url: str | None, payload: bytes, first: int | None, repeats: bool) -> bytes:
    """One WARC record; a repeat of page ``first`` keeps the HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if repeats else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if repeats else 'response'}", f"WARC-Record-ID: {record_uri(page_id)}", f"WARC-Date: {_DATE}"]
    if url:
        lines.append("WARC-Target-URI: " + "".join(url.split()))
    lines.append(f"WARC-Payload-Digest: sha1:{payload_digest(payload)}")
    if repeats:
        lines += [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: {record_uri(first)}",
        ]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode("utf-8", "surrogatepass") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(data: bytes, at: int) -> tuple[dict[str, str], int]:
    end = data.index(b"\r\n\r\n", at)
    lines = data[at:end].decode("utf-8", "surrogatepass").split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), end + 4


def parse_records(data: bytes) -> Iterator[dict]:
    """The records of a frame, with the columns of ``RECORDS``."""
    at = 0
    while at < len(data):
        warc, start = _headers(data, at)
        at = start + int(warc["Content-Length"]) + 4
        http, body = _headers(data, start)
        repeats = warc["WARC-Type"] == "revisit"
        payload = None if repeats else data[body : at - 4]
        yield {
            "page_id": page_of(warc["WARC-Record-ID"]),
            "url": warc.get("WARC-Target-URI"),
            "payload": payload,
            "payload_bytes": int(http["Content-Length"]) if repeats else len(payload),
            "payload_digest": warc["WARC-Payload-Digest"].removeprefix("sha1:") if repeats else payload_digest(payload),
            "record_type": warc["WARC-Type"],
            "refers_to": page_of(warc["WARC-Refers-To"]) if repeats else None,
        }


def with_first_page(pages: DataFrame) -> DataFrame:
    """Add ``first``, the smallest page_id with the same payload, and ``repeats``.

    Payloads are the same if length and SHA-256 agree. Only the digests are
    grouped. Frequent payloads are spread over salts in the join.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed = pages.select(
        F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("n")
    ).withColumn("salt", F.pmod(F.hash("page_id"), F.lit(SALTS)))
    groups = hashed.groupBy("digest", "n").agg(F.min("page_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    salted = groups.drop("copies").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    joined = hashed.join(salted, ["digest", "n", "salt"], "left")
    return joined.select("page_id", "url", "payload", "first", (F.col("page_id") != F.col("first")).alias("repeats"))


def write_archives(pages: DataFrame, folder: str, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """Write every page (page_id, url, html) as a WARC record; returns the index.

    The page with the smallest id among those with the same payload is the
    response that the others refer to. A null html is an empty payload, a null
    url is left out. Pages with a null id, and repeated rows of the first page,
    are responses of their own. An empty table makes no archive. Each task
    writes one archive and holds one frame in memory. An archive that no row of the
    index names is left from a task that ran again.
    """

    def write(batches):
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        task = TaskContext.get()
        # Another attempt may get its rows in another order, so each has a file of its own, which its index rows name.
        path = f"{folder}/pages-{task.partitionId():06d}-{task.taskAttemptId()}.warc.zst"
        with new_file(path) as out:
            writer, batch = SeekableWriter(out, frame_bytes), first
            while batch is not None:
                rows = []
                for page in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                    page_id, url, payload, response, repeats = page
                    record = build_record(page_id, url, payload, response, bool(repeats))
                    rows.append((page_id, path, *writer.add(record), len(record)))
                kinds = (pa.int64(), pa.string(), pa.int32(), pa.int64(), pa.int64())
                names = [field.split(" ")[0] for field in INDEX.split(", ")]
                columns = [pa.array(c, kind) for c, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names)
                batch = next((b for b in batches if b.num_rows), None)
            writer.close()

    return with_first_page(pages).mapInArrow(write, INDEX).checkpoint()


def read_archives(index: DataFrame) -> DataFrame:
    """Every record of the archives that an index names, read frame by frame."""
    # A frame is a short row here but much work, so rows are dealt out by number, not by size.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    paths = index.select("path", "frame").distinct().repartition(tasks)

    def read(batches):
        schema = pa.schema(
            [("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
             ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())]
        )
        for batch in batches:
            for path, frame in sorted(zip(batch["path"].to_pylist(), batch["frame"].to_pylist(), strict=True)):
                with open_file(path) as file:
                    records = list(parse_records(SeekableReader(file).frame(frame)))
                yield pa.RecordBatch.from_pylist(records, schema=schema)

    return paths.mapInArrow(read, RECORDS)


def read_record(path: str, frame: int, offset: int, length: int) -> dict:
    """One record, found through its row of the index; only its frame is decompressed."""
    with open_file(path) as file:
        data = SeekableReader(file).frame(frame)
    return next(parse_records(data[offset : offset + length]))
