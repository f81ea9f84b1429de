"""Alignment of two tokenizers' ids over the same texts.

Both tokenizers cut a text's bytes into tokens. Where a token of each ends at the
same byte, a group of aligned tokens ends. Along stretches in which every token
of one matches one of the other, both arrays of ends agree at one distance of
their indices. Such a stretch is jumped by probing at steps that double; between
two stretches the tokens are walked one by one, which gives the new distance.

Tokens of one group are linked, each with each. How many documents link two ids
tells how well they translate each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulmart.llm.tokens import PieceEncoder, TextEncoder
from haulmart.llm.word_blocks import one_row, pack, unpack

BLOCK_BYTES = 8 << 20
PART_BYTES = 1 << 20
REPORT = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
)


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices at which two ascending arrays of ends hold the same value. Both end with the same one."""
    n, m = len(a), len(b)
    end_a, end_b = memoryview(a), memoryview(b)
    bytes_a, bytes_b = a.tobytes(), b.tobytes()
    starts, lengths, shifts = [], [], []
    i = j = 0
    while i < n and j < m:
        one, other = end_a[i], end_b[j]
        while one != other:  # an irregular group
            if one < other:
                i += 1
                one = end_a[i]
            else:
                j += 1
                other = end_b[j]
        at, to, step = i + 1, j + 1, 1
        while at + step <= n and bytes_a[8 * at : 8 * (at + step)] == bytes_b[8 * to : 8 * (to + step)]:
            at, to, step = at + step, to + step, 2 * step
        while step := step // 2:
            if at + step <= n and bytes_a[8 * at : 8 * (at + step)] == bytes_b[8 * to : 8 * (to + step)]:
                at, to = at + step, to + step
        starts.append(i)
        lengths.append(at - i)
        shifts.append(j - i)
        i, j = at, to
    sizes = np.array(lengths, np.int64)
    found = np.arange(sizes.sum()) + np.repeat(np.array(starts, np.int64) - (np.cumsum(sizes) - sizes), sizes)
    return found, found + np.repeat(np.array(shifts, np.int64), sizes)


class Aligned:
    """Tokens of some texts laid end to end, and the last token of each group on both sides."""

    def __init__(self, a: list[np.ndarray], b: list[np.ndarray], bytes_a: np.ndarray, bytes_b: np.ndarray):
        self.sizes_a, self.sizes_b = (np.array([len(ids) for ids in side], np.int64) for side in (a, b))
        self.a, self.b = (np.concatenate([np.zeros(0, "<u4"), *side]).astype(np.int64) for side in (a, b))
        self.last_a, self.last_b = common_ends(np.cumsum(bytes_a[self.a]), np.cumsum(bytes_b[self.b]))
        ends = np.cumsum(self.sizes_a)
        self.groups_before = np.searchsorted(self.last_a, np.concatenate([[0], ends]))  # each text's, and their total

    def links(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Text, both ids and number of occurrences of all links; equal ones within a group are counted together."""

        def distinct(ids: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
            group = np.repeat(np.arange(len(last)), np.diff(last, prepend=-1))
            key, times = np.unique(group << 32 | ids, return_counts=True)
            size = np.bincount(key >> 32, minlength=len(last))
            return key & 0xFFFFFFFF, times, size, np.cumsum(size) - size

        a, times_a, size_a, start_a = distinct(self.a, self.last_a)
        b, times_b, size_b, start_b = distinct(self.b, self.last_b)
        n = size_a * size_b
        group = np.repeat(np.arange(len(n)), n)
        within = np.arange(len(group)) - np.repeat(np.cumsum(n) - n, n)
        i, j = start_a[group] + within // size_b[group], start_b[group] + within % size_b[group]
        text = np.searchsorted(self.groups_before, group, side="right") - 1
        return text, a[i], b[j], times_a[i] * times_b[j]

    def shown(self, names: list[str], n_a: int, n_b: int) -> Iterator[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``; ``names`` come from ``group_names``."""
        code_a, code_b = self.a.copy(), self.b + 2 * n_a
        code_a[self.last_a] += n_a
        code_b[self.last_b] += n_b
        merged = np.empty(len(code_a) + len(code_b), np.int64)
        sizes_a, sizes_b = np.diff(self.last_a, prepend=-1), np.diff(self.last_b, prepend=-1)
        merged[np.arange(len(code_a)) + np.repeat(self.last_b + 1 - sizes_b, sizes_a)] = code_a
        merged[np.arange(len(code_b)) + np.repeat(self.last_a + 1, sizes_b)] = code_b
        end = 0
        for size in (self.sizes_a + self.sizes_b).tolist():
            start, end = end, end + size
            yield "".join(map(names.__getitem__, merged[start:end].tolist()))[:-1]


def group_names(n_a: int, n_b: int) -> list[str]:
    """Decimal ids, followed by what stands after them within and at the end of each side of a group."""
    return [f"{i}{mark}" for n, marks in ((n_a, ",|"), (n_b, ",;")) for mark in marks for i in range(n)]


class Aligner:
    """Align texts between a byte-level BPE file (A) and a SentencePiece model (B), which puts a space before each text."""

    def __init__(self, path_a: str, path_b: str):
        self._a, self._b = TextEncoder(path_a, plain_names=True), PieceEncoder(path_b)
        self._bytes_a, self._bytes_b = self._a.token_bytes(), self._b.token_bytes()
        self._lengths_a, self._lengths_b = (np.array([len(t) for t in side], np.int64) for side in (self._bytes_a, self._bytes_b))
        self.n_a, self.n_b = len(self._bytes_a), len(self._bytes_b)
        self.names = group_names(self.n_a, self.n_b)

    def align(self, texts: list[str | None]) -> Aligned:
        """Texts that are null, empty or not spelt out by both sides' tokens have no tokens."""
        given = [k for k, text in enumerate(texts) if text]
        spaced = [" " + texts[k] for k in given]
        a, b = ([np.zeros(0, "<u4")] * len(texts) for _ in range(2))
        for k, text, one, other in zip(given, spaced, self._a.encode_all(spaced), self._b.encode_all([t[1:] for t in spaced]), strict=True):
            ids_a, ids_b, data = np.frombuffer(one, "<u4"), np.frombuffer(other, "<u4"), text.encode()
            spelt = lambda ids, table: b"".join(map(table.__getitem__, ids.tolist())) == data
            if spelt(ids_a, self._bytes_a) and spelt(ids_b, self._bytes_b):
                a[k], b[k] = ids_a, ids_b
        return Aligned(a, b, self._lengths_a, self._lengths_b)


_aligners: dict[tuple[str, str], Aligner] = {}


def aligner(path_a: str, path_b: str) -> Aligner:
    """The Python worker's aligner of these files; it outlives a task."""
    if (path_a, path_b) not in _aligners:
        _aligners[path_a, path_b] = Aligner(path_a, path_b)
    return _aligners[path_a, path_b]


def _parts(batches) -> Iterator[tuple[list, list]]:
    """Ids and texts of about ``PART_BYTES`` characters each."""
    ids, texts, held = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            ids.append(doc_id)
            texts.append(text)
            held += len(text or "")
            if held >= PART_BYTES:
                yield ids, texts
                ids, texts, held = [], [], 0
    if ids:
        yield ids, texts


def align_texts(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """The groups of each text of ``docs`` (doc_id, text): (doc_id, groups), as ``a1,a2|b1;a3|b2,b3``.

    A text that is null, empty or not spelt out by both tokenizers has none.
    """

    def run(batches):
        for ids, texts in _parts(batches):
            tools = aligner(path_a, path_b)
            shown = list(tools.align(texts).shown(tools.names, tools.n_a, tools.n_b))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(shown, pa.string())], ["doc_id", "groups"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, groups string")


def _linked_blocks(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """One row per block of texts: what is known of each text, and its links as numbers of the block's id pairs."""

    def run(batches):
        block, tools = TaskContext.get().partitionId() << 32, aligner(path_a, path_b)
        held, facts, digests, text, pair, times = 0, [], [], [], [], []

        def done():
            distinct, number = np.unique(np.concatenate(pair), return_inverse=True)
            n_docs = np.bincount(number, minlength=len(distinct))
            return one_row(
                block=block, facts=pack(np.concatenate(facts, axis=1).ravel()), digests=pack(np.array(digests, "S64")),
                pairs=pack(distinct), n_docs=pack(n_docs), text=pack(np.concatenate(text).astype(np.int32)),
                number=pack(number.astype(np.int32)), times=pack(np.concatenate(times)),
            )

        for ids, texts in _parts(batches):
            found = tools.align(texts)
            which, a, b, n = found.links()
            key, where = np.unique(which * (tools.n_a * tools.n_b) + a * tools.n_b + b, return_inverse=True)
            occurrences = np.bincount(where, weights=n, minlength=len(key)).astype(np.int64)
            n_links = np.bincount(which, weights=n, minlength=len(ids)).astype(np.int64)
            known = np.array([i is not None for i in ids], np.int64)
            ids = np.array([i or 0 for i in ids], np.int64)
            text.append(key // (tools.n_a * tools.n_b) + len(digests))
            pair.append(key % (tools.n_a * tools.n_b))
            times.append(occurrences)
            facts.append(np.stack([known, ids, found.sizes_a, found.sizes_b, np.diff(found.groups_before), n_links]))
            digests += [hashlib.sha256(s.encode()).hexdigest() if s else "" for s in found.shown(tools.names, tools.n_a, tools.n_b)]
            held += sum(len(t or "") for t in texts)
            if held >= BLOCK_BYTES:
                yield done()
                block += 1
                held, facts, digests, text, pair, times = 0, [], [], [], [], []
        if digests:
            yield done()

    columns = "block long, facts binary, digests binary, pairs binary, n_docs binary, text binary, number binary, times binary"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, columns)


def link_report(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """How each text of ``docs`` (doc_id, text) aligns, and how common its links are among all texts.

    The count of a pair of ids is the number of rows that hold it linked. One row
    per row of ``docs``: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best
    (links whose count is the highest of their id in A, ties included), count_sum
    (over all links) and the SHA-256 of the groups as ``align_texts`` shows them.
    Texts without tokens have zeros and an empty digest. Repeated rows count each,
    other columns are left out, and an empty table gives no row.

    Only one count per id of A is brought to the Spark driver.
    """
    blocks = _linked_blocks(docs, path_a, path_b).checkpoint()
    n_b = aligner(path_a, path_b).n_b

    def pairs(batches):
        for batch in batches:
            for row in batch.to_pylist():
                pair, n_docs = unpack(row["pairs"], "<i8"), unpack(row["n_docs"], "<i8")
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pair), row["block"])), pa.array(pair), pa.array(n_docs)], ["block", "pair", "n_docs"])

    found = blocks.select("block", "pairs", "n_docs").mapInArrow(pairs, "block long, pair long, n_docs long")
    counted = found.select("block", "pair", F.sum("n_docs").over(Window.partitionBy("pair")).alias("count")).checkpoint()
    highest = np.zeros(aligner(path_a, path_b).n_a, np.int64)
    for a, most in counted.groupBy(F.expr(f"int(pair div {n_b})")).agg(F.max("count")).collect():
        highest[a] = most

    def report(texts: pa.Table, told: pa.Table) -> pa.Table:
        row = texts.to_pylist()[0]
        known, ids, n_a, n_side_b, n_groups, n_links = unpack(row["facts"], "<i8").reshape(6, -1)
        digests = unpack(row["digests"], "S64").tolist()
        pair, count = (told[c].to_numpy() for c in ("pair", "count"))
        order = np.argsort(pair)
        pair, count = pair[order], count[order]
        text, number, times = unpack(row["text"], "<i4"), unpack(row["number"], "<i4"), unpack(row["times"], "<i8")
        best = count == highest[pair // n_b]

        def summed(values: np.ndarray) -> np.ndarray:
            totals = np.concatenate([[0], np.cumsum(values)])
            return np.diff(totals[np.searchsorted(text, np.arange(len(ids) + 1))])

        columns = [n_a, n_side_b, n_groups, n_links, summed(times * best[number]), summed(times * count[number])]
        doc_id = pa.array(ids, pa.int64(), mask=known == 0)
        return pa.table([doc_id, *map(pa.array, columns), pa.array([d.decode() for d in digests])], names=[f.split(" ")[0] for f in REPORT.split(", ")])

    return blocks.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(report, REPORT)
