"""Removal of long passages of words that earlier documents already hold.

A difference cover is a set of remainders that has every difference modulo its
period. So wherever two equal passages start, some place within the first period
of both stands at a remainder of the cover. Only windows of words at such
anchors are hashed and looked up among those of all documents. Around an anchor
that two documents share, the match is extended: every passage of full length
there is compared with those of all other documents by a hash of 96 bits, of
which 64 tell passages apart within a block of texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulmart.llm.word_blocks import Block, number_words

# Period of each cover and its remainders; each difference occurs exactly once.
COVERS = {7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
BLOCK_BYTES = 8 << 20
_BASES = (0x9E3779B97F4A7C15, 0xD1B54A32D192ED05)  # odd, so that they have inverses modulo 2**64
_NO_ID = np.iinfo(np.int64).min


def cover_for(passage: int) -> tuple[int, tuple[int, ...]]:
    """The longest-period cover whose anchors still hash a third of the passage; all places for very short ones."""
    fitting = [period for period in COVERS if passage - period + 1 >= passage / 3]
    return (max(fitting), COVERS[max(fitting)]) if fitting else (1, (0,))


def _powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers modulo 2**64."""
    factors = np.full(n, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


class _Places:
    """Windows of a block's words and the documents they stand in."""

    def __init__(self, row: dict):
        self.block = Block(row)
        sizes = self.block.sizes
        ends = np.cumsum(sizes)
        self.first = np.repeat(ends - sizes, sizes)  # of the text's words
        self.room = np.repeat(ends - 1, sizes) - np.arange(len(self.first))  # words up to the text's end
        self.doc = np.repeat(np.array([_NO_ID if i is None else i for i in self.block.ids], np.int64), sizes)
        self._digests = np.array([divmod(xxhash.xxh3_128_intdigest(w), 1 << 64) for w in self.block.words], np.uint64)

    def hashes(self, at: np.ndarray, length: int, which: int) -> np.ndarray:
        """A hash of the ``length`` words from each place ``at``."""
        n, base = len(self.block.tokens), _BASES[which]
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self._digests[self.block.tokens, which] * _powers(base, n), out=sums[1:])
        return ((sums[at + length] - sums[at]) * _powers(pow(base, -1, 1 << 64), n)[at]).view(np.int64)

    def anchors(self, passage: int) -> tuple[np.ndarray, np.ndarray]:
        """Places at remainders of the cover, and the hashes of the words from there."""
        period, cover = cover_for(passage)
        length = passage - period + 1
        on_cover = np.isin(np.arange(period), cover)
        at = np.flatnonzero(on_cover[(np.arange(len(self.first)) - self.first) % period] & (self.room >= length))
        return at, self.hashes(at, length, 0)

    def passages(self, anchors: np.ndarray, passage: int) -> np.ndarray:
        """Starts of the full passages that hold one of these anchors within their first period."""
        period, _ = cover_for(passage)
        edges = np.zeros(len(self.first) + 1, np.int64)
        np.add.at(edges, np.maximum(anchors - period + 1, self.first[anchors]), 1)
        np.add.at(edges, anchors + 1, -1)
        return np.flatnonzero((np.cumsum(edges[:-1]) > 0) & (self.room >= passage))


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _shared_anchors(blocks: DataFrame, passage: int) -> DataFrame:
    """(block, anchor) for each anchor that stands in two documents or more."""

    def find(batches):
        for batch in batches:
            for row in batch.to_pylist():
                places = _Places(row)
                at, hashes = places.anchors(passage)
                order = np.argsort(hashes, kind="stable")
                hashes, doc = hashes[order], places.doc[at[order]]
                starts = np.flatnonzero(np.diff(hashes, prepend=hashes[:1] - 1))
                if len(starts):
                    several = np.minimum.reduceat(doc, starts) != np.maximum.reduceat(doc, starts)
                    yield _batch(block=np.full(len(starts), row["block"]), anchor=hashes[starts], several=several)

    found = blocks.mapInArrow(find, "block long, anchor long, several boolean")
    everywhere = Window.partitionBy("anchor")
    counted = found.withColumn("blocks", F.count("*").over(everywhere)).withColumn("within", F.max("several").over(everywhere))
    return counted.where("blocks > 1 or within").select("block", "anchor")


def remove_repeated_passages(docs: DataFrame, passage: int = 50) -> DataFrame:
    """Remove every word that lies in ``passage`` words which also stand, in one piece, in a document of a smaller id.

    ``docs`` has doc_id and text; other columns are left out. Words end at ASCII
    white space. Passages are compared as given, not as left by removals. One
    row per row of ``docs``: doc_id; text, the words kept, joined by single
    spaces; n_words and n_removed. A null text has no words, like an empty one.
    Rows of one id count as one document, and so do rows without an id, which
    comes before all others. An empty table gives no row.
    """
    blocks = number_words(docs, block_bytes=BLOCK_BYTES).checkpoint()
    anchors = _shared_anchors(blocks, passage)

    def extend(texts: pa.Table, told: pa.Table) -> pa.Table:
        places = _Places(texts.to_pylist()[0])
        at, hashes = places.anchors(passage)
        at = places.passages(at[np.isin(hashes, told["anchor"].to_numpy())], passage)
        one, other = places.hashes(at, passage, 0), (places.hashes(at, passage, 1) >> 32).astype(np.int32)
        order = np.lexsort((places.doc[at], other, one))
        one, other, doc = one[order], other[order], places.doc[at[order]]
        new = np.ones(len(at), bool)
        new[1:] = (one[1:] != one[:-1]) | (other[1:] != other[:-1])
        starts = np.flatnonzero(new)
        last = np.append(starts[1:], len(at))[: len(starts)] - 1
        block, smallest = np.full(len(starts), texts["block"][0].as_py()), doc[starts]
        columns = {"one": one[starts], "other": other[starts], "smallest": smallest, "several": smallest != doc[last]}
        return pa.table({"block": block} | columns)

    found = blocks.groupBy("block").cogroup(anchors.groupBy("block"))
    found = found.applyInArrow(extend, "block long, one long, other int, smallest long, several boolean")
    earliest = F.min("smallest").over(Window.partitionBy("one", "other"))
    repeated = found.withColumn("earliest", earliest).where("earliest < smallest or several")
    # Where the earliest document is in the block itself, the block can tell which one it is.
    repeated = repeated.select("block", F.col("one").alias("hash"), (F.col("earliest") < F.col("smallest")).alias("all_later"))

    def clean(texts: pa.Table, told: pa.Table) -> pa.Table:
        places = _Places(texts.to_pylist()[0])
        block, removed = places.block, np.zeros(len(places.first), bool)
        if told.num_rows:
            order = np.argsort(told["hash"].to_numpy())
            known, all_later = (told[c].to_numpy()[order] for c in ("hash", "all_later"))
            at = np.flatnonzero(places.room >= passage)
            hashes = places.hashes(at, passage, 0)
            slot = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            some = known[slot] == hashes
            at, slot = at[some], slot[some]
            smallest = np.full(len(known), np.iinfo(np.int64).max)
            np.minimum.at(smallest, slot, places.doc[at])
            hit = at[all_later[slot] | (places.doc[at] > smallest[slot])]
            edges = np.zeros(len(removed) + 1, np.int64)
            np.add.at(edges, hit, 1)
            np.add.at(edges, hit + passage, -1)
            removed = np.cumsum(edges[:-1]) > 0
        rows = []
        for start, end in block.bounds():
            tokens = block.tokens[start:end]
            kept = tokens[~removed[start:end]]
            rows.append((b" ".join(map(block.words.__getitem__, kept.tolist())).decode(), len(tokens), len(tokens) - len(kept)))
        text, n_words, n_removed = zip(*rows, strict=True)
        return pa.table(
            {"doc_id": pa.array(block.ids, pa.int64()), "text": pa.array(text), "n_words": pa.array(n_words), "n_removed": pa.array(n_removed)}
        )

    cleaned = blocks.groupBy("block").cogroup(repeated.groupBy("block"))
    return cleaned.applyInArrow(clean, "doc_id long, text string, n_words long, n_removed long")
