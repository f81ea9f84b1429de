"""Near-duplicate documents by SimHash fingerprints.

A fingerprint's 64 bits are cut into 32 segments of two, and each segment is
mapped to its number of set bits. The Manhattan distance of two such points is
never more than the number of differing bits. The 32 axes form groups; points
within the distance agree in all groups but as many as the distance, so they share
the grid cell of some choice of the other groups. Only fingerprints that share a
cell are compared, and then bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulmart.operators.graph import connected_components

SEED = 42
CELL_MEMBERS = 50_000
_LOWER_BITS = 0x5555555555555555  # of each segment


def simhash(text: bytes | None, shingle: int) -> int:
    """The unsigned fingerprint of a whole text, from the repeated shingles of its words.

    ASCII capitals are lowered. A text of fewer words is one shingle; one
    without words, or null, has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    parts = zip(*(words[k:] for k in range(shingle)), strict=False) if len(words) > shingle else (words,)
    shingles = map(b" ".join, parts)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        some = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs`` (doc_id, text); fingerprints are signed longs."""

    def compute(batches):
        for batch in batches:
            found = np.array([simhash(t, shingle) for t in batch["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(compute, "doc_id long, fingerprint long")


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def cell_masks(distance: int) -> list[int]:
    """Bits of the groups that a choice of cells looks at: three of ``distance`` + 3 groups of axes."""
    groups = np.array_split(np.arange(32), distance + 3)
    bits = [sum(3 << (2 * int(axis)) for axis in group) for group in groups]
    return [_signed(sum(some)) for some in combinations(bits, 3)]


def links_within(members: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect all members (unsigned) which any chain of near members connects.

    Each member found leaves the ones still sought, so a dense group takes
    about as many steps as it has members and yields one link for each.
    """
    left = members
    while len(left) > 1:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count(left ^ one) <= distance
            if near.any():
                yield one, left[near]
                reached.extend(left[near])
                left = left[~near]


def near_links(prints: DataFrame, distance: int, cell_members: int = CELL_MEMBERS) -> DataFrame:
    """Links (a, b) between distinct fingerprints that join all those within ``distance`` bits.

    Cells of more than ``cell_members`` are cut into blocks, and each pair of
    blocks is compared on its own.
    """
    # Of each two bits, the lower becomes "one is set" and the higher "both are set": their sum.
    low = F.col("fingerprint").bitwiseAND(F.lit(_LOWER_BITS))
    high = F.shiftrightunsigned("fingerprint", 1).bitwiseAND(F.lit(_LOWER_BITS))
    points = low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))
    masks = [F.struct(F.lit(k).alias("choice"), F.col("point").bitwiseAND(F.lit(m)).alias("cell")) for k, m in enumerate(cell_masks(distance))]
    cells = prints.select("fingerprint", points.alias("point")).select("fingerprint", F.inline(F.array(*masks)))
    crowded = cells.groupBy("choice", "cell").agg(F.count("*").alias("n")).where(F.col("n") > cell_members)
    crowded = crowded.select("choice", "cell", F.ceil(F.col("n") / cell_members).cast("int").alias("blocks")).checkpoint()
    blocks = F.coalesce("blocks", F.lit(1))
    own = F.pmod(F.hash("fingerprint"), blocks)
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.least(own, other) * blocks + F.greatest(own, other))
    dealt = cells.join(crowded, ["choice", "cell"], "left").select("choice", "cell", F.explode(pairs).alias("pair"), "fingerprint")
    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["choice", "cell", "pair"]

    def compare(batches):
        waiting = None
        for batch in batches:
            columns = np.stack([batch[name].to_numpy(zero_copy_only=False).astype(np.int64) for name in (*keys, "fingerprint")])
            waiting = columns if waiting is None else np.concatenate([waiting, columns], axis=1)
            starts = np.flatnonzero((waiting[:3, 1:] != waiting[:3, :-1]).any(axis=0)) + 1
            if len(starts):
                yield from _links(waiting[3, : starts[-1]], np.concatenate([[0], starts]))
                waiting = waiting[:, starts[-1] :]
        if waiting is not None:
            yield from _links(waiting[3], np.array([0, waiting.shape[1]]))

    def _links(members, bounds):
        members, sizes, found = members.view(np.uint64), np.diff(bounds), []
        for k in np.flatnonzero(sizes > 1):
            for one, near in links_within(members[bounds[k] : bounds[k + 1]], distance):
                found.append((np.full(len(near), one), near))
        if found:
            a, b = (np.concatenate(side).view(np.int64) for side in zip(*found, strict=True))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    ordered = dealt.repartition(partitions, *keys).sortWithinPartitions(*keys)
    found = ordered.mapInArrow(compare, "a long, b long")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3) -> DataFrame:
    """Each row's doc_id, fingerprint and component_id, over all rows of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``distance`` bits are linked;
    the component is the smallest doc_id that links reach. Texts without words
    have fingerprint zero and are linked like others. Rows without an id join
    components but do not name them, so one of such rows alone is null. Equal
    texts are compared once. An empty table gives no row.
    """
    prints = fingerprints(docs, shingle).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")).checkpoint()
    linked = connected_components(near_links(distinct, distance))
    roots = distinct.join(linked, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("root")
    )
    named = roots.groupBy("root").agg(F.min("smallest").alias("component_id"))
    return prints.join(roots.join(named, "root").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )
