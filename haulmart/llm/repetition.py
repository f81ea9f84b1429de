"""Periodic runs of words within a text, such as a phrase or table row said over and over.

A run is a stretch of words that repeats with some smallest period, at least
twice, and that no neighbouring word continues. Each run holds a period that is
a Lyndon word (smaller than everything that follows within it) under one of two
opposite orders of the words, and that is the longest such word where it starts.
The first phase of Baier's suffix sorting groups suffixes by just these longest
Lyndon words, so it runs once for each order. A word found is then extended to
both sides as far as the text repeats at its distance.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 12  # of a run
RUNS = "doc_id long, text string, runs array<struct<start:long,length:long,period:long>>, n_words long, n_dropped long"


def lyndon_lengths(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word at each place, the end being smaller than any symbol.

    Groups of places are settled from the greatest to the smallest. A place that
    comes right before places of the group now settled takes in these, and moves
    to a new group just above its old one, the higher the more it takes in.
    """
    n = len(symbols)
    group = {symbol: k for k, symbol in enumerate(sorted(set(symbols)))}
    member_of = [group[symbol] for symbol in symbols]
    members = [[] for _ in group]
    for place, k in enumerate(member_of):
        members[k].append(place)
    below, above = list(range(-1, len(group) - 1)), list(range(1, len(group) + 1))
    above[-1:] = [-1]
    length, before = [1] * n, list(range(-1, n))  # before: the nearest place to the left that is not settled
    now = len(group) - 1
    while now >= 0:
        taken, size = defaultdict(int), 0
        for place in members[now]:
            if member_of[place] == now:
                size = length[place]
                left = before[place + size] = before[place]
                taken[left] += 1
        taken.pop(-1, None)
        moved = defaultdict(list)
        for place, times in taken.items():
            moved[times, member_of[place]].append(place)
            length[place] += times * size
        for (_, old), places in sorted(moved.items(), reverse=True) if len(moved) > 1 else moved.items():
            new, upper = len(members), above[old]
            members.append(places)
            below.append(old)
            above.append(upper)
            above[old] = new
            if upper >= 0:
                below[upper] = new
            for place in places:
                member_of[place] = new
        now = below[now]
    return length


def _alike(equal, most: int) -> int:
    """The greatest k up to ``most`` with equal(k), which holds for all smaller k too."""
    known, step = 0, 1
    while known + step <= most and equal(known + step):
        known += step
        step *= 2
    while step := step // 2:
        if known + step <= most and equal(known + step):
            known += step
    return known


def runs_of(symbols: list[int], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs of at least ``least`` symbols as (start, length, period), in this order."""
    n, found = len(symbols), set()
    data = np.array(symbols, "<i4")
    text = data.tobytes()
    for order in (symbols, [-symbol for symbol in symbols]):
        period = np.array(lyndon_lengths(order), np.int64)
        start = np.arange(n)
        end = start + period
        # Without an equal symbol on either side at this distance, nothing repeats.
        right = (end < n) & (data[np.minimum(end, n - 1)] == data)
        left = (start > 0) & (data[end - 1] == data[start - 1])
        last = {}  # each period's last run
        for i in np.flatnonzero(right | left).tolist():
            p = int(period[i])
            j = i + p
            known = last.get(p)
            if known and known[0] <= i and j <= known[1]:
                continue
            ahead = _alike(lambda k: text[4 * i : 4 * (i + k)] == text[4 * j : 4 * (j + k)], n - j)
            behind = _alike(lambda k: text[4 * (i - k) : 4 * i] == text[4 * (j - k) : 4 * j], i)
            if ahead + behind >= p:
                last[p] = i - behind, j + ahead
                if p + ahead + behind >= least:
                    found.add((i - behind, p + ahead + behind, p))
    return sorted(found)


def word_runs(words: list[bytes], least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """All runs of at least ``least`` words.

    Half of a run's words stand once more at the distance of its period. So runs
    lie in stretches of windows of half the least length that the text repeats;
    texts without such windows are done after one sort of hashes.
    """
    window = least // 2
    n = len(words) - window + 1
    if n < 2:
        return []
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = hashes[:n].copy()
    for k in range(1, window):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
    order = np.argsort(mixed, kind="stable")
    same = np.flatnonzero(mixed[order[1:]] == mixed[order[:-1]])
    if not len(same):
        return []
    edges = np.zeros(len(words) + 1, np.int64)
    repeated = np.unique(np.concatenate([order[same], order[same + 1]]))
    np.add.at(edges, repeated, 1)
    np.add.at(edges, repeated + window, -1)
    covered = np.concatenate([[False], np.cumsum(edges)[:-1] > 0, [False]])
    bounds = np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2)
    found = []
    for start, end in bounds.tolist():
        if end - start >= least:
            numbers = defaultdict(count().__next__)
            part = [numbers[word] for word in words[start:end]]
            found += [(start + at, length, period) for at, length, period in runs_of(part, least)]
    return found


def kept_words(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of ``n`` words stay if each run keeps only its first period."""
    keep = np.ones(n, bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return keep


def collapse_runs(docs: DataFrame, least: int = LEAST_WORDS) -> DataFrame:
    """Find the periodic runs of all texts of ``docs`` (doc_id, text) and say each only once.

    Words end at ASCII white space. One row per row of ``docs``: doc_id; text, the
    words kept, joined by single spaces; runs (start, length and period in words),
    by start, then period; n_words and n_dropped. A null text has no words, like an
    empty one. Repeated rows are handled one by one, an empty table gives no row,
    and other columns are left out. Nothing is shuffled.
    """
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    fields = [pa.field("doc_id", pa.int64()), pa.field("text", pa.string()), pa.field("runs", pa.list_(run))]
    schema = pa.schema([*fields, pa.field("n_words", pa.int64()), pa.field("n_dropped", pa.int64())])

    def collapse(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some, rows = batch.slice(at, 1000), []
                for doc_id, text in zip(some["doc_id"].to_pylist(), some["text"].to_pylist(), strict=True):
                    words = (text or b"").split()
                    runs, n_words = word_runs(words, least), len(words)
                    if runs:
                        words = [words[i] for i in np.flatnonzero(kept_words(n_words, runs)).tolist()]
                    found = [{"start": s, "length": n, "period": p} for s, n, p in runs]
                    rows.append((doc_id, b" ".join(words).decode(), found, n_words, n_words - len(words)))
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(collapse, RUNS)
