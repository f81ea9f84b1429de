"""Periodic runs against a brute-force search; all texts are made up."""

from __future__ import annotations

import random

import pytest

from haulmart.llm.repetition import collapse_runs, kept_words, lyndon_lengths, runs_of, word_runs


def _slow_runs(s, least):
    found = {}
    for p in range(1, len(s) // 2 + 1):
        start = 0
        while start + p < len(s):
            end = start + p
            while end < len(s) and s[end] == s[end - p]:
                end += 1
            if end - start >= max(least, 2 * p):
                found.setdefault((start, end - start), p)  # the smallest period comes first
            start = end - p + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def _texts(n):
    rng = random.Random(5)
    for _ in range(n):
        letters = "ab"[: rng.randint(1, 2)] + "cdefgh"[: rng.choice([0, 1, 6])]
        part = lambda most: "".join(rng.choices(letters, k=rng.randint(0, most)))
        yield part(12) + part(6) * rng.randint(0, 6) + part(4) + part(9) * rng.randint(0, 3) + part(3)


def test_longest_lyndon_words():
    for text in _texts(300):
        s = [ord(c) for c in text]
        expected = []
        for i in range(len(s)):
            ends = [j for j in range(i + 1, len(s) + 1) if all(s[i:j] < s[k:j] for k in range(i + 1, j))]
            expected.append(max(ends) - i)
        assert lyndon_lengths(s) == expected


@pytest.mark.parametrize("least", [2, 12])
def test_runs_equal_brute_force(least):
    for text in _texts(2000):
        assert runs_of([ord(c) for c in text], least) == _slow_runs(text, least), text
        if least == 12:
            assert word_runs([c.encode() for c in text]) == _slow_runs(text, least), text


def test_kept_words():
    assert "".join(c for c, keep in zip("xabababy", kept_words(8, [(1, 6, 2)]), strict=True) if keep) == "xaby"


def test_runs_of_a_table(spark):
    texts = [None, "", " \n", "one", "a b " * 6, "x " * 5000, "é b\tc\n" * 4 + "end", "  a " * 11, "a b " * 5 + "a"]
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(None, "b a " * 7, 2, "y"), (4, "a b " * 6, 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, n_words string")
    got = sorted(collapse_runs(docs).collect(), key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0))
    for row, (doc_id, text, *_) in zip(got, sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)), strict=True):
        words = (text or "").encode().split()
        runs = _slow_runs(words, 12)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
        assert (row["doc_id"], [tuple(r) for r in row["runs"]], row["text"]) == (doc_id, runs, kept)
        assert (row["n_words"], row["n_dropped"]) == (len(words), len(dropped))
    assert collapse_runs(docs.limit(0)).count() == 0
