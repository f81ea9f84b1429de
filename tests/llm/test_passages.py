"""Removal of repeated passages against brute force; all texts are made up."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from haulmart.llm import passages
from haulmart.session import ensure_checkpoint_dir


def test_covers_have_every_difference():
    for period, cover in passages.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def _slow(rows, n):
    words = [((text or "").encode().split()) for _, text, *_ in rows]
    key = [float("-inf") if row[0] is None else row[0] for row in rows]
    smallest = defaultdict(lambda: float("inf"))
    for k, w in zip(key, words, strict=True):
        for i in range(len(w) - n + 1):
            smallest[tuple(w[i : i + n])] = min(smallest[tuple(w[i : i + n])], k)
    for (doc_id, *_), k, w in zip(rows, key, words, strict=True):
        gone = {i + j for i in range(len(w) - n + 1) if smallest[tuple(w[i : i + n])] < k for j in range(n)}
        yield doc_id, b" ".join(x for i, x in enumerate(w) if i not in gone).decode(), len(w), len(gone)


@pytest.mark.parametrize("length", [2, 11, 50])
def test_removal_equals_brute_force(spark, monkeypatch, length):
    ensure_checkpoint_dir(spark)
    monkeypatch.setattr(passages, "BLOCK_BYTES", 20_000)
    rng = random.Random(length)
    word = lambda: rng.choice("abcdefgh") + rng.choice(["", "x", "É"])
    shared = [[word() for _ in range(rng.randint(length - 1, 2 * length + 3))] for _ in range(12)]
    texts = [None, "", " \n ", "one"]
    for _ in range(300):
        parts = [rng.choice(shared) if rng.random() < 0.4 else [word() for _ in range(rng.randint(0, length))] for _ in range(rng.randint(1, 5))]
        texts.append(rng.choice([" ", "\n", "\t "]).join(w for part in parts for w in part))
    texts += [" ".join(shared[0])] * 40 + ["a " * 30_000, "a " * 70]
    ids = rng.sample(range(-100, 10_000), len(texts) - 6) + [7, 7, None, None, 7, None]
    rows = [(i, text, "x", 1) for i, text in zip(ids, texts, strict=True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string, n_words int").repartition(5)
    got = [tuple(r) for r in passages.remove_repeated_passages(docs, length).collect()]
    assert sorted(got, key=repr) == sorted(_slow(rows, length), key=repr)
    assert passages.remove_repeated_passages(docs.limit(0), length).count() == 0
