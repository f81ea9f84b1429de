"""Stages of the corpus pipeline; all documents are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

CLASHING = ["target", "copies", "size", "row", "_row", "places", "document", "features", "quality", "removed_lines", "component_id"]


def _odd_documents(spark):
    """Prose, junk, shared passages, near copies, nulls and repeated rows; columns are named like those the stages use."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghil", k=rng.randint(3, 8))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    shared = "\n".join(prose(9) for _ in range(7))
    texts = [prose(120) for _ in range(60)] + [f"{prose(30)}\n{shared}\n{prose(40)}" for _ in range(5)]
    texts += [shared, texts[0] + " end", texts[1], None, "", " ", "two words", "$$ ## " * 40, "same " * 200]
    rows = [(i, t, rng.choice(["web", "books", None])) for i, t in enumerate(texts)] + [(3, texts[3], "web")] * 2 + [(None, prose(90), "web")]
    clashing = dict.fromkeys(CLASHING, 5)
    return spark.createDataFrame(
        [(*r, *clashing.values()) for r in rows], "doc_id long, text string, source string, " + ", ".join(f"{c} int" for c in clashing)
    ), shared


def test_stages_keep_columns_and_good_documents(spark):
    docs, shared = _odd_documents(spark)
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), "").count() == 0
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
        assert {c: docs.where(f"`{c}` != 5").count() for c in CLASHING} == dict.fromkeys(CLASHING, 0)
        kept.append({(r["doc_id"], r["text"]) for r in docs.select("doc_id", "text").collect()})
    good, cleaned, single, _ = kept
    ids = lambda rows: Counter(i for i, _ in rows)
    assert set(ids(good)) == {*range(68), None}  # junk, short and empty texts are gone
    assert [i for i, text in cleaned if shared in text] == [60] and 65 not in ids(cleaned)  # nothing was left of 65
    assert set(ids(single)) == {*range(65), None}  # near copies and repeated rows are gone
    assert docs.count() > 0


@pytest.mark.parametrize("extra", [[], ["n_chars"]])
def test_whole_pipeline_packs_what_is_left(spark, tmp_path, extra):
    docs, _ = _odd_documents(spark)
    docs.selectExpr("*", *(f"length(text) AS {c}" for c in extra)).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in pieces} <= {*range(65), None}
    filled = Counter()
    for r in pieces:
        filled[r["sequence_id"]] += r["length"]
    assert max(filled.values()) <= corpus_pipeline.CAPACITY


def test_one_near_duplicate_stays_whatever_the_ids(spark):
    rng = random.Random(12)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(300)) for _ in range(7)]
    near = texts[0] + " end"
    rows = [(None, texts[1]), (None, texts[2]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (7, texts[0]), (3, near), (9, texts[5]), (None, texts[5]), (4, texts[6])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, source string")
    got = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    expected = [(None, texts[1]), (None, texts[2]), (7, texts[3]), (7, texts[4]), (3, near), (9, texts[5]), (4, texts[6])]
    assert sorted(((r["doc_id"], r["text"]) for r in got.collect()), key=repr) == sorted(expected, key=repr)
