"""Fingerprints of documents, of edited copies and of their neighbours in id order."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulmart.llm.multiset_hash import Fingerprint, fingerprint

_NO_ID = -(2**63)
REPORT = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
    "edited_fingerprint string, near_edited double, near_next double"
)


def _in_runs(docs: DataFrame, runs: int) -> DataFrame:
    """Deal rows into runs of consecutive ids, each followed by the row that comes after it.

    A run reaches up to an id of the table. The rows with that id also go to the
    end of the next higher run, which they follow in descending order; those with
    the highest id end the lowest run.
    """
    shares = [k / runs for k in range(1, runs + 1)]
    marks, top = docs.agg(F.percentile_approx("doc_id", shares, 100 * runs), F.max("doc_id")).first()
    tops = np.array(sorted({*(marks or []), _NO_ID if top is None else top}), dtype=np.int64)

    @F.pandas_udf("run int, top boolean")
    def place(ids: pd.Series) -> pd.DataFrame:
        known = np.array([_NO_ID if x is None else x for x in ids.astype(object).where(ids.notna(), None)], dtype=np.int64)
        run = np.searchsorted(tops, known)
        return pd.DataFrame({"run": run.astype(np.int32), "top": tops[run] == known})

    own = F.struct(F.col("at.run").alias("run"), F.lit(0).alias("tail"))
    above = F.struct(((F.col("at.run") + 1) % len(tops)).alias("run"), F.lit(1).alias("tail"))
    placed = docs.withColumn("at", place("doc_id")).withColumn(
        "place", F.explode(F.when(F.col("at.top"), F.array(own, above)).otherwise(F.array(own)))
    )
    rows = placed.select("place.run", "place.tail", "doc_id", "text").repartition(runs, "run")
    return rows.sortWithinPartitions("run", "tail", F.col("doc_id").desc_nulls_last(), "text")


def edited_report(docs: DataFrame, runs: int) -> DataFrame:
    """Fingerprint every text of ``docs`` (doc_id, text) and an edited copy of it.

    The edited copy has its last third (rounded down) replaced by as many of the
    first characters of the next document, in descending order of doc_id with
    null ids last; the document after the last is the first. Rows with one id
    follow each other by text. Null texts are empty. ``near_edited`` and
    ``near_next`` are the likeness to the edited copy and to the next document.
    """

    def report(batches):
        # `now` waits for the row after it in the same run; a run's last row only ends the one before.
        now = None
        for batch in batches:
            out = []
            for run, tail, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                text = text or ""
                own = fingerprint(text)
                if now and now[0] == run:
                    out.append(_compare(*now[1:], text, own))
                if not tail:
                    now = (run, doc_id, text, own)
                elif now and now[0] == run:
                    now = None
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=_SCHEMA)

    return _in_runs(docs.select(F.col("doc_id").cast("long"), "text"), runs).mapInArrow(report, REPORT)


_KINDS = {"long": pa.int64(), "string": pa.string(), "double": pa.float64()}
_SCHEMA = pa.schema([(name, _KINDS[kind]) for name, kind in (f.split(" ") for f in REPORT.split(", "))])


def _compare(doc_id: int | None, text: str, own: Fingerprint, following: str, other: Fingerprint) -> dict:
    cut = len(text) // 3
    edited = text[: len(text) - cut] + following[:cut]
    changed = fingerprint(edited)
    return {
        "doc_id": doc_id,
        "n_chars": len(text),
        "edited_sha256": hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
        "fingerprint": str(own),
        "edited_fingerprint": str(changed),
        "near_edited": own.likeness(changed),
        "near_next": own.likeness(other),
    }
