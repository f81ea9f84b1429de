"""Trips that were entered twice with typing errors, found by probabilistic record linkage.

Lines that agree in one of a few sets of columns are compared field by field. How
often each field is equal, nearly equal or different among true pairs and among
others is estimated from all compared pairs by expectation-maximisation, and
gives the probability that a pair is one trip.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulmart.session import stored

LINE = ["file_name", "line_no"]
BLOCKS = (
    ("operation_date", "loading_area", "hauling_distance_m"),
    ("excavator_code", "driver_name", "loading_area", "hauling_distance_m"),
    ("excavator_code", "supervisor_name", "dumping_area", "hauling_distance_m"),
)
# Eight fields of four levels, so never more than 65,536 patterns.
TEXTS = ("operation_date", "dumping_area", "supervisor_name", "driver_name", "excavator_code", "truck_code", "sample_updated_at")
MISSING, DIFFERENT, NEAR, EQUAL = range(4)
BLOCK_LINES = 1000
_FIRST_TRUE, _FIRST_OTHER = (0.1, 0.1, 0.8), (0.7, 0.1, 0.2)  # different, near, equal


def candidate_pairs(lines: DataFrame, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Pairs of lines, as structs ``a`` and ``b``, that agree in all columns of one of ``BLOCKS``; no pair twice.

    ``found_by`` is the number of the first such set of columns.

    A block of more than ``block_lines`` lines is dealt into parts, and each two
    parts are compared on their own, so that no task compares a large block.
    """
    complete = lambda block: F.concat(*(F.col(c).cast("string") for c in block)).isNotNull()
    keys = F.array(*(F.when(complete(block), F.struct(F.lit(k).alias("by"), F.xxhash64(*block).alias("of"))) for k, block in enumerate(BLOCKS)))
    line = F.struct(*LINE, *TEXTS, "production_volume_bcm").alias("line")
    blocks = lines.select(line, F.explode(F.array_compact(keys)).alias("key"))
    crowded = stored(blocks.groupBy("key").count().where(F.col("count") > block_lines), "crowded-blocks")
    parts = F.coalesce(F.ceil(F.col("count") / block_lines), F.lit(1)).cast("int")
    own = F.pmod(F.hash("line.file_name", "line.line_no"), parts)
    meetings = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.least(own, other) * parts + F.greatest(own, other))
    dealt = blocks.join(crowded, "key", "left").select("key", F.explode(meetings).alias("meeting"), "line")
    pairs = dealt.withColumnRenamed("line", "a").join(dealt.withColumnRenamed("line", "b"), ["key", "meeting"])
    order = lambda side: F.struct(*(F.col(f"{side}.{c}") for c in LINE))
    return pairs.where(order("a") < order("b")).groupBy("a", "b").agg(F.min("key.by").alias("found_by"))


def _levels() -> dict[str, Column]:
    """How alike the fields of a pair are. Those by which the pair was found are equal anyway and say nothing."""

    def level(field: str, near: Column) -> Column:
        a, b = F.col(f"a.{field}"), F.col(f"b.{field}")
        by = [k for k, block in enumerate(BLOCKS) if field in block]
        found = F.when(a == b, EQUAL).when(near, NEAR).otherwise(DIFFERENT)
        return F.when(a.isNull() | b.isNull() | F.col("found_by").isin(by), MISSING).otherwise(found)

    levels = {c: level(c, F.levenshtein(f"a.{c}", f"b.{c}", 1) >= 0) for c in TEXTS}
    a, b = F.col("a.production_volume_bcm"), F.col("b.production_volume_bcm")
    digits = F.log10(F.abs(F.try_divide(a, b)))  # a slipped decimal point moves it by a whole number
    slipped = F.coalesce((F.abs(digits - F.round(digits)) < 1e-6) & (F.abs(digits) < 4), F.lit(False))
    return levels | {"production_volume_bcm": level("production_volume_bcm", slipped)}


def fit_weights(patterns: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that pairs with each of these patterns of levels are one trip."""
    shown = np.stack([patterns == level for level in (DIFFERENT, NEAR, EQUAL)], axis=2).astype(float)  # a missing value says nothing
    share, true, other = 0.3, *(np.tile(rates, (patterns.shape[1], 1)) for rates in (_FIRST_TRUE, _FIRST_OTHER))
    for _ in range(rounds):
        gain = np.log(share / (1 - share)) + np.einsum("pfl,fl->p", shown, np.log(true / other))
        matched = 1 / (1 + np.exp(-np.clip(gain, -500, 500)))
        share = float(np.clip((counts @ matched + 1) / (counts.sum() + 2), 1e-9, 1 - 1e-9))
        for rates, weight, first in ((true, counts * matched, _FIRST_TRUE), (other, counts * (1 - matched), _FIRST_OTHER)):
            rates[:] = np.einsum("p,pfl->fl", weight, shown) + np.array(first)
            rates /= rates.sum(axis=1, keepdims=True)
    return matched


def mistyped_pairs(lines: DataFrame, least: float = 0.5) -> DataFrame:
    """Pairs of trip lines that are the same trip with a probability of ``least`` or more.

    ``lines`` has file_name, line_no and the trip columns as typed. Lines without
    any of the columns that ``BLOCKS`` need are not compared. Exact copies are
    pairs too; remove them first if they are of no interest.
    """
    levels = _levels()
    compared = stored(candidate_pairs(lines).select("a", "b", *(v.alias(k) for k, v in levels.items())), "compared-trips")
    counted = compared.groupBy(*levels).count().collect()
    schema = ", ".join(f"{c} int" for c in levels) + ", match_probability double"
    patterns = np.array([row[:-1] for row in counted], int).reshape(-1, len(levels))
    matched = fit_weights(patterns, np.array([row["count"] for row in counted], float))
    rows = [(*pattern, float(p)) for pattern, p in zip(patterns.tolist(), matched, strict=True) if p >= least]
    found = compared.join(F.broadcast(lines.sparkSession.createDataFrame(rows, schema)), list(levels))
    return found.select(
        F.col("a.file_name").alias("first_file"),
        F.col("a.line_no").alias("first_line"),
        F.col("b.file_name").alias("second_file"),
        F.col("b.line_no").alias("second_line"),
        "match_probability",
    )
