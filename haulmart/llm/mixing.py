"""Mix sources to target weights, fitting each source's budget exactly where it can be.

Documents of a source are counted by length. The budget takes whole passes over
the source and the same share of every length; the rest, shorter than a few
documents, is a bounded knapsack over the lengths that are left. A seeded order
then says which documents of each length are taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALTS = 1024


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add each source's target size to its row (source, source_size).

    In order of code points, null last, sources take the ``weights`` in turn and
    share ``share`` times the total. No target exceeds ``most`` times its
    source's size; what is over goes to the other sources by weight. One row per
    source passes through one task.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*(F.lit(float(w)) for w in weights)), turn % len(weights) + 1)
    ranked = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(float(most)))
    # While a common level rises, sources reach their caps in order of cap by weight.
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    used = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", (F.sum("source_size").over(everything) * share - used) / weights_left)
    full = F.col("cap") <= F.col("level") * F.col("weight")
    level = F.max(F.when(~full, F.col("level"))).over(everything)  # that of the first source with room left
    return levels.select(*sizes.columns, F.when(full, F.col("cap")).otherwise(level * F.col("weight")).alias("target"))


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths sum to ``budget``.

    ``budget`` is below the sum of all lengths. If no choice meets it, the
    largest smaller sum found is taken. Lengths are positive and distinct.
    """
    total = int((lengths * counts).sum())
    taken = np.array([c * budget // total for c in counts.tolist()], dtype=np.int64)
    rest = budget - int((taken * lengths).sum())
    longest_first = np.argsort(-lengths)
    # Far from the budget any document that fits is right; near it they are chosen together.
    near = 2 * int(lengths.max())
    for i in longest_first:
        if rest <= near:
            break
        more = min(int(counts[i] - taken[i]), (rest - near) // int(lengths[i]) + 1, rest // int(lengths[i]))
        taken[i] += more
        rest -= more * int(lengths[i])
    # Bit s of `sums` is set if some choice sums to s; each step adds a power of two of one length.
    sums, steps = 1, []
    within = (1 << (rest + 1)) - 1
    for i in longest_first:
        free, lot = int(counts[i] - taken[i]), 1
        while free > 0 and lengths[i] * lot <= rest and not sums >> rest & 1:
            lot = min(lot, free)
            steps.append((i, lot, sums))
            sums |= sums << (int(lengths[i]) * lot) & within
            free -= lot
            lot *= 2
    at = sums.bit_length() - 1
    for i, lot, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += lot
            at -= int(lengths[i]) * lot
    return taken


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """Decide how often each document enters the mix: adds source_size, target and copies.

    ``docs`` has doc_id, source, size (words, say) and any other columns. The
    copies of a source's documents differ by one at most. Documents of size zero
    enter with every whole pass. Rows may repeat, ids and sources may be null, and
    an empty table stays empty. Columns that have the names of the new ones are
    replaced. Reruns agree, however the rows are partitioned: the draw hashes all
    columns but maps and variants.
    """
    # Null and the empty text are different sources. Salts cut the seeded order,
    # so that no task has to order all documents of one length.
    hashed = [f.name for f in docs.schema if not any(kind in f.dataType.simpleString() for kind in ("map<", "variant"))]
    keyed = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        "source",
        "size",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_key"),
        F.xxhash64(F.lit(seed), *(F.col(f"`{c}`") for c in hashed)).alias("_draw"),
    ).withColumn("_salt", F.pmod("_draw", F.lit(SALTS)))
    by_salt = keyed.groupBy("_key", "size", "_salt").agg(F.count("*").alias("n"), F.first("source").alias("source"))
    by_salt = by_salt.checkpoint()
    by_length = by_salt.groupBy("_key", "size").agg(F.sum("n").alias("n"), F.first("source").alias("source"))
    sizes = by_length.groupBy("_key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.first("source").alias("source"))
    targets = source_targets(sizes, weights, share, most).drop("source")

    def fit(counted: pd.DataFrame) -> pd.DataFrame:
        source_size, target = int(counted["source_size"].iloc[0]), float(counted["target"].iloc[0])
        counted["passes"] = passes = int(target) // source_size if source_size else 1
        counted["quota"] = 0
        some = counted["size"] > 0
        if source_size:
            lengths, n = counted.loc[some, "size"].to_numpy(), counted.loc[some, "n"].to_numpy()
            counted.loc[some, "quota"] = fit_budget(lengths, n, int(target) - passes * source_size)
        return counted[["_key", "size", "source_size", "target", "passes", "quota"]]

    plan = (
        by_length.drop("source")
        .join(targets, "_key")
        .groupBy("_key")
        .applyInPandas(fit, "_key string, size long, source_size long, target double, passes long, quota long")
    )
    before = Window.partitionBy("_key", "size").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    quotas = by_salt.drop("source").join(plan, ["_key", "size"])
    quotas = quotas.withColumn("quota", F.col("quota") - F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n")
    place = F.row_number().over(Window.partitionBy("_key", "size", "_salt").orderBy("_draw"))
    placed = keyed.drop("source").withColumn("_place", place).join(quotas, ["_key", "size", "_salt"])
    copies = F.col("passes") + (F.col("_place") <= F.col("quota")).cast("long")
    others = [F.col("row").getField(c).alias(c) for c in docs.columns if c not in ("source_size", "target", "copies")]
    return placed.select(*others, "source_size", "target", copies.alias("copies"))
