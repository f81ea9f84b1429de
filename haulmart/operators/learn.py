"""Models learned from the trips.

``trip_volume_model`` fits a regression of a trip's volume on truck class,
material, route and distance with Spark ML, trained on a random split and
scored on every row. ``repair_material_groups`` maps misspelt or long texts to
the known material groups by leading word, edit distance, or the group their material code usually
carries.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulmart.operators.analytics import class_volume_stats
from haulmart.session import ensure_checkpoint_dir, stored

log = logging.getLogger(__name__)

MATERIAL_GROUPS = ("COAL", "OVERBURDEN", "INTERBURDEN", "TOPSOIL", "MUD")
VOLUME_FEATURES = ("truck_category", "material_group", "loading_area", "dumping_area")


def _with_split(silver: DataFrame, factor: float, test_fraction: float, seed: int) -> DataFrame:
    """Mark the trips a volume model can learn from as 'train' or 'test', all others as 'none'.

    A trip teaches if its volume is positive and no outlier. Outliers (|volume -
    class median| > factor * class MAD) are typing errors, such as volumes a
    thousand times too large.
    """
    stats = stored(class_volume_stats(silver), "class-volumes")
    volume = F.col("production_volume_bcm")
    usual = (F.col("d") == 0) | (F.abs(volume - F.col("m")) <= F.lit(factor) * F.col("d"))
    split = F.when(F.rand(seed) < test_fraction, "test").otherwise("train")
    joined = silver.join(stats, silver["truck_category"].eqNullSafe(stats["_scls"]), "left")
    return joined.withColumn("split", F.when((volume > 0) & usual, split).otherwise("none")).drop("_scls", "m", "d")


def trip_volume_model(silver: DataFrame, seed: int = 42, test_fraction: float = 0.2) -> DataFrame:
    """Predicted volume of every trip, with the split its row was in.

    One-hot encoded categories plus distance feed a linear regression, fitted on
    the trips with a usable volume; a held-out part of these measures how well it
    generalises (logged as RMSE and R2). Trips without a usable volume (split
    'none') are predicted like the others. A missing category counts as UNKNOWN.
    A missing or negative distance is taken as the median distance and marked by
    a feature of its own. Without any trip to learn from, predictions are null.

    The rows are checkpointed to the shared folder once, so the fitting passes
    read them instead of recomputing them, and the split is the same on every pass.
    """
    ensure_checkpoint_dir(silver.sparkSession)
    columns = ("operation_date", *VOLUME_FEATURES, "hauling_distance_m", "production_volume_bcm")
    rows = _with_split(silver, 10.0, test_fraction, seed).select(*columns, "split")
    known = F.when(F.col("hauling_distance_m") >= 0, F.col("hauling_distance_m"))
    median = rows.agg(F.percentile_approx(known, 0.5)).first()[0] or 0.0
    filled = {f"{c}_text": F.coalesce(F.col(c), F.lit("UNKNOWN")) for c in VOLUME_FEATURES}
    distance = {"distance": F.coalesce(known, F.lit(median)), "no_distance": known.isNull().cast("double")}
    prepared = rows.withColumns(filled | distance).checkpoint()
    train = prepared.where("split = 'train'")
    if train.isEmpty():
        return prepared.select(*columns, F.lit(None).cast("double").alias("predicted_volume_bcm"), "split")
    texts, indexes, vectors = ([f"{c}_{kind}" for c in VOLUME_FEATURES] for kind in ("text", "idx", "vec"))
    stages = [
        StringIndexer(inputCols=texts, outputCols=indexes, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexes, outputCols=vectors, handleInvalid="keep"),
        VectorAssembler(inputCols=[*vectors, "distance", "no_distance"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="production_volume_bcm", regParam=0.01),
    ]
    scored = Pipeline(stages=stages).fit(train).transform(prepared)
    held_out = scored.where("split = 'test'")
    if not held_out.isEmpty():
        evaluator = RegressionEvaluator(labelCol="production_volume_bcm", predictionCol="prediction")
        rmse, r2 = (evaluator.evaluate(held_out, {evaluator.metricName: m}) for m in ("rmse", "r2"))
        log.info("volume model held-out rmse=%.3f r2=%.3f", rmse, r2)
    return scored.select(*columns, F.col("prediction").alias("predicted_volume_bcm"), "split")


def _group_key(text: Column) -> Column:
    """Compare texts without case or surrounding whitespace (tabs included)."""
    return F.upper(F.regexp_replace(text, r"^\s+|\s+$", ""))


def repair_material_groups(silver: DataFrame, known: Sequence[str] = MATERIAL_GROUPS) -> DataFrame:
    """Map every material group text to one of the ``known`` groups.

    For each distinct text, in order: an exact known group; a text whose leading
    word is a known group; the known group within a small edit distance; the
    group most trips of the same material code carry; else NULL. One row per
    distinct text with its trips, the repaired group and the method.
    """
    keyed = silver.withColumn("_key", _group_key(F.col("material_group")))
    texts = keyed.groupBy(F.col("material_group").alias("material_group_text"), "_key").agg(
        F.count(F.lit(1)).alias("trips")
    )
    known_lit = F.array(*[F.lit(k) for k in known])
    lead = F.regexp_extract(F.col("_key"), r"^([A-Z]+)", 1)
    distances = F.array(
        *[F.struct(F.levenshtein(F.col("_key"), F.lit(k)).alias("d"), F.lit(k).alias("g")) for k in known]
    )
    best = F.array_min(distances)
    limit = F.greatest(F.lit(2), F.floor(F.length(F.col("_key")) / 4))

    by_code = (
        keyed.where(F.array_contains(known_lit, F.col("_key")))
        .groupBy("material_code", "_key")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("material_code")
        .agg(F.max_by("_key", "n").alias("code_group"))
    )
    text_codes = (
        keyed.groupBy(F.col("material_group").alias("_text"), "material_code")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(by_code, "material_code")
        .groupBy("_text", "code_group")
        .agg(F.sum("n").alias("n"))
        .groupBy("_text")
        .agg(F.max_by("code_group", "n").alias("code_group"))
    )
    scored = texts.withColumns({"_lead": lead, "_best": best}).join(
        text_codes, texts["material_group_text"].eqNullSafe(text_codes["_text"]), "left"
    )
    exact = F.array_contains(known_lit, F.col("_key"))
    by_lead = F.array_contains(known_lit, F.col("_lead"))
    near = F.col("_best.d") <= limit
    repaired = (
        F.when(exact, F.col("_key"))
        .when(by_lead, F.col("_lead"))
        .when(near, F.col("_best.g"))
        .otherwise(F.col("code_group"))
    )
    method = (
        F.when(exact, "exact")
        .when(by_lead, "leading_word")
        .when(near, "edit_distance")
        .when(F.col("code_group").isNotNull(), "material_code")
        .otherwise("unresolved")
    )
    return scored.select(
        "material_group_text", "trips", repaired.alias("repaired_group"), method.alias("method")
    )


def material_code_groups(silver: DataFrame, repaired: DataFrame) -> DataFrame:
    """Trips per material code and repaired material group.

    A code that shows up under two repaired groups is booked under the wrong
    group somewhere. ``repaired`` is the output of ``repair_material_groups``;
    it is stored first: with its size known, the trips are not shuffled by their few groups.
    """
    mapping = stored(repaired.select(F.col("material_group_text").alias("_text"), "repaired_group"), "material-groups")
    joined = silver.join(mapping, silver["material_group"].eqNullSafe(mapping["_text"]), "left")
    return joined.groupBy("material_code", "repaired_group").agg(F.count(F.lit(1)).alias("trips"))
