"""The model that an excavator was on a day, where reports disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulmart.operators.marts import build_mart

DAY = ["operation_date", "excavator_code"]


def models_in_force(silver: DataFrame, window: int = 28) -> DataFrame:
    """For each excavator and day with trips, the model named by most of its trips in the ``window`` days up to then.

    Of models named equally often the first by code point counts; without any
    name the model is NULL. ``corrected_trips`` are those of the day that name
    another one, or none. Trips are counted per day and model first, so only
    these counts are spread over the days they bear on. Later trips change nothing.
    """
    dated = silver.where("operation_date is not null and excavator_code is not null")
    counted = dated.groupBy(*DAY, "excavator_model").agg(F.count("*").alias("n"))
    days = counted.groupBy(*DAY).agg(F.sum("n").alias("trips"))
    reach = F.explode(F.sequence("operation_date", F.date_add("operation_date", window - 1))).alias("operation_date")
    votes = counted.where("excavator_model is not null").select(reach, "excavator_code", "excavator_model", "n")
    votes = votes.groupBy(*DAY, "excavator_model").agg(F.sum("n").alias("n"))
    most = F.min(F.struct((-F.col("n")).alias("order"), F.col("excavator_model").alias("model")))
    in_force = days.join(votes.groupBy(*DAY).agg(most.alias("most")), DAY, "left").select(*DAY, "trips", F.col("most.model").alias("model"))
    own = ~F.col("excavator_model").eqNullSafe(F.col("model"))
    corrected = counted.join(in_force, DAY).groupBy(*DAY, "model", "trips").agg(F.sum(F.when(own, F.col("n")).otherwise(0)).alias("corrected_trips"))
    return corrected.select(*DAY, F.col("model").alias("excavator_model"), "trips", "corrected_trips")


def equipment_by_model_in_force(silver: DataFrame, models: DataFrame) -> DataFrame:
    """The equipment mart with one row per excavator and day, under the model in force."""
    trips = silver.drop("excavator_model").join(models.select(*DAY, "excavator_model"), DAY)
    return build_mart(trips, "equipment_performance")
