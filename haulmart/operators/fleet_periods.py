"""Output and exact fleet size per month, quarter and year, from a record kept per day.

Distinct counts of days can't be added up: a truck that works every day is one
truck. So the record holds sets. Codes are numbered, and each day's set is a row
of bits per 32,768 numbers; sets of any days merge by OR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulmart.schema import VOLUME
from haulmart.session import stored

FLEETS = {"excavator": "excavator_code", "truck": "truck_code"}
PERIODS = ("month", "quarter", "year")


def fleet_record(silver: DataFrame, numbers: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The stored daily record of dated trips, and the stored numbers of all codes (kind, code, number).

    One row per day and supervisor has trips and volume (kind 'trips'); further
    rows have the bits of the excavators and trucks used. Pass the numbers of an
    earlier record to extend it: its codes keep them, new codes get higher ones.
    """
    dated = silver.where(F.col("operation_date").isNotNull())
    day = ["operation_date", "supervisor_name"]
    codes = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(code).alias("code")) for kind, code in FLEETS.items()))
    used = stored(dated.select(*day, F.inline(codes)).where("code is not null").distinct(), "fleet-days")
    new, first = used.select("kind", "code").distinct(), 0
    if numbers is not None:
        new = new.join(numbers, ["kind", "code"], "left_anti")
        first = (numbers.agg(F.max("number")).first()[0] or 0) + 1
    numbered = new.withColumn("number", F.monotonically_increasing_id() + first)
    numbers = stored(numbered if numbers is None else numbers.unionByName(numbered), "fleet-numbers")

    bits = F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits")
    sets = used.join(numbers, ["kind", "code"]).groupBy(*day, "kind", F.bitmap_bucket_number("number").alias("bucket")).agg(bits)
    totals = dated.groupBy(*day).agg(F.sum(VOLUME).alias("volume"), F.count("*").alias("trips")).withColumn("kind", F.lit("trips"))
    return stored(totals.unionByName(sets, allowMissingColumns=True), "fleet-record"), numbers


def fleet_periods(record: DataFrame) -> DataFrame:
    """Volume, trips and exact numbers of excavators and trucks per period and supervisor; a missing name is a group."""
    spans = F.array(*(F.struct(F.lit(p).alias("period"), F.trunc("operation_date", p).alias("period_start")) for p in PERIODS))
    group = ["period", "period_start", "supervisor_name"]
    merged = record.select("*", F.inline(spans)).groupBy(*group, "kind", "bucket")
    merged = merged.agg(F.sum("volume").alias("volume"), F.sum("trips").alias("trips"), F.bitmap_or_agg("bits").alias("bits"))

    def members(kind: str):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.bitmap_count("bits"))), F.lit(0))

    return merged.groupBy(*group).agg(
        F.sum("volume").alias("total_volume_bcm"),
        F.sum("trips").alias("total_trips"),
        members("excavator").alias("total_excavators"),
        members("truck").alias("total_trucks"),
    )
