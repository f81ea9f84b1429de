"""Volumes over time: what each area holds, and what each material is expected to bring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulmart.schema import VOLUME
from haulmart.session import stored


def _dated(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("operation_date").isNotNull() & F.col(VOLUME).isNotNull())


def area_volume_balance(silver: DataFrame) -> DataFrame:
    """Volume that each area received, gave and holds, per day on which it did either.

    A trip adds its volume to where it dumps and takes it from where it loads; a
    missing area is skipped. The balance starts from zero and may be negative.
    Trips are summed by day before the running total, so a busy area brings at
    most one row for each day to it.
    """
    volume, nothing = F.col(VOLUME), F.lit(0.0)

    def side(area: str, received: Column, removed: Column) -> Column:
        return F.struct(F.col(area).alias("area"), received.alias("received"), removed.alias("removed"))

    sides = F.array(side("dumping_area", volume, nothing), side("loading_area", nothing, volume))
    moved = _dated(silver).select("operation_date", F.inline(sides)).where("area is not null")
    daily = moved.groupBy("area", "operation_date").agg(
        F.sum("received").alias("received_bcm"), F.sum("removed").alias("removed_bcm")
    )
    so_far = Window.partitionBy("area").orderBy("operation_date")
    return daily.withColumn("balance_bcm", F.sum(F.col("received_bcm") - F.col("removed_bcm")).over(so_far))


def production_forecast(silver: DataFrame, days: int = 28, history: int = 28) -> DataFrame:
    """Expected daily volume of each material group for ``days`` days after the last recorded one.

    The forecast is the median of the group's daily volumes over the last
    ``history`` days, days without trips counting as zero. Unlike a mean, it is
    not moved by single trips typed with a volume a thousand times too large.
    A table that covers fewer days is used from its first day on. Volumes that
    are not finite are left out. A table without dated trips gives no row.
    """
    finite = F.when(F.abs(VOLUME) < float("inf"), F.col(VOLUME))
    daily = stored(
        _dated(silver).groupBy("material_group", "operation_date").agg(F.coalesce(F.sum(finite), F.lit(0.0)).alias("volume")),
        "daily-volume",
    )
    first, last = daily.agg(F.min("operation_date"), F.max("operation_date")).first()
    n_days = min(history, (last - first).days + 1) if last else 1
    last_day = F.lit(last).cast("date")
    recent = F.when(F.col("operation_date") > F.date_sub(last_day, n_days), F.col("volume"))
    groups = daily.groupBy("material_group").agg(F.collect_list(recent).alias("volumes"))
    idle = F.array_repeat(F.lit(0.0), n_days - F.size("volumes"))
    ordered = groups.select("material_group", F.array_sort(F.concat("volumes", idle)).alias("volumes"))
    median = (F.element_at("volumes", (n_days + 1) // 2) + F.element_at("volumes", n_days // 2 + 1)) / 2
    ahead = F.explode(F.sequence(F.date_add(last_day, 1), F.date_add(last_day, days)))
    return ordered.select("material_group", ahead.alias("operation_date"), median.alias("expected_volume_bcm"))
