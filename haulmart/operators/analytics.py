"""Operational analytics over silver trips.

Utilisation per excavator-day, approximate fleet sizes, distance quantiles,
volume outliers per truck class, and connected fleets per month. All of them
are grouped aggregates or joins planned by Spark; sketches (HyperLogLog++ for
distinct counts, Greenwald-Khanna for quantiles) merge partial states, so the
busiest excavator's share of trips is combined map-side instead of in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulmart.operators.graph import connected_components
from haulmart.session import stored

# Relative standard deviation asked of HyperLogLog++. 0.02 keeps about 95% of
# estimates within 4% of the exact count, inside a 5% error budget.
APPROX_DISTINCT_RSD = 0.02
# Rank accuracy of percentile_approx: the rank error is at most 1/accuracy of
# the group size.
PERCENTILE_ACCURACY = 10_000


def excavator_day_summary(silver: DataFrame) -> DataFrame:
    """Trips per shift and share of the day's volume per (date, excavator).

    The day total is a window over the already aggregated excavator-days, so the
    extra exchange moves one row per excavator-day, not one per trip.
    """
    per_exc = silver.groupBy("operation_date", "excavator_code").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("work_shift") == "DAY").alias("day_trips"),
        F.count_if(F.col("work_shift") == "NIGHT").alias("night_trips"),
        F.sum("production_volume_bcm").alias("volume_bcm"),
    )
    day_total = F.sum("volume_bcm").over(Window.partitionBy("operation_date"))
    return per_exc.withColumn(
        "share",
        F.when(day_total != 0, F.col("volume_bcm") / day_total),
    )


def sampling_backlog(silver: DataFrame) -> DataFrame:
    """Per month and material code, trips that await their quality sample and how long samples take.

    The time to sample runs from the start of the operation date, in days with
    fractions, over sampled trips that have both times. NULL months and codes
    form groups of their own.
    """
    pending, sampled = F.col("sampling_status") == "PENDING", F.col("sampling_status") == "SAMPLED"
    micros = F.unix_micros("sample_updated_at") - F.unix_micros(F.col("operation_date").cast("timestamp"))
    return silver.groupBy(F.trunc("operation_date", "month").alias("month"), "material_code").agg(
        F.count("*").alias("trips"),
        F.count_if(pending).alias("pending_trips"),
        F.sum(F.when(pending, F.col("production_volume_bcm"))).alias("pending_volume_bcm"),
        F.count_if(sampled).alias("sampled_trips"),
        F.avg(F.when(sampled, micros / 86_400_000_000)).alias("avg_days_to_sample"),
    )


def approx_trucks_per_supervisor(silver: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Estimated distinct trucks and excavators per supervisor-day; trips exact."""
    return silver.groupBy("operation_date", "supervisor_name").agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.approx_count_distinct("truck_code", rsd).alias("approx_trucks"),
        F.approx_count_distinct("excavator_code", rsd).alias("approx_excavators"),
    )


def approx_trucks_per_excavator(silver: DataFrame, rsd: float = APPROX_DISTINCT_RSD) -> DataFrame:
    """Estimated distinct trucks per excavator over the whole period.

    Each task folds its rows into one sketch per excavator before the shuffle,
    so the hot excavator costs one sketch per task, not a tenth of all rows.
    """
    return silver.groupBy("excavator_code").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("truck_code", rsd).alias("approx_trucks"),
    )


def distance_quantiles(silver: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile haul distance per route and month."""
    rows = silver.where(F.col("operation_date").isNotNull() & F.col("hauling_distance_m").isNotNull())
    q = F.percentile_approx("hauling_distance_m", [0.5, 0.9], accuracy)
    return (
        rows.groupBy(
            F.trunc("operation_date", "month").alias("month"), "loading_area", "dumping_area"
        )
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
        .select(
            "month",
            "loading_area",
            "dumping_area",
            "trips",
            F.col("q")[0].alias("p50_m"),
            F.col("q")[1].alias("p90_m"),
        )
    )


def _weighted_median(counts: DataFrame, group: str, value: str, weight: str) -> DataFrame:
    """Exact median per group from (group, value, weight) rows.

    ``percentile`` with a frequency interpolates, so an even count gives the mean
    of the two middle values. Its state is one entry per distinct value, which
    the pre-aggregation has already reduced to.
    """
    return counts.groupBy(group).agg(F.percentile(value, 0.5, F.col(weight)).alias("median"))


def class_volume_stats(silver: DataFrame) -> DataFrame:
    """Per truck class (NULL is a class): median volume m and median absolute
    deviation d from m, over positive volumes, as columns (_scls, m, d).

    Both medians are exact; they are taken over (class, value, count) rows, so
    the work grows with distinct values, not trips, and a class holding most
    trips is combined map-side.
    """
    cls, vol = "truck_category", "production_volume_bcm"
    positive = silver.where(F.col(vol) > 0)
    counts = positive.groupBy(F.col(cls).alias("_cls"), F.col(vol).alias("_v")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    medians = _weighted_median(counts, "_cls", "_v", "_n").select(
        F.col("_cls").alias("_mcls"), F.col("median").alias("m")
    )
    deviations = (
        counts.join(medians, F.col("_cls").eqNullSafe(F.col("_mcls")))
        .groupBy("_cls", F.abs(F.col("_v") - F.col("m")).alias("_dev"))
        .agg(F.sum("_n").alias("_n"))
    )
    mads = _weighted_median(deviations, "_cls", "_dev", "_n").select(
        F.col("_cls").alias("_dcls"), F.col("median").alias("d")
    )
    return medians.join(mads, F.col("_mcls").eqNullSafe(F.col("_dcls"))).select(
        F.col("_mcls").alias("_scls"), "m", "d"
    )


def _far_from_median(factor: float) -> Column:
    volume = F.col("production_volume_bcm")
    return (volume > 0) & (F.col("d") > 0) & (F.abs(volume - F.col("m")) > F.lit(factor) * F.col("d"))


def without_volume_outliers(silver: DataFrame, factor: float = 10.0) -> DataFrame:
    """The trips that ``volume_outliers`` does not report."""
    stats = stored(class_volume_stats(silver), "class-volumes")
    joined = silver.join(stats, F.col("truck_category").eqNullSafe(F.col("_scls")), "left")
    return joined.where(~F.coalesce(_far_from_median(factor), F.lit(False))).select(*silver.columns)


def volume_outliers(silver: DataFrame, factor: float = 10.0) -> DataFrame:
    """Trips whose volume is far from their truck class's median load.

    A trip with a positive volume is an outlier when |volume - m| > factor * d
    and d > 0, with m and d from ``class_volume_stats``. The statistics are stored
    first: with their size known, the trips are not shuffled by their few classes.
    """
    cls, vol = "truck_category", "production_volume_bcm"
    positive = silver.where(F.col(vol) > 0)
    stats = stored(class_volume_stats(silver), "class-volumes")
    joined = positive.join(stats, F.col(cls).eqNullSafe(F.col("_scls")))
    return joined.where(_far_from_median(factor)).select(
        "operation_date",
        cls,
        "truck_code",
        "excavator_code",
        vol,
        F.col("m").alias("class_median"),
    )


def fleet_groups(silver: DataFrame) -> DataFrame:
    """Connected fleets of excavators and trucks per month.

    Nodes are excavator codes and truck codes (kinds kept apart); each trip is an
    edge. ``group_id`` is the smallest excavator code of the component. Nodes
    carry their month, so one pass finds the components of all months, and
    excavators order before trucks, so the smallest node is an excavator.
    """

    def node(kind: str, code: str):
        return F.struct(F.trunc("operation_date", "month").alias("month"), F.lit(kind).alias("kind"), F.col(code).alias("code"))

    dated = silver.where("operation_date IS NOT NULL AND excavator_code IS NOT NULL AND truck_code IS NOT NULL")
    edges = dated.select(node("excavator", "excavator_code").alias("a"), node("truck", "truck_code").alias("b"))
    return connected_components(edges).select("node.*", F.col("component.code").alias("group_id"))
