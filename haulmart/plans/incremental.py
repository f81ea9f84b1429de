"""Taking in newly landed trip files without rebuilding what they don't touch.

``take_in`` adds the lines of all run dates that it has not seen yet. Under
``root`` it keeps the distinct raw lines (bronze), silver trips by month,
rejected trips, the five marts, and a log with one row per run date. Each call
writes to folders named after its first new run date, and the log last, so a
call that stopped part-way is repeated over its own output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulmart.operators.arrivals import utc_date
from haulmart.operators.marts import MARTS, build_mart
from haulmart.schema import SILVER_TRIP_SCHEMA, TRIP_COLUMNS, VOLUME
from haulmart.sources.lake import VersionedTable, read_run_dates, read_snapshot, snapshot_path, table_path, write_snapshot
from haulmart.streaming.streams import ROW_KEY, clean_arrivals, row_key

MONTH = "_month"
RUNS = (
    "run_date date, rows_landed bigint, rows_repeated bigint, rows_rejected bigint, rows_added bigint, dates_refreshed bigint"
)


def read_silver(spark: SparkSession, root: str) -> DataFrame:
    """All silver trips taken in so far."""
    return spark.read.schema(SILVER_TRIP_SCHEMA).parquet(table_path(root, "silver", "trips")).select(*TRIP_COLUMNS)


def read_mart(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One of the five marts as last refreshed."""
    return spark.read.parquet(table_path(root, "gold", name)).select(*MARTS[name].columns)


def restatements(spark: SparkSession, root: str) -> DataFrame:
    """How each operation date's output grew with every run date that added trips for it.

    ``revision`` numbers these run dates from 1; totals are those reported after
    each. Later run dates add rows and change none.
    """
    schema = T.StructType([*SILVER_TRIP_SCHEMA.fields, T.StructField("landed_on", T.DateType())])
    silver = spark.read.schema(schema).parquet(table_path(root, "silver", "trips"))
    added = silver.groupBy("operation_date", F.col("landed_on").alias("run_date")).agg(
        F.count("*").alias("added_trips"), F.sum(VOLUME).alias("volume")
    )
    so_far = Window.partitionBy("operation_date").orderBy("run_date")
    return added.select(
        "operation_date",
        "run_date",
        F.row_number().over(so_far).alias("revision"),
        "added_trips",
        F.sum("added_trips").over(so_far).alias("total_trips"),
        F.sum("volume").over(so_far).alias("total_volume_bcm"),
    )


def _new_rows(spark: SparkSession, root: str, batch: str) -> DataFrame:
    """The batch's distinct raw rows that no earlier batch brought."""
    arrived = read_snapshot(spark, root, "bronze", "arrivals", batch)
    earlier = read_run_dates(spark, root, "bronze", "arrivals").where(F.col("run_date") < F.lit(batch).cast("date"))
    # A day's rows are few beside all earlier ones: these are only looked through, not shuffled, if the day's keys fit a broadcast.
    known = earlier.select(ROW_KEY).join(arrived.select(ROW_KEY), ROW_KEY, "left_semi")
    return arrived.join(known, ROW_KEY, "left_anti").drop(ROW_KEY)


def _month() -> Column:
    return F.coalesce(F.date_format("operation_date", "yyyy-MM"), F.lit("none"))


def _refresh_marts(spark: SparkSession, root: str, added: DataFrame, first: bool) -> None:
    """Rebuild the marts for the operation dates that ``added`` touches; other dates keep their rows.

    Silver and marts are stored by month, so only the touched months are read and replaced.
    """
    touched = added.select(MONTH, F.col("operation_date").alias("_date")).distinct()
    months = [row[0] for row in touched.select(MONTH).distinct().collect()]  # as many as the calendar has
    if not months:
        return

    def in_months(table: DataFrame, how: str) -> DataFrame:
        dates = touched.select("_date")
        return table.where(F.col(MONTH).isin(months)).join(dates, F.col("operation_date").eqNullSafe(F.col("_date")), how)

    rows = in_months(spark.read.parquet(table_path(root, "silver", "trips")), "left_semi")
    for name, spec in MARTS.items():
        path = table_path(root, "gold", name)
        mart = build_mart(rows, spec).withColumn(MONTH, _month())
        if not first:
            mart = mart.unionByName(in_months(spark.read.parquet(path), "left_anti"))
        writer = mart.repartition(MONTH).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(MONTH).parquet(path)


def take_in(arrivals: DataFrame, root: str, today: dt.date | None = None) -> DataFrame:
    """Add the lines of run dates not taken in before; return the log of all run dates.

    A line's run date is the UTC date of its ``landed_at``. A line equal in all
    trip columns to one of the same or an earlier run date is a repeat. Of the
    others, those with a negative volume are rejected and the rest are cleaned
    and added. Several run dates taken in by one call give what they give one
    by one. A call without new run dates changes nothing.

    The current run date, ``today`` in UTC, is left for a later call, as more
    files may land before it is over.
    """
    spark = arrivals.sparkSession
    log = VersionedTable(spark, f"{root}/runs")
    runs = log.read() if log.exists() else spark.createDataFrame([], RUNS)
    lines = arrivals.select(utc_date("landed_at").alias("run_date"), *TRIP_COLUMNS)
    lines = lines.where(F.col("run_date") < F.lit(today or dt.datetime.now(dt.timezone.utc).date()))
    last, added_before = runs.agg(F.max("run_date"), F.sum("rows_added")).first()
    if last is not None:
        lines = lines.where(F.col("run_date") > F.lit(last))
    first = lines.agg(F.min("run_date")).first()[0]
    if first is None:
        return runs
    batch = first.isoformat()

    distinct = lines.groupBy(*TRIP_COLUMNS).agg(F.min("run_date").alias("landed_on"))
    write_snapshot(distinct.withColumn(ROW_KEY, row_key()), root, "bronze", "arrivals", batch)
    silver, rejected = clean_arrivals(_new_rows(spark, root, batch))
    write_snapshot(rejected, root, "silver", "trip_rejects", batch)
    by_month = silver.withColumn(MONTH, _month())
    by_month.write.mode("overwrite").partitionBy(MONTH).parquet(snapshot_path(root, "silver", "trips", batch))
    added = spark.read.schema(by_month.schema).parquet(snapshot_path(root, "silver", "trips", batch))
    _refresh_marts(spark, root, added, first=not added_before)

    dates = F.count_distinct("operation_date") + F.max(F.col("operation_date").isNull().cast("int"))
    n_added = added.groupBy(F.col("landed_on").alias("run_date")).agg(F.count("*").alias("rows_added"), dates.alias("dates_refreshed"))
    rejects = read_snapshot(spark, root, "silver", "trip_rejects", batch)
    n_rejected = rejects.groupBy(F.col("landed_on").alias("run_date")).agg(F.count("*").alias("rows_rejected"))
    counted = (
        lines.groupBy("run_date")
        .agg(F.count("*").alias("rows_landed"))
        .join(n_rejected, "run_date", "left")
        .join(n_added, "run_date", "left")
        .fillna(0)
        .withColumn("rows_repeated", F.col("rows_landed") - F.col("rows_rejected") - F.col("rows_added"))
    )
    log.commit(runs.unionByName(counted.select(*runs.columns)))
    return log.read()
