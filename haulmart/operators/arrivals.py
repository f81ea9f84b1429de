"""Trip lines in the order in which their files arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulmart.functions import parse_date_text

BLOCK_LINES = 100_000


def utc_date(time: Column | str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def late_trips(arrivals: DataFrame) -> DataFrame:
    """Trips of each file by the days they arrive after trips of a later date.

    Lines arrive by landing time, then file name, then line number. A line is
    late by the days from its operation date to the latest one that arrived
    before it, in any file; a line whose date can't be read has NULL days and
    makes no other late. Use the days to choose a stream's watermark.

    The latest date so far is found for days of arrival, for blocks of lines
    within a day and for lines within a block, so that no task orders more than
    one block of ``BLOCK_LINES`` lines or the blocks of one day.
    """
    block = ["landed_at", "file_name", "block"]
    lines = arrivals.select(
        "landed_at",
        "file_name",
        F.floor(F.col("line_no") / BLOCK_LINES).alias("block"),
        "line_no",
        parse_date_text("operation_date").alias("date"),
    )
    earlier = (Window.unboundedPreceding, -1)
    blocks = lines.groupBy(*block).agg(F.max("date").alias("latest")).withColumn("day", utc_date("landed_at"))
    days = blocks.groupBy("day").agg(F.max("latest").alias("latest"))
    before_day = days.select("day", F.max("latest").over(Window.orderBy("day").rowsBetween(*earlier)).alias("before_day"))
    in_day = F.max("latest").over(Window.partitionBy("day").orderBy(*block).rowsBetween(*earlier))
    before_block = blocks.join(before_day, "day").select(*block, F.greatest(in_day, "before_day").alias("before_block"))
    in_block = F.max("date").over(Window.partitionBy(*block).orderBy("line_no").rowsBetween(*earlier))
    latest = F.greatest(in_block, "before_block")
    days_late = F.when(F.col("date").isNotNull(), F.greatest(F.datediff(latest, "date"), F.lit(0)))
    timed = lines.join(before_block, block).select("file_name", days_late.alias("days_late"))
    return timed.groupBy("file_name", "days_late").agg(F.count("*").alias("trips"))
