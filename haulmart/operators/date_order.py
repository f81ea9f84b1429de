"""Day or month first: the order of slashed dates, judged per trip file.

One date such as 03/04/2025 says nothing, but a file is typed in one order. Read
the wrong way, many of its dates don't exist or lie after the file landed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulmart.operators.arrivals import utc_date

_SLASHED = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})\s*$"
DAY_FIRST, MONTH_FIRST, UNDECIDED = "day_first", "month_first", "undecided"


def slashed_date(text: str, order: str) -> Column:
    """The date of a text such as 31/12/2025 in this order; null if there is no such date."""
    part = lambda k: F.lpad(F.regexp_extract(text, _SLASHED, k), 2, "0")
    day, month = (1, 2) if order == DAY_FIRST else (2, 1)
    return F.concat_ws("-", F.regexp_extract(text, _SLASHED, 3), part(month), part(day)).try_cast("date")


def file_date_orders(arrivals: DataFrame) -> DataFrame:
    """For each file its lines with a date, those that fit either order, and the order that fits more.

    A date fits if it exists and is not after the UTC date on which its line landed.
    """

    def fitting(order: str) -> Column:
        return F.count_if(slashed_date("operation_date", order) <= utc_date("landed_at"))

    counted = arrivals.groupBy("file_name").agg(
        F.count("operation_date").alias("dated_lines"),
        fitting(DAY_FIRST).alias("day_first_lines"),
        fitting(MONTH_FIRST).alias("month_first_lines"),
    )
    difference = F.col("day_first_lines") - F.col("month_first_lines")
    return counted.withColumn("date_order", F.when(difference > 0, DAY_FIRST).when(difference < 0, MONTH_FIRST).otherwise(UNDECIDED))


def in_file_order(arrivals: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(lines with operation_date as a date, read in their file's order; lines of undecided files as they are)."""
    known = arrivals.join(orders.select("file_name", "date_order"), "file_name")
    date = F.when(F.col("date_order") == DAY_FIRST, slashed_date("operation_date", DAY_FIRST)).otherwise(
        slashed_date("operation_date", MONTH_FIRST)
    )
    undecided = F.col("date_order") == UNDECIDED
    dated = known.where(~undecided).withColumn("operation_date", date)
    return dated.select(*arrivals.columns), known.where(undecided).select(*arrivals.columns)
