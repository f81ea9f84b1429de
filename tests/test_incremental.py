"""Runs over landed trip files: days that are not over, and how reported output grows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from haulmart import jobs
from haulmart.operators.arrivals import utc_date
from haulmart.operators.clean import clean_trips
from haulmart.plans import incremental
from haulmart.schema import TRIP_COLUMNS
from haulmart.session import new_work_dir


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_a_day_is_taken_in_when_it_is_over(spark, small_tables_dir):
    arrivals = jobs.read_table(spark, small_tables_dir, jobs.ARRIVALS)
    days = [r[0] for r in arrivals.select(utc_date("landed_at").alias("day")).distinct().orderBy("day").collect()]
    last, root = days[-1], new_work_dir(spark, "unfinished-day")
    noon = arrivals.where((utc_date("landed_at") < F.lit(last)) | (F.col("line_no") % 2 == 0))
    assert incremental.take_in(noon, root, today=last).agg(F.max("run_date")).first()[0] == days[-2]
    night = incremental.take_in(arrivals, root, today=last + dt.timedelta(1))
    once_root = new_work_dir(spark, "whole-days")
    assert _rows(night) == _rows(incremental.take_in(arrivals, once_root))
    assert _rows(incremental.read_silver(spark, root)) == _rows(incremental.read_silver(spark, once_root))

    found = incremental.restatements(spark, root)
    highest = found.groupBy("operation_date").agg(F.max_by(F.struct("total_trips", "total_volume_bcm"), "revision").alias("last"))
    silver = clean_trips(arrivals.select(*TRIP_COLUMNS))
    expected = silver.groupBy("operation_date").agg(F.count("*"), F.sum("production_volume_bcm"))
    assert _rows(highest.select("operation_date", "last.*")) == _rows(expected)
    counted = found.groupBy("operation_date").agg(F.max("revision").alias("n"), F.count("*").alias("rows"), F.sum("added_trips").alias("added"), F.max("total_trips").alias("all"))
    assert counted.where("n != rows or added != all").count() == 0
    before = _rows(found.where(F.col("run_date") < F.lit(last)))
    earlier_root = new_work_dir(spark, "earlier-days")
    incremental.take_in(arrivals, earlier_root, today=last)
    assert _rows(incremental.restatements(spark, earlier_root)) == before
