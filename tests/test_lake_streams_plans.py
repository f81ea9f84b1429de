"""Lake snapshots, streams, pipeline invariants and physical plans.

Stream inputs are the sample trips split by the test into arriving files, with
a repeat placed in a later file on purpose.
"""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from haulmart.operators.clean import clean_trips, dedup_exact, rejected_trips
from haulmart.operators.marts import MARTS, build_mart, build_marts
from haulmart.session import new_work_dir
from haulmart.sources.lake import (
    read_foreign_parquet,
    read_run_dates,
    read_snapshot,
    write_snapshot,
)


def _trips(spark, folder):
    return spark.read.parquet(f"{folder}/haul_trips.parquet")


def _multiset(df, columns=None):
    cols = columns or df.columns
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_snapshot_rerun_replaces_only_its_date(spark, small_tables_dir):
    trips = _trips(spark, small_tables_dir)
    root = new_work_dir(spark, "test-lake")
    write_snapshot(trips, root, "bronze", "trips", "2026-01-01")
    write_snapshot(trips.limit(5), root, "bronze", "trips", "2026-01-02")
    write_snapshot(trips.limit(0), root, "bronze", "trips", "2026-01-02")
    assert read_snapshot(spark, root, "bronze", "trips", "2026-01-02").count() == 0
    assert _multiset(read_snapshot(spark, root, "bronze", "trips", "2026-01-01")) == _multiset(trips)
    assert "dt" not in read_snapshot(spark, root, "bronze", "trips", "2026-01-01").columns
    dates = {r["run_date"].isoformat() for r in read_run_dates(spark, root, "bronze", "trips").select("run_date").distinct().collect()}
    assert dates == {"2026-01-01"}


def test_foreign_nanosecond_parquet(spark):
    folder = new_work_dir(spark, "test-foreign").removeprefix("file:")
    os.makedirs(folder)
    old_days = 365 * 250
    ts = pa.array([1_000_000_123_000, -86_400_000_000_000 * old_days], type=pa.timestamp("ns"))
    table = pa.table({"operation_date": ts, "sample_updated_at": ts, "x": ["a", "b"]})
    pq.write_table(table, f"{folder}/part.parquet", version="2.6", coerce_timestamps=None)
    df = read_foreign_parquet(spark, folder, ["operation_date"], ["sample_updated_at"])
    rows = sorted(df.collect(), key=lambda r: r["x"])
    assert str(rows[0]["sample_updated_at"]) == "1970-01-01 00:16:40.000123"
    assert rows[1]["operation_date"] == dt.date(1970, 1, 1) - dt.timedelta(days=old_days)


def test_counts_add_up(spark, tables_dir):
    trips = _trips(spark, tables_dir)
    read = trips.count()
    deduplicated = dedup_exact(trips).count()
    rejected = rejected_trips(trips).count()
    silver = clean_trips(trips).cache()
    kept = silver.count()
    assert deduplicated == rejected + kept
    assert read >= deduplicated
    for name, mart in build_marts(silver).items():
        assert mart.agg(F.sum("total_trips")).first()[0] == kept, name


def test_shift_rolls_up_to_daily(spark, tables_dir):
    silver = clean_trips(_trips(spark, tables_dir)).cache()
    shift = build_mart(silver, "shift_production")
    rolled = shift.groupBy("operation_date", "material_group").agg(
        F.sum("total_trips").alias("total_trips"), F.sum("total_volume_bcm").alias("v")
    )
    daily = build_mart(silver, "daily_production").select("operation_date", "material_group", "total_trips", F.col("total_volume_bcm").alias("v"))
    a, b = _multiset(rolled), _multiset(daily)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        assert x[:3] == y[:3]
        assert (x[3] is None and y[3] is None) or abs(x[3] - y[3]) <= 1e-6 * max(1.0, abs(y[3]))


def test_results_do_not_depend_on_partitioning(spark, tables_dir):
    trips = _trips(spark, tables_dir)
    one = build_mart(clean_trips(trips.coalesce(1)), "supervisor_performance")
    many = build_mart(clean_trips(trips.repartition(13)), "supervisor_performance")
    cols = ["operation_date", "supervisor_name", "total_trips", "total_excavators", "total_trucks"]
    assert _multiset(one, cols) == _multiset(many, cols)


def _arrivals(spark, trips, files):
    folder = new_work_dir(spark, "test-arrivals")
    chunks = trips.withColumn("_k", F.monotonically_increasing_id()).repartitionByRange(files, "_k")
    chunks = chunks.withColumn("_c", F.spark_partition_id()).cache()
    for k in range(files):
        chunks.where(F.col("_c") == k).drop("_k", "_c").write.parquet(f"{folder}/part={k:03d}")
    trips.limit(3).write.parquet(f"{folder}/part=999")
    return folder


def _plan(df) -> str:
    df.sparkSession.catalog.clearCache()
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_plan_has_one_shuffle_and_no_python(spark, tables_dir):
    plan = _plan(clean_trips(_trips(spark, tables_dir)))
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan


def test_mart_scan_reads_pruned_and_pushed(spark, tables_dir):
    silver_dir = new_work_dir(spark, "test-plan")
    clean_trips(_trips(spark, tables_dir)).write.parquet(silver_dir)
    mart = build_mart(spark.read.parquet(silver_dir), MARTS["daily_production"])
    scan = next(line for line in _plan(mart).splitlines() if "FileScan" in line)
    assert "ReadSchema: struct<operation_date:date,material_group:string,production_volume_bcm:double" in scan
    for unused in ("truck_code", "remarks", "driver_name", "excavator_model"):
        assert unused not in scan
    filtered = spark.read.parquet(silver_dir).where(F.col("operation_date") >= "2025-01-01").select("production_volume_bcm")
    assert "PushedFilters: [IsNotNull(operation_date), GreaterThanOrEqual(operation_date" in _plan(filtered)


def test_ingest_drops_blank_rows_and_columns_empty_in_every_book(spark):
    from haulmart.plans import pipeline
    from haulmart.schema import WORKBOOK_ROW_SCHEMA

    def row(path, n, date, checker=None):
        values = dict.fromkeys(WORKBOOK_ROW_SCHEMA.fieldNames())
        values.update(path=path, sheet_row=n, operation_date=date, production_volume_bcm=1.0, checker=checker)
        return tuple(values[c] for c in WORKBOOK_ROW_SCHEMA.fieldNames())

    rows = spark.createDataFrame(
        [row("a", 5, "2026-06-01"), row("a", 6, None), row("b", 5, "2026-06-02"), row("b", 6, "2026-06-02")],
        WORKBOOK_ROW_SCHEMA,
    )
    rows = rows.withColumn("production_volume_bcm", F.when(F.col("sheet_row") == 6, None).otherwise(F.col("production_volume_bcm")))
    root = new_work_dir(spark, "test-ingest")
    counts = pipeline.StageCounts()
    pipeline.ingest_bronze(spark, rows, root, "2026-06-01", counts)
    bronze = read_snapshot(spark, root, "bronze", "trips", "2026-06-01")
    assert counts.rows["bronze"] == 3
    assert bronze.count() == 3
    assert set(bronze.columns) == {"operation_date", "production_volume_bcm"}
