"""Runnable jobs over a folder of Parquet tables.

Every job takes a ``SparkSession`` and the folder holding the input tables
(``haul_trips.parquet``, ``trip_arrivals.parquet``, ``trip_workbooks.parquet``,
``dwh_equipment_performance.parquet``, ``dwh_route_summary.parquet``) and returns
a DataFrame. Jobs whose purpose includes storing output (snapshots, warehouse
versions) write under a fresh folder inside the cluster's shared checkpoint
folder and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulmart.operators import analytics, fleet_periods, learn, levels, models_in_force, quality, roads, volumes
from haulmart.operators.arrivals import late_trips, utc_date
from haulmart.operators.clean import (
    column_fill_report,
    as_date,
    as_timestamp,
    clean_stored_trips,
    dedup_stored,
    fill_defaults,
    flag_validity,
    kept_stored_trips,
    normalize_strings,
    split_rejects,
    split_repeats,
)
from haulmart.operators.marts import MARTS, build_mart
from haulmart.operators.warehouse import (
    CONTRACTS,
    all_violations,
    change_preview,
    conform,
    grouped_by_table_key,
    upsert,
)
from haulmart.plans import incremental, pipeline
from haulmart.schema import REQUIRED_COLUMNS, TRIP_COLUMNS, WORKBOOK_VALUE_COLUMNS
from haulmart.session import new_work_dir, stored
from haulmart.sources import workbook
from haulmart.sources.lake import VersionedTable, read_snapshot, write_snapshot

log = logging.getLogger(__name__)

TRIPS = "haul_trips"
ARRIVALS = "trip_arrivals"
WORKBOOKS = "trip_workbooks"
DWH_EQUIPMENT = "dwh_equipment_performance"
DWH_ROUTE = "dwh_route_summary"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def default_run_date() -> str:
    return dt.datetime.now(dt.timezone.utc).date().isoformat()


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRIPS)


def _stored_silver(spark: SparkSession, tables_dir: str, root: str, ds: str) -> DataFrame:
    """Clean the trips once, store silver for ``ds`` and read it back."""
    pipeline.write_silver(_trips(spark, tables_dir), root, ds)
    return read_snapshot(spark, root, "silver", pipeline.SILVER_TABLE, ds)


# Cleaning steps, each over the raw trips.


def dedup_exact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips without exact repeats (all 18 columns, NULL equal to NULL)."""
    return dedup_stored(_trips(spark, tables_dir))


def fill_defaults_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips with a missing driver name replaced by UNKNOWN."""
    return fill_defaults(_trips(spark, tables_dir))


def flag_validity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips with ``is_valid``: false exactly for a negative volume."""
    return flag_validity(_trips(spark, tables_dir))


def split_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips passing the volume rule (the valid half of the split)."""
    valid, _rejected = split_rejects(flag_validity(_trips(spark, tables_dir)))
    return valid


def rejected_trips_job(spark: SparkSession, tables_dir: str, ds: str | None = None) -> DataFrame:
    """Trips a cleaning run rejects, written apart from silver and read back."""
    ds = ds or default_run_date()
    root = new_work_dir(spark, "rejected-trips")
    pipeline.write_silver(_trips(spark, tables_dir), root, ds)
    return read_snapshot(spark, root, "silver", pipeline.REJECTS_TABLE, ds)


def normalize_strings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw trips with the nine descriptive columns trimmed and upper-cased."""
    return normalize_strings(_trips(spark, tables_dir))


def parse_operation_date_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw operation date text beside its parsed calendar date."""
    parsed = as_date(_trips(spark, tables_dir), "operation_date", keep_text_as="operation_date_text")
    return parsed.select("operation_date_text", "operation_date")


def parse_sample_timestamp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sample update text beside its parsed timestamp."""
    parsed = as_timestamp(
        _trips(spark, tables_dir), "sample_updated_at", keep_text_as="sample_updated_at_text"
    )
    return parsed.select("sample_updated_at_text", "sample_updated_at")


def silver_trips_job(spark: SparkSession, tables_dir: str, ds: str | None = None) -> DataFrame:
    """Clean raw trips into silver, log the stage counts, store and read back."""
    ds = ds or default_run_date()
    root = new_work_dir(spark, "silver-trips")
    counts = pipeline.StageCounts()
    pipeline.write_silver(_trips(spark, tables_dir), root, ds, counts)
    return read_snapshot(spark, root, "silver", pipeline.SILVER_TABLE, ds)


def duplicate_trip_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows occurring more than once, with their number of copies."""
    _, repeated = split_repeats(_trips(spark, tables_dir).select(*TRIP_COLUMNS))
    return quality.repeated_rows(repeated, TRIP_COLUMNS)


# Marts.


def _mart_job(spark: SparkSession, tables_dir: str, name: str, ds: str | None) -> DataFrame:
    ds = ds or default_run_date()
    root = new_work_dir(spark, name.replace("_", "-"))
    mart = build_mart(clean_stored_trips(_trips(spark, tables_dir)), MARTS[name])
    write_snapshot(mart, root, "gold", name, ds)
    return read_snapshot(spark, root, "gold", name, ds)


def shift_production_job(spark: SparkSession, tables_dir: str, ds: str | None = None) -> DataFrame:
    """Daily output per shift and material group, stored under the run date."""
    return _mart_job(spark, tables_dir, "shift_production", ds)


def daily_production_job(spark: SparkSession, tables_dir: str, ds: str | None = None) -> DataFrame:
    """Daily output per material group, stored under the run date."""
    return _mart_job(spark, tables_dir, "daily_production", ds)


def equipment_performance_job(spark: SparkSession, tables_dir: str, ds: str | None = None) -> DataFrame:
    """Daily output and trucks served per excavator and model, stored under the run date."""
    return _mart_job(spark, tables_dir, "equipment_performance", ds)


def route_summary_job(spark: SparkSession, tables_dir: str, ds: str | None = None) -> DataFrame:
    """Daily output and distance per route and material group, stored under the run date."""
    return _mart_job(spark, tables_dir, "route_summary", ds)


def supervisor_performance_job(spark: SparkSession, tables_dir: str, ds: str | None = None) -> DataFrame:
    """Daily output and fleet size per supervisor, stored under the run date."""
    return _mart_job(spark, tables_dir, "supervisor_performance", ds)


# Audits and reports.


def stage_row_counts_job(spark: SparkSession, tables_dir: str, ds: str | None = None) -> DataFrame:
    """Row counts of one cleaning and mart run, observed during its writes."""
    ds = ds or default_run_date()
    root = new_work_dir(spark, "stage-counts")
    counts = pipeline.StageCounts()
    pipeline.write_silver(_trips(spark, tables_dir), root, ds, counts)
    pipeline.transform_gold(spark, root, ds, counts)
    return counts.to_frame(spark)


def mart_reconciliation_job(spark: SparkSession, tables_dir: str, ds: str | None = None) -> DataFrame:
    """Check that the five marts agree with silver in trips and volume."""
    ds = ds or default_run_date()
    root = new_work_dir(spark, "reconciliation")
    silver = _stored_silver(spark, tables_dir, root, ds)
    marts = {name: build_mart(silver, spec) for name, spec in MARTS.items()}
    return quality.reconcile(silver, marts)


def near_duplicate_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows that became equal only after cleaning, with their copies."""
    silver = stored(clean_stored_trips(_trips(spark, tables_dir)), "near-duplicates")
    _, repeated = split_repeats(silver.select(*TRIP_COLUMNS))
    return quality.repeated_rows(repeated, TRIP_COLUMNS)


def date_parse_failures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw operation date texts that do not parse, with their trip counts."""
    return quality.date_parse_failures(kept_stored_trips(_trips(spark, tables_dir)))


def equipment_model_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Excavator-days reported with more than one model."""
    return quality.model_conflicts(clean_stored_trips(_trips(spark, tables_dir)))


def excavator_model_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last day and trips of every excavator code under every model."""
    return quality.model_history(clean_stored_trips(_trips(spark, tables_dir)))


def excavator_day_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per shift and share of the day's volume per excavator-day."""
    return analytics.excavator_day_summary(clean_stored_trips(_trips(spark, tables_dir)))


def sampling_backlog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips awaiting their quality sample, and days to sample, per month and material code."""
    return analytics.sampling_backlog(clean_stored_trips(_trips(spark, tables_dir)))


def area_volume_balance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Volume received, given and held by each pit, dump and stockpile, day by day."""
    return volumes.area_volume_balance(clean_stored_trips(_trips(spark, tables_dir)))


def production_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected daily volume of each material group for the four weeks after the last recorded date."""
    return volumes.production_forecast(clean_stored_trips(_trips(spark, tables_dir)))


def late_row_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips of each arriving file by how many days they come after trips of later dates."""
    return late_trips(read_table(spark, tables_dir, ARRIVALS))


def incremental_haul_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up with all landed trip files but the newest day's, then take in that day as a daily run does."""
    arrivals = read_table(spark, tables_dir, ARRIVALS)
    root = new_work_dir(spark, "incremental")
    newest = arrivals.agg(F.max(utc_date("landed_at"))).first()[0]
    incremental.take_in(arrivals.where(utc_date("landed_at") < F.lit(newest)), root)
    return incremental.take_in(arrivals, root)


def production_restatements_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the output of each operation date changed with every later run date that brought trips for it."""
    root = new_work_dir(spark, "restatements")
    incremental.take_in(read_table(spark, tables_dir, ARRIVALS), root)
    return incremental.restatements(spark, root)


def fleet_period_report_job(spark: SparkSession, tables_dir: str, ds: str | None = None) -> DataFrame:
    """Output and exact fleet size per month, quarter, year and supervisor, from a daily record."""
    silver = _stored_silver(spark, tables_dir, new_work_dir(spark, "fleet-periods"), ds or default_run_date())
    record, _ = fleet_periods.fleet_record(silver)
    return fleet_periods.fleet_periods(record)


def excavator_model_as_of_job(spark: SparkSession, tables_dir: str, ds: str | None = None) -> DataFrame:
    """The model each excavator was on each day; the equipment mart is stored under these models."""
    ds, root = ds or default_run_date(), new_work_dir(spark, "models-in-force")
    silver = _stored_silver(spark, tables_dir, root, ds)
    models = stored(models_in_force.models_in_force(silver), "models-in-force")
    write_snapshot(models_in_force.equipment_by_model_in_force(silver, models), root, "gold", "equipment_performance", ds)
    return models


def haul_detours_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usual distance of each route beside the shortest way over all roads."""
    return roads.haul_detours(clean_stored_trips(_trips(spark, tables_dir)))


def output_level_shifts_job(spark: SparkSession, tables_dir: str, ds: str | None = None) -> DataFrame:
    """Stretches of dates over which the daily output of each loading area kept one level."""
    silver = _stored_silver(spark, tables_dir, new_work_dir(spark, "output-levels"), ds or default_run_date())
    return levels.output_level_shifts(silver)


def approx_trucks_per_supervisor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct trucks and excavators per supervisor-day."""
    return analytics.approx_trucks_per_supervisor(clean_stored_trips(_trips(spark, tables_dir)))


def approx_trucks_per_excavator_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct trucks per excavator over the whole period."""
    return analytics.approx_trucks_per_excavator(clean_stored_trips(_trips(spark, tables_dir)))


def hauling_distance_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile haul distance per route and month."""
    return analytics.distance_quantiles(clean_stored_trips(_trips(spark, tables_dir)))


def volume_outlier_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose volume is far from their truck class's median load."""
    return analytics.volume_outliers(clean_stored_trips(_trips(spark, tables_dir)))


def fleet_groups_job(spark: SparkSession, tables_dir: str, ds: str | None = None) -> DataFrame:
    """Connected fleets of excavators and trucks per month."""
    ds = ds or default_run_date()
    root = new_work_dir(spark, "fleet-groups")
    return analytics.fleet_groups(_stored_silver(spark, tables_dir, root, ds))


def trip_volume_model_job(spark: SparkSession, tables_dir: str, ds: str | None = None) -> DataFrame:
    """Volume predicted from truck class, material, route and distance, per trip."""
    ds = ds or default_run_date()
    root = new_work_dir(spark, "volume-model")
    return learn.trip_volume_model(_stored_silver(spark, tables_dir, root, ds))


def material_group_repair_job(spark: SparkSession, tables_dir: str, ds: str | None = None) -> DataFrame:
    """Each material group text mapped to a known group, with the method used."""
    ds = ds or default_run_date()
    root = new_work_dir(spark, "group-repair")
    return learn.repair_material_groups(_stored_silver(spark, tables_dir, root, ds))


def material_code_group_matrix_job(spark: SparkSession, tables_dir: str, ds: str | None = None) -> DataFrame:
    """Trips per material code and repaired material group."""
    ds = ds or default_run_date()
    root = new_work_dir(spark, "material-matrix")
    silver = _stored_silver(spark, tables_dir, root, ds)
    return learn.material_code_groups(silver, learn.repair_material_groups(silver))


# Warehouse contracts.


def _conform_job(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    mart = build_mart(clean_stored_trips(_trips(spark, tables_dir)), MARTS[name])
    return conform(mart, CONTRACTS[name], grouped_by_table_key(name))


def conform_shift_production_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shift mart in its warehouse types, rows breaking no constraint."""
    return _conform_job(spark, tables_dir, "shift_production")


def conform_daily_production_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily mart in its warehouse types, rows breaking no constraint."""
    return _conform_job(spark, tables_dir, "daily_production")


def conform_equipment_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The equipment mart in its warehouse types; keys seen with two models left out."""
    return _conform_job(spark, tables_dir, "equipment_performance")


def conform_route_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The route mart in its warehouse types, rows breaking no constraint."""
    return _conform_job(spark, tables_dir, "route_summary")


def conform_supervisor_performance_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The supervisor mart in its warehouse types, rows breaking no constraint."""
    return _conform_job(spark, tables_dir, "supervisor_performance")


def contract_violations_job(spark: SparkSession, tables_dir: str, ds: str | None = None) -> DataFrame:
    """Every mart row that would break its warehouse table's constraints."""
    ds = ds or default_run_date()
    root = new_work_dir(spark, "violations")
    silver = _stored_silver(spark, tables_dir, root, ds)
    return all_violations({name: build_mart(silver, spec) for name, spec in MARTS.items()})


def _upsert_job(spark: SparkSession, tables_dir: str, mart_name: str, target_name: str) -> DataFrame:
    contract = CONTRACTS[mart_name]
    source = _conform_job(spark, tables_dir, mart_name)
    table = VersionedTable(spark, f"{new_work_dir(spark, 'warehouse')}/{contract.table}")
    table.commit(read_table(spark, tables_dir, target_name))
    table.commit(upsert(table.read(), source, contract.key, contract.update_columns))
    return table.read()


def keyed_upsert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the conformed equipment mart into the equipment warehouse table."""
    return _upsert_job(spark, tables_dir, "equipment_performance", DWH_EQUIPMENT)


def upsert_route_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the conformed route mart into the route warehouse table."""
    return _upsert_job(spark, tables_dir, "route_summary", DWH_ROUTE)


def warehouse_change_preview_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What an equipment upsert would insert, update, keep or leave unchanged."""
    contract = CONTRACTS["equipment_performance"]
    source = _conform_job(spark, tables_dir, "equipment_performance")
    target = read_table(spark, tables_dir, DWH_EQUIPMENT)
    return change_preview(target, source, contract.key, contract.update_columns)


# Pipeline stages.


def transform_silver_job(spark: SparkSession, tables_dir: str, ds: str | None = None) -> DataFrame:
    """Treat the trips as a run date's bronze snapshot and produce its silver."""
    ds = ds or default_run_date()
    root = new_work_dir(spark, "transform-silver")
    write_snapshot(_trips(spark, tables_dir), root, "bronze", pipeline.BRONZE_TABLE, ds)
    counts = pipeline.StageCounts()
    pipeline.transform_silver(spark, root, ds, counts)
    return read_snapshot(spark, root, "silver", pipeline.SILVER_TABLE, ds)


def transform_gold_job(spark: SparkSession, tables_dir: str, ds: str | None = None) -> DataFrame:
    """Build and store the five marts of a run date; one summary row per mart."""
    ds = ds or default_run_date()
    root = new_work_dir(spark, "transform-gold")
    pipeline.write_silver(_trips(spark, tables_dir), root, ds)
    counts = pipeline.StageCounts()
    pipeline.transform_gold(spark, root, ds, counts)
    parts = [
        read_snapshot(spark, root, "gold", name, ds).agg(
            F.lit(name).alias("mart"),
            F.lit(counts.rows[name]).cast("long").alias("rows"),
            F.coalesce(F.sum("total_trips"), F.lit(0)).cast("long").alias("total_trips"),
            F.sum("total_volume_bcm").alias("total_volume_bcm"),
        )
        for name in MARTS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_warehouse_job(spark: SparkSession, tables_dir: str, ds: str | None = None) -> DataFrame:
    """Publish the five marts of a run date into a warehouse holding two tables."""
    ds = ds or default_run_date()
    root = new_work_dir(spark, "load-warehouse")
    warehouse_root = f"{root}/warehouse"
    pipeline.seed_warehouse(
        spark,
        warehouse_root,
        {
            CONTRACTS["equipment_performance"].table: read_table(spark, tables_dir, DWH_EQUIPMENT),
            CONTRACTS["route_summary"].table: read_table(spark, tables_dir, DWH_ROUTE),
        },
    )
    pipeline.write_silver(_trips(spark, tables_dir), root, ds)
    pipeline.transform_gold(spark, root, ds)
    results = pipeline.load_warehouse(spark, root, ds, warehouse_root)
    return pipeline.load_results_frame(spark, results)


def bronze_snapshot_job(spark: SparkSession, tables_dir: str, ds: str | None = None) -> DataFrame:
    """Store the raw trips as a run date's bronze snapshot and read it back."""
    ds = ds or default_run_date()
    root = new_work_dir(spark, "bronze-snapshot")
    write_snapshot(_trips(spark, tables_dir), root, "bronze", pipeline.BRONZE_TABLE, ds)
    return read_snapshot(spark, root, "bronze", pipeline.BRONZE_TABLE, ds)


# Spreadsheet exports.


def _books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return workbook.spread_books(read_table(spark, tables_dir, WORKBOOKS))


def sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded sheet rows of every export in the workbook table."""
    return workbook.workbook_rows(_books(spark, tables_dir))


def workbook_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sheet row from row 5 of every export's first sheet, blank rows included."""
    return sheet_rows(spark, tables_dir)


def drop_blank_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded sheet rows holding at least one value."""
    return workbook.non_blank(sheet_rows(spark, tables_dir))


def drop_empty_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per value column: non-NULL cells over all books and whether it is kept."""
    return column_fill_report(sheet_rows(spark, tables_dir), WORKBOOK_VALUE_COLUMNS)


def workbook_lineage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each non-blank landed row tied to its file, sheet row, file time and content hash."""
    books = read_table(spark, tables_dir, WORKBOOKS)
    rows = workbook.non_blank(workbook.workbook_rows(workbook.spread_books(books), hashed=True))
    files = books.select("path", "modification_time")
    return rows.join(files, "path").select("path", "sheet_row", "modification_time", "row_hash")


def schema_drift_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export's headers and filled columns against the expected trip columns."""
    books = _books(spark, tables_dir)
    found = workbook.header_fill(books)
    expected = books.select(
        "path", F.explode(F.array(*[F.lit(c) for c in TRIP_COLUMNS])).alias("column_name")
    )
    trip = F.col("column_name").isin(*TRIP_COLUMNS)
    joined = expected.join(found, ["path", "column_name"], "full_outer")
    status = (
        F.when(F.col("non_null").isNull(), "missing")
        .when(~trip, "extra")
        .when(F.col("non_null") == 0, "empty")
        .otherwise("ok")
    )
    return joined.select(
        "path", "column_name", status.alias("status"), F.coalesce("non_null", F.lit(0)).alias("non_null")
    )


def restore_missing_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of books landed one by one, given the full trip schema again.

    A book whose optional column is empty throughout lands without it; giving it
    back as NULL is the same as keeping that column's NULL cells, so the rows are
    the non-blank decoded rows without ``checker``. A book without any date or
    any volume lands without a required column, which fails the job.
    """
    rows = workbook.non_blank(sheet_rows(spark, tables_dir)).checkpoint()
    lacking = (
        rows.groupBy("path")
        .agg(*[F.count(c).alias(c) for c in REQUIRED_COLUMNS])
        .where(" OR ".join(f"{c} = 0" for c in REQUIRED_COLUMNS))
    )
    bad = [r["path"] for r in lacking.limit(10).collect()]
    if bad:
        raise ValueError(f"books lack a required trip column: {bad}")
    return rows.select("path", "sheet_row", *TRIP_COLUMNS)


def ingest_bronze_job(spark: SparkSession, tables_dir: str, ds: str | None = None) -> DataFrame:
    """Land all exports as the bronze snapshot of a run date and read it back."""
    ds = ds or default_run_date()
    root = new_work_dir(spark, "ingest-bronze")
    counts = pipeline.StageCounts()
    pipeline.ingest_bronze(spark, sheet_rows(spark, tables_dir), root, ds, counts)
    return read_snapshot(spark, root, "bronze", pipeline.BRONZE_TABLE, ds)


def seeded_warehouse(spark: SparkSession, tables_dir: str, root: str) -> str:
    """A warehouse under ``root`` holding the two tables earlier loads filled."""
    warehouse_root = f"{root}/warehouse"
    pipeline.seed_warehouse(
        spark,
        warehouse_root,
        {
            CONTRACTS["equipment_performance"].table: read_table(spark, tables_dir, DWH_EQUIPMENT),
            CONTRACTS["route_summary"].table: read_table(spark, tables_dir, DWH_ROUTE),
        },
    )
    return warehouse_root


def daily_haul_run_job(spark: SparkSession, tables_dir: str, ds: str | None = None) -> DataFrame:
    """One run date end to end: exports, bronze, silver, marts, warehouse."""
    ds = ds or default_run_date()
    root = new_work_dir(spark, "daily-run")
    warehouse_root = seeded_warehouse(spark, tables_dir, root)
    counts = pipeline.run_date(spark, lambda: sheet_rows(spark, tables_dir), root, ds, warehouse_root)
    return counts.to_frame(spark)


def backfill_run_dates_job(
    spark: SparkSession, tables_dir: str, run_dates: list[str] | None = None
) -> DataFrame:
    """Several run dates in turn (by default the three days before today)."""
    if run_dates is None:
        today = dt.datetime.now(dt.timezone.utc).date()
        run_dates = [(today - dt.timedelta(days=k)).isoformat() for k in (3, 2, 1)]
    root = new_work_dir(spark, "backfill")
    warehouse_root = seeded_warehouse(spark, tables_dir, root)
    return pipeline.backfill(spark, lambda: sheet_rows(spark, tables_dir), root, run_dates, warehouse_root)
