"""Each job on Spark against its expected-result SQL on DuckDB, over the sample tables."""

from __future__ import annotations

import pytest

from haulmart import jobs, jobs_sql
from tests.compare import assert_same_rows, duckdb_over

CASES = {
    "dedup_exact": (jobs.dedup_exact_job, jobs_sql.DEDUP_EXACT_SQL),
    "fill_defaults": (jobs.fill_defaults_job, jobs_sql.FILL_DEFAULTS_SQL),
    "flag_validity": (jobs.flag_validity_job, jobs_sql.FLAG_VALIDITY_SQL),
    "split_rejects": (jobs.split_rejects_job, jobs_sql.SPLIT_REJECTS_SQL),
    "rejected_trips": (jobs.rejected_trips_job, jobs_sql.REJECTED_TRIPS_SQL),
    "normalize_strings": (jobs.normalize_strings_job, jobs_sql.NORMALIZE_STRINGS_SQL),
    "parse_operation_date": (jobs.parse_operation_date_job, jobs_sql.PARSE_OPERATION_DATE_SQL),
    "parse_sample_timestamp": (jobs.parse_sample_timestamp_job, jobs_sql.PARSE_SAMPLE_TIMESTAMP_SQL),
    "silver_trips": (jobs.silver_trips_job, jobs_sql.SILVER_TRIPS_SQL),
    "duplicate_trip_groups": (jobs.duplicate_trip_groups_job, jobs_sql.DUPLICATE_TRIP_GROUPS_SQL),
    "shift_production": (jobs.shift_production_job, jobs_sql.SHIFT_PRODUCTION_SQL),
    "daily_production": (jobs.daily_production_job, jobs_sql.DAILY_PRODUCTION_SQL),
    "equipment_performance": (jobs.equipment_performance_job, jobs_sql.EQUIPMENT_PERFORMANCE_SQL),
    "route_summary": (jobs.route_summary_job, jobs_sql.ROUTE_SUMMARY_SQL),
    "supervisor_performance": (jobs.supervisor_performance_job, jobs_sql.SUPERVISOR_PERFORMANCE_SQL),
    "stage_row_counts": (jobs.stage_row_counts_job, jobs_sql.STAGE_ROW_COUNTS_SQL),
    "mart_reconciliation": (jobs.mart_reconciliation_job, jobs_sql.MART_RECONCILIATION_SQL),
    "near_duplicate_trips": (jobs.near_duplicate_trips_job, jobs_sql.NEAR_DUPLICATE_TRIPS_SQL),
    "date_parse_failures": (jobs.date_parse_failures_job, jobs_sql.DATE_PARSE_FAILURES_SQL),
    "equipment_model_conflicts": (jobs.equipment_model_conflicts_job, jobs_sql.EQUIPMENT_MODEL_CONFLICTS_SQL),
    "excavator_day_summary": (jobs.excavator_day_summary_job, jobs_sql.EXCAVATOR_DAY_SUMMARY_SQL),
    "fleet_period_report": (jobs.fleet_period_report_job, jobs_sql.FLEET_PERIOD_REPORT_SQL),
    "excavator_model_as_of": (jobs.excavator_model_as_of_job, jobs_sql.EXCAVATOR_MODEL_AS_OF_SQL),
    "sampling_backlog": (jobs.sampling_backlog_job, jobs_sql.SAMPLING_BACKLOG_SQL),
    "area_volume_balance": (jobs.area_volume_balance_job, jobs_sql.AREA_VOLUME_BALANCE_SQL),
    "volume_outlier_trips": (jobs.volume_outlier_trips_job, jobs_sql.VOLUME_OUTLIER_TRIPS_SQL),
    "conform_shift_production": (jobs.conform_shift_production_job, jobs_sql.CONFORM_SHIFT_PRODUCTION_SQL),
    "conform_daily_production": (jobs.conform_daily_production_job, jobs_sql.CONFORM_DAILY_PRODUCTION_SQL),
    "conform_equipment_performance": (
        jobs.conform_equipment_performance_job,
        jobs_sql.CONFORM_EQUIPMENT_PERFORMANCE_SQL,
    ),
    "conform_route_summary": (jobs.conform_route_summary_job, jobs_sql.CONFORM_ROUTE_SUMMARY_SQL),
    "conform_supervisor_performance": (
        jobs.conform_supervisor_performance_job,
        jobs_sql.CONFORM_SUPERVISOR_PERFORMANCE_SQL,
    ),
    "contract_violations": (jobs.contract_violations_job, jobs_sql.CONTRACT_VIOLATIONS_SQL),
    "keyed_upsert": (jobs.keyed_upsert_job, jobs_sql.KEYED_UPSERT_SQL),
    "upsert_route_summary": (jobs.upsert_route_summary_job, jobs_sql.UPSERT_ROUTE_SUMMARY_SQL),
    "warehouse_change_preview": (jobs.warehouse_change_preview_job, jobs_sql.WAREHOUSE_CHANGE_PREVIEW_SQL),
    "transform_silver": (jobs.transform_silver_job, jobs_sql.SILVER_TRIPS_SQL),
    "transform_gold": (jobs.transform_gold_job, jobs_sql.TRANSFORM_GOLD_SQL),
    "load_warehouse": (jobs.load_warehouse_job, jobs_sql.LOAD_WAREHOUSE_SQL),
    "bronze_snapshot": (jobs.bronze_snapshot_job, jobs_sql.BRONZE_SNAPSHOT_SQL),
    "excavator_model_history": (jobs.excavator_model_history_job, jobs_sql.EXCAVATOR_MODEL_HISTORY_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, tables_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, tables_dir), duckdb_over(tables_dir), sql)


@pytest.mark.parametrize(
    "name",
    ["silver_trips", "shift_production", "fleet_period_report", "excavator_model_as_of", "equipment_performance", "contract_violations", "keyed_upsert"],
)
def test_job_matches_sql_on_odd_tables(spark, data_root, name):
    import os

    odd = os.path.join(data_root, "odd")
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), duckdb_over(odd), sql)
