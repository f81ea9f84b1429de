"""Warehouse contracts: rounding, constraint reports and keyed upsert.

All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from haulmart.operators.clean import clean_trips
from haulmart.operators.marts import build_marts
from haulmart.operators.warehouse import (
    CONTRACTS,
    all_violations,
    change_preview,
    conform,
    upsert,
    violations,
)
from haulmart.schema import RAW_TRIP_SCHEMA
from haulmart.session import new_work_dir
from haulmart.sources.lake import VersionedTable
from tests.test_clean_and_marts import edge_trips

DAY = dt.date(2026, 6, 1)
EQUIPMENT_SCHEMA = (
    "operation_date date, excavator_code string, excavator_model string, total_volume_bcm decimal(10,2),"
    " total_trips int, avg_volume_per_trip decimal(10,2), total_trucks_used int"
)


def _d(x):
    return None if x is None else Decimal(x)


def test_conform_rounds_half_away_from_zero(spark):
    marts = build_marts(clean_trips(edge_trips(spark)))
    daily = {r["material_group"]: r for r in conform(marts["daily_production"], CONTRACTS["daily_production"]).collect()}
    assert daily["ORE"]["avg_volume_per_trip"] == Decimal("2.68")
    assert daily["ORE"]["total_distance_m"] == Decimal("2000.50")
    route = conform(marts["route_summary"], CONTRACTS["route_summary"]).where(F.col("material_group") == "ORE").first()
    assert route["total_distance_m"] == 2001
    assert route["avg_hauling_distance_m"] == Decimal("2000.50")


def _raw(spark, rows):
    full = []
    for d, shift, group, load, dump, sup, exc, model, vol, dist in rows:
        full.append((d, shift, None, group, load, dump, None, None, None, sup, "x", exc, model, "T1", vol, dist, None, None))
    return spark.createDataFrame(full, RAW_TRIP_SCHEMA)


def test_every_violation_is_reported(spark):
    long_group = "G" * 51
    raw = _raw(
        spark,
        [
            ("01/06/2026", "day", "ob", "p", "d", "ana", "EX1", "M1", 1.0, 1.0),
            ("2026-06-01", "day", "ob", "p", "d", None, "EX1", "M1", 1.0, 1.0),
            ("2026-06-01", "day", "ob", "p", "d", "ana", "EX9", "M1", 1.0, 1.0),
            ("2026-06-01", "day", "ob", "p", "d", "ana", "EX9", "M2", 1.0, 1.0),
            ("2026-06-02", "day", "big", "p", "d", "ana", "EX1", "M1", 1.0, 100_000_000.0),
            ("2026-06-03", "day", long_group, "p", "d", "ana", "EX1", "M1", 1.0, 1.0),
        ],
    )
    marts = build_marts(clean_trips(raw))
    found = {tuple(r) for r in all_violations(marts).collect()}
    d1, d2, d3 = dt.date(2026, 6, 1), dt.date(2026, 6, 2), dt.date(2026, 6, 3)
    expected = {
        ("gold_shift_production", "null_key", "operation_date", None, "DAY|OB"),
        ("gold_daily_production", "null_key", "operation_date", None, "OB"),
        ("gold_equipment_performance", "null_key", "operation_date", None, "EX1"),
        ("gold_route_summary", "null_key", "operation_date", None, "P|D|OB"),
        ("gold_supervisor_performance", "null_key", "operation_date", None, "ANA"),
        ("gold_supervisor_performance", "null_key", "supervisor_name", d1, "\\N"),
        ("gold_equipment_performance", "duplicate_key", None, d1, "EX9"),
        ("gold_shift_production", "out_of_range", "total_distance_m", d2, "DAY|BIG"),
        ("gold_daily_production", "out_of_range", "total_distance_m", d2, "BIG"),
        # The route's total is a BIGINT and fits, but its one-trip average does not.
        ("gold_route_summary", "out_of_range", "avg_hauling_distance_m", d2, "P|D|BIG"),
        ("gold_route_summary", "too_long", "material_group", d3, f"P|D|{long_group}"),
    }
    assert found == expected
    eq = conform(marts["equipment_performance"], CONTRACTS["equipment_performance"])
    assert eq.where(F.col("excavator_code") == "EX9").count() == 0
    route = conform(marts["route_summary"], CONTRACTS["route_summary"])
    assert route.where(F.col("operation_date") == d2).count() == 0


def test_no_violations_means_no_rows(spark):
    marts = build_marts(clean_trips(edge_trips(spark)))
    assert violations(marts["shift_production"], CONTRACTS["shift_production"]).count() == 0


def _equipment(spark, rows):
    return spark.createDataFrame(
        [(DAY, k, m, _d(v), n, _d(a), t) for k, m, v, n, a, t in rows], EQUIPMENT_SCHEMA
    )


def test_upsert_replaces_measures_and_keeps_model(spark):
    contract = CONTRACTS["equipment_performance"]
    target = _equipment(
        spark,
        [("EX1", "M100", "60.00", 5, "12.00", 2), ("EX2", "M200", "5.35", 2, "2.68", 2), ("EX3", "M300", "9.00", 1, "9.00", 1)],
    )
    source = _equipment(
        spark,
        [("EX1", "M999", "70.00", 6, "11.67", 3), ("EX2", "M200", None, 1, None, 1), ("EX4", "M400", "4.00", 1, "4.00", 1)],
    )
    merged = upsert(target, source, contract.key, contract.update_columns)
    got = {r["excavator_code"]: (r["excavator_model"], r["total_volume_bcm"], r["total_trips"]) for r in merged.collect()}
    assert got == {
        "EX1": ("M100", Decimal("70.00"), 6),
        "EX2": ("M200", None, 1),
        "EX3": ("M300", Decimal("9.00"), 1),
        "EX4": ("M400", Decimal("4.00"), 1),
    }
    again = upsert(merged, source, contract.key, contract.update_columns)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
    empty = upsert(merged, source.limit(0), contract.key, contract.update_columns)
    assert sorted(map(tuple, empty.collect())) == sorted(map(tuple, merged.collect()))
    preview = {r["excavator_code"]: r["change"] for r in change_preview(target, source, contract.key, contract.update_columns).collect()}
    assert preview == {"EX1": "update", "EX2": "update", "EX3": "keep", "EX4": "insert"}
    same = {r["change"] for r in change_preview(merged, source, contract.key, contract.update_columns).collect()}
    assert same <= {"unchanged", "keep"}


def test_versioned_table_switches_only_after_a_full_write(spark):
    table = VersionedTable(spark, new_work_dir(spark, "test-versions"))
    assert not table.exists()
    first = _equipment(spark, [("EX1", "M1", "1.00", 1, "1.00", 1)])
    table.commit(first)
    v1 = table.current_version()
    table.commit(upsert(table.read(), _equipment(spark, [("EX2", "M2", "2.00", 1, "2.00", 1)]), ["operation_date", "excavator_code"], []))
    assert table.current_version() > v1
    assert table.read().count() == 2
