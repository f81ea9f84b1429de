"""Run dates that get no rows, lose all of them, or fail part-way; and exact time conversion."""

from __future__ import annotations

import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F

from haulmart.functions import nanos_to_timestamp
from haulmart.operators.marts import MARTS
from haulmart.operators.warehouse import CONTRACTS
from haulmart.plans import pipeline
from haulmart.schema import TRIP_COLUMNS
from haulmart.sources import workbook
from haulmart.sources.lake import read_snapshot, write_snapshot

DS = "2026-01-01"


def _sheet(spark, rows):
    """Decoded sheet rows made up for the test: volume, excavator."""
    schema = workbook.WORKBOOK_ROW_SCHEMA
    values = [
        {c: None for c in schema.names}
        | {"path": "a.xlsx", "sheet_row": 5 + i, "operation_date": "2025-01-01", "production_volume_bcm": volume, "excavator_code": code,
           "excavator_model": "M", "work_shift": "Day", "material_group": "Coal", "supervisor_name": "S", "loading_area": "L", "dumping_area": "D"}
        for i, (volume, code) in enumerate(rows)
    ]
    return spark.createDataFrame([tuple(v[c] for c in schema.names) for v in values], schema)


def _tables(spark, root, warehouse):
    """Contents of every snapshot and warehouse table, as sorted rows."""
    snapshots = [("bronze", "trips"), ("silver", "trips"), ("silver", "trip_rejects"), *(("gold", m) for m in MARTS)]
    frames = [read_snapshot(spark, root, *s, DS) for s in snapshots]
    frames += [pipeline.warehouse_table(spark, warehouse, c.table).read() for c in CONTRACTS.values()]
    return [sorted(map(tuple, f.collect()), key=repr) for f in frames]


@pytest.mark.parametrize("rows", [[], [(-5.0, "E1"), (-1.0, "E2")]])
def test_a_run_without_surviving_trips_leaves_the_warehouse_alone(spark, tmp_path, rows):
    root, warehouse = f"file://{tmp_path}/lake", f"file://{tmp_path}/wh"
    pipeline.run_date(spark, lambda: _sheet(spark, [(7.0, "E1")]), root, "2025-12-31", warehouse)
    before = {c: pipeline.warehouse_table(spark, warehouse, CONTRACTS[c].table) for c in CONTRACTS}
    versions = {c: t.current_version() for c, t in before.items()}
    counts = pipeline.run_date(spark, lambda: _sheet(spark, rows).repartition(3, "path"), root, DS, warehouse).rows
    assert counts["workbook_rows"] == counts["bronze"] == counts["rejected"] == len(rows)
    assert counts["silver"] == 0 and all(counts[m] == 0 for m in MARTS)
    assert {c: t.current_version(refresh=True) for c, t in before.items()} == versions


def test_marts_that_are_all_quarantined(spark, tmp_path):
    root, warehouse = f"file://{tmp_path}/lake", f"file://{tmp_path}/wh"
    # A volume beyond every table's range.
    counts = pipeline.run_date(spark, lambda: _sheet(spark, [(1e12, "E1")]), root, DS, warehouse).rows
    assert counts["silver"] == 1
    assert [counts[c.table] for c in CONTRACTS.values()] == [0] * len(CONTRACTS)
    for contract in CONTRACTS.values():
        assert pipeline.warehouse_table(spark, warehouse, contract.table).primary_key() == list(contract.key)


@pytest.mark.parametrize("stage", pipeline.STAGES)
def test_a_rerun_after_any_failure_equals_one_clean_run(spark, tmp_path, caplog, stage):
    rows = lambda: _sheet(spark, [(7.0, "E1"), (8.0, "E1"), (9.0, "E2"), (-1.0, "E3")])
    clean, broken = f"file://{tmp_path}/clean", f"file://{tmp_path}/broken"
    expected = pipeline.run_date(spark, rows, clean, DS, f"{clean}/wh").rows

    def cut_off(now):
        if now == stage:
            # What a write that was cut off leaves: part of the stage's rows.
            write_snapshot(_sheet(spark, [(1.0, "E9")]).select(*TRIP_COLUMNS), broken, "bronze" if now == pipeline.STAGES[0] else "gold", "trips", DS)
            raise ConnectionError("made up")

    with caplog.at_level(logging.ERROR), pytest.raises(ConnectionError):
        pipeline.run_date(spark, rows, broken, DS, f"{broken}/wh", on_stage=cut_off)
    assert DS in caplog.text and stage in caplog.text
    assert pipeline.run_date(spark, rows, broken, DS, f"{broken}/wh").rows == expected
    assert _tables(spark, broken, f"{broken}/wh") == _tables(spark, clean, f"{clean}/wh")


def test_nanoseconds_keep_every_microsecond(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    moments = [start + dt.timedelta(milliseconds=k, days=k % 300) for k in range(1000)]
    moments += [dt.datetime(1969, 12, 31, 23, 59, 59, 999_000 + k, tzinfo=dt.timezone.utc) for k in range(1000)]
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = [(m - epoch) // dt.timedelta(microseconds=1) for m in moments]
    df = spark.createDataFrame([(m, 1000 * m + m % 7) for m in micros], "micros long, nanos long")
    assert df.where(F.unix_micros(nanos_to_timestamp("nanos")) != F.col("micros")).count() == 0
