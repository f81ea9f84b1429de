"""Area balances, forecasts, late trips and incremental runs, over small made-up trips."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from haulmart.operators import arrivals as arriving
from haulmart.operators import volumes
from haulmart.operators.clean import clean_trips
from haulmart.operators.marts import MARTS, build_mart
from haulmart.plans import incremental
from haulmart.schema import RAW_TRIP_SCHEMA, SILVER_TRIP_SCHEMA, TRIP_COLUMNS
from haulmart.session import new_work_dir
from tests.compare import _close, _sort_key, rows_of_spark

ARRIVAL_SCHEMA = "file_name string, line_no int, landed_at timestamp, " + ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in RAW_TRIP_SCHEMA
)
DAY = dt.date(2026, 3, 1)


def _silver(spark, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in TRIP_COLUMNS) for r in rows], SILVER_TRIP_SCHEMA)


def _arrivals(spark, lines):
    """Lines of (file, line number, landing time, trip columns)."""
    return spark.createDataFrame(
        [(*place, *(trip.get(c) for c in TRIP_COLUMNS)) for *place, trip in lines], ARRIVAL_SCHEMA
    )


def _same(left, right):
    left, right = sorted(rows_of_spark(left), key=_sort_key), sorted(rows_of_spark(right), key=_sort_key)
    assert len(left) == len(right)
    for a, b in zip(left, right, strict=True):
        assert all(_close(x, y) for x, y in zip(a, b, strict=True)), (a, b)


def test_area_balance_counts_both_sides_of_a_trip(spark):
    trip = lambda day, load, dump, volume: {
        "operation_date": day, "loading_area": load, "dumping_area": dump, "production_volume_bcm": volume
    }
    later = DAY + dt.timedelta(days=2)
    rows = [
        trip(DAY, "PIT", "ROM", 10.0), trip(DAY, "PIT", "ROM", 10.0), trip(later, "ROM", None, 5.0),
        trip(later, "ROM", "ROM", 2.0), trip(None, "PIT", "ROM", 9.0), trip(DAY, "PIT", "ROM", None),
    ]
    found = {tuple(r) for r in volumes.area_volume_balance(_silver(spark, rows)).collect()}
    assert found == {("PIT", DAY, 0.0, 20.0, -20.0), ("ROM", DAY, 20.0, 0.0, 20.0), ("ROM", later, 2.0, 7.0, 15.0)}


@pytest.mark.parametrize("n_days", [1, 9, 28, 60])
def test_forecast_repeats_a_steady_volume(spark, n_days):
    days = [DAY + dt.timedelta(days=k) for k in range(n_days)]
    rows = [{"operation_date": d, "material_group": g, "production_volume_bcm": v} for d in days for g, v in (("COAL", 40.0), (None, 7.0))]
    rows.append({"operation_date": days[-1], "material_group": "MUD", "production_volume_bcm": float("nan")})
    found = volumes.production_forecast(_silver(spark, rows)).collect()
    ahead = [days[-1] + dt.timedelta(days=k) for k in range(1, 29)]
    expected = {(g, d, v) for d in ahead for g, v in (("COAL", 40.0), (None, 7.0), ("MUD", 0.0))}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_forecast_is_not_moved_by_one_huge_trip_or_by_no_trips(spark):
    rows = [{"operation_date": DAY + dt.timedelta(days=k), "material_group": "COAL", "production_volume_bcm": 10.0 + k % 3} for k in range(28)]
    rows.append({"operation_date": DAY, "material_group": "COAL", "production_volume_bcm": 90_000.0})
    assert {r[2] for r in volumes.production_forecast(_silver(spark, rows)).collect()} == {11.0}
    assert volumes.production_forecast(_silver(spark, [])).collect() == []


def test_late_trips_match_a_plain_loop(spark, monkeypatch):
    monkeypatch.setattr(arriving, "BLOCK_LINES", 4)
    rng, lines = random.Random(5), []
    for f in range(12):
        landed = dt.datetime(2026, 3, 1 + f // 3, rng.randrange(3))
        for n in range(1, rng.randrange(2, 15)):
            day = rng.choice([None, "TBC", *(str(DAY + dt.timedelta(days=rng.randrange(20))) for _ in "12345")])
            lines.append((f"site-{f}", n, landed, {"operation_date": day}))
    expected, latest = {}, None
    for name, _, _, trip in sorted(lines, key=lambda x: (x[2], x[0], x[1])):
        late = None
        if trip["operation_date"] not in (None, "TBC"):
            day = dt.date.fromisoformat(trip["operation_date"])
            late = max(0, (latest - day).days) if latest else 0
            latest = max(latest or day, day)
        expected[name, late] = expected.get((name, late), 0) + 1
    rng.shuffle(lines)
    found = arriving.late_trips(_arrivals(spark, lines)).collect()
    assert {(r["file_name"], r["days_late"]): r["trips"] for r in found} == expected


def _landed_trips():
    rng, lines = random.Random(8), []
    for day in range(4):
        for n in range(1, 16):
            trip = {
                "operation_date": rng.choice(["2026-02-27", "2026-02-28", "46082", "TBC"]),
                "material_group": rng.choice(["Coal", " coal", None]),
                "production_volume_bcm": rng.choice([-1.0, 5.0, 6.0, None]),
                "truck_code": rng.choice(["a", "B"]),
            }
            lines.append((f"f{day}", n, dt.datetime(2026, 3, 1 + day, 23, 59), trip))
    return lines


def test_incremental_runs_end_where_one_run_does(spark):
    lines = _landed_trips()
    every = _arrivals(spark, lines)
    at_once = incremental.take_in(every, new_work_dir(spark, "test-incremental"))
    root = new_work_dir(spark, "test-incremental")
    for day in (2, 4):
        log = incremental.take_in(_arrivals(spark, [x for x in lines if x[2].day <= day]), root)
    _same(log, at_once)

    seen, expected = set(), []
    for day in range(1, 5):
        fresh = {tuple(sorted(x[3].items(), key=str)) for x in lines if x[2].day == day} - seen
        seen |= fresh
        added = [dict(t) for t in fresh if (dict(t)["production_volume_bcm"] or 0) >= 0]
        counts = len(fresh) - len(added), len(added), len({t["operation_date"] for t in added})
        expected.append((dt.date(2026, 3, day), 15, 15 - len(fresh), *counts))
    assert sorted(map(tuple, log.collect())) == expected

    trips = clean_trips(every.select(*TRIP_COLUMNS))
    _same(incremental.read_silver(spark, root), trips)
    for name in MARTS:
        _same(incremental.read_mart(spark, root, name), build_mart(trips, name))
    before = incremental.read_silver(spark, root).inputFiles()
    _same(incremental.take_in(every, root), log)
    assert incremental.read_silver(spark, root).inputFiles() == before


def test_incremental_run_repeats_a_call_that_stopped(spark, monkeypatch):
    every, root = _arrivals(spark, _landed_trips()), new_work_dir(spark, "test-incremental")

    def fail(*_, **__):
        raise OSError("disk gone")

    with monkeypatch.context() as broken:
        broken.setattr(incremental, "_refresh_marts", fail)
        with pytest.raises(OSError, match="disk gone"):
            incremental.take_in(every, root)
    log = incremental.take_in(every, root)
    assert log.count() == 4
    _same(incremental.read_silver(spark, root), clean_trips(every.select(*TRIP_COLUMNS)))


def test_incremental_run_after_a_day_of_rejected_trips_only(spark):
    trip = {"operation_date": "2026-02-27", "production_volume_bcm": -1.0}
    lines = [("f1", 1, dt.datetime(2026, 3, 1), trip), ("f2", 1, dt.datetime(2026, 3, 2), trip | {"production_volume_bcm": 2.0})]
    root = new_work_dir(spark, "test-incremental")
    assert [tuple(r)[1:] for r in incremental.take_in(_arrivals(spark, lines[:1]), root).collect()] == [(1, 0, 1, 0, 0)]
    assert incremental.read_silver(spark, root).count() == 0
    incremental.take_in(_arrivals(spark, lines), root)
    assert incremental.read_mart(spark, root, "daily_production").count() == 1


def test_incremental_run_without_lines(spark):
    assert incremental.take_in(_arrivals(spark, []), new_work_dir(spark, "test-incremental")).collect() == []
