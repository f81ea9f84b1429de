"""Trips entered twice and the order of slashed dates; all lines are made up, errors included."""

from __future__ import annotations

import datetime as dt
import random

from haulmart.operators import date_order, linkage
from haulmart.schema import RAW_TRIP_SCHEMA

LINE = "file_name string, line_no int, landed_at timestamp, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_TRIP_SCHEMA)


def _lines(spark, rows):
    names = [part.split(" ")[0] for part in LINE.split(", ")]
    return spark.createDataFrame([tuple(row.get(c) for c in names) for row in rows], LINE)


def test_lines_with_typing_errors_are_paired(spark):
    rng = random.Random(5)
    code = lambda letter, n: f"{letter}-{rng.randrange(n):04d}"
    rows = [
        {
            "file_name": f"f{i % 7}", "line_no": i, "operation_date": f"2024-01-{rng.randint(1, 9):02d}", "loading_area": code("L", 3),
            "dumping_area": code("D", 5), "hauling_distance_m": float(rng.randint(1, 40)), "supervisor_name": code("S", 9),
            "driver_name": code("W", 90), "excavator_code": code("E", 9), "truck_code": code("T", 200), "production_volume_bcm": float(i % 50),
        }
        for i in range(3000)
    ]
    errors = [
        lambda r: {"truck_code": r["truck_code"][:-1], "driver_name": None},
        lambda r: {"production_volume_bcm": r["production_volume_bcm"] / 100},
        lambda r: {"operation_date": None, "truck_code": r["truck_code"] + "1"},
    ]
    again = [row | {"file_name": "z"} | errors[i % 3](row) for i, row in enumerate(rows[::20])]
    pairs = linkage.mistyped_pairs(_lines(spark, rows + again + [{"file_name": "none", "line_no": 1}])).collect()
    found = {(r["first_file"], r["first_line"], r["second_file"], r["second_line"]) for r in pairs}
    planted = {(r["file_name"], r["line_no"], "z", r["line_no"]) for r in rows[::20]}
    assert len(found) == len(pairs) and all(0 <= r["match_probability"] <= 1 for r in pairs)
    assert len(planted & found) >= 0.95 * len(planted) and len(found - planted) <= 0.05 * len(found)


def test_crowded_blocks_give_every_pair_once(spark):
    same = {"operation_date": "2024-01-01", "loading_area": "L", "hauling_distance_m": 1.0}
    lines = _lines(spark, [same | {"file_name": "f", "line_no": i} for i in range(60)])
    pairs = linkage.candidate_pairs(lines, block_lines=7).selectExpr("a.line_no", "b.line_no AS other").collect()
    assert sorted(map(tuple, pairs)) == [(i, j) for i in range(60) for j in range(i + 1, 60)]
    assert linkage.mistyped_pairs(lines.limit(0)).count() == 0


def test_order_of_slashed_dates_is_judged_by_file(spark):
    texts = {
        "day": ["31/01/2024", "05/02/2024"], "month": ["01/31/2024", None], "both": ["03/03/2024"], "late": ["03/12/2024"],
        "none": [None, "soon"], "mixed": ["13/01/2024", "01/13/2024", "2024-01-13"],
    }
    landed = dt.datetime(2024, 3, 20, 23)
    rows = [{"file_name": f, "line_no": k, "operation_date": t, "landed_at": landed} for f, some in texts.items() for k, t in enumerate(some)]
    lines = _lines(spark, rows)
    orders = date_order.file_date_orders(lines)
    got = {r["file_name"]: tuple(r)[1:] for r in orders.collect()}
    assert got == {
        "day": (2, 2, 0, "day_first"), "month": (1, 0, 1, "month_first"), "both": (1, 1, 1, "undecided"), "late": (1, 0, 1, "month_first"),
        "none": (1, 0, 0, "undecided"), "mixed": (3, 1, 1, "undecided"),
    }
    dated, undecided = date_order.in_file_order(lines, orders)
    assert {(r["file_name"], r["operation_date"]) for r in dated.collect()} == {
        ("day", dt.date(2024, 1, 31)), ("day", dt.date(2024, 2, 5)), ("month", dt.date(2024, 1, 31)), ("month", None), ("late", dt.date(2024, 3, 12)),
    }
    assert undecided.count() == 6 and undecided.columns == lines.columns
