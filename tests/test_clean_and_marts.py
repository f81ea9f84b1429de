"""Cleaning chain and marts on hand-sized trips with every edge case.

The rows are made up for the test: ten trips covering repeats, padding, case,
a missing driver, a negative, NULL and zero volume, and all-NULL measures.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from haulmart import jobs
from haulmart.functions import normalize_text, parse_date_text, parse_timestamp_text
from haulmart.operators.clean import (
    clean_trips,
    dedup_exact,
    fill_defaults,
    flag_validity,
    rejected_trips,
    restore_missing_columns,
    split_rejects,
)
from haulmart.operators.marts import build_mart, build_marts
from haulmart.schema import RAW_TRIP_SCHEMA, TRIP_COLUMNS

D1, D2 = "2026-06-01", "2026-06-02"
# date, shift, material, loading, dumping, supervisor, driver, excavator, model, truck, volume, distance
EDGE_ROWS = [
    (D1, "day", "ob", "pit a", "dump 1", "ana", "Budi", "EX1", "M100", "T1", 10.0, 1000.0),
    (D1, "day", "ob", "pit a", "dump 1", "ana", "Budi", "EX1", "M100", "T1", 10.0, 1000.0),
    (D1, " DAY ", "ob", "pit a", "dump 1", "ana", "Budi", "EX1", "M100", "T1", 10.0, 1000.0),
    (D1, "Night", "ob", "pit a", "dump 1", "ana", None, "EX1", "M100", "T2", 20.0, 1500.0),
    (D1, "Night", "ob", "pit a", "dump 1", "ana", "UNKNOWN", "EX1", "M100", "T2", 20.0, 1500.0),
    (D1, "day", "ob", "pit a", "dump 1", "ana", "Cici", "EX1", "M100", "T3", -5.0, 900.0),
    (D1, "day", "ob", "pit a", "dump 1", "ana", "Cici", "EX1", "M100", None, None, 500.0),
    (D1, "day", "ore", "pit b", "rom", "bo", "Dedi", "EX2", "M200", "t1", 0.0, None),
    (D1, "day", "ore", "pit b", "rom", "bo", "Dedi", "EX2", "M200", "T1", 5.35, 2000.5),
    (D2, "night", "ob", "pit a", "dump 1", "ana", "Budi", "EX1", "M100", "T1", None, None),
]


def edge_trips(spark):
    rows = []
    for d, shift, mat, load, dump, sup, drv, exc, model, truck, vol, dist in EDGE_ROWS:
        rows.append(
            (d, shift, None, mat, load, dump, None, None, None, sup, drv, exc, model, truck, vol, dist, None, None)
        )
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)


def test_counts_through_the_chain(spark):
    raw = edge_trips(spark)
    assert raw.count() == 10
    assert dedup_exact(raw).count() == 9
    assert rejected_trips(raw).count() == 1
    assert clean_trips(raw).count() == 8


def test_fill_keeps_empty_strings(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), ("x",)], "driver_name string")
    assert [r[0] for r in fill_defaults(df).collect()] == ["UNKNOWN", "", "  ", "x"]


def test_flag_and_split(spark):
    df = spark.createDataFrame([(-1.0,), (None,), (0.0,), (3.0,)], "production_volume_bcm double")
    flags = [r["is_valid"] for r in flag_validity(df).collect()]
    assert flags == [False, True, True, True]
    valid, rejected = split_rejects(flag_validity(df))
    assert valid.count() == 3 and rejected.count() == 1
    assert "is_valid" not in valid.columns


def _mart_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_shift_production_values(spark):
    mart = build_mart(clean_trips(edge_trips(spark)), "shift_production")
    d1, d2 = dt.date(2026, 6, 1), dt.date(2026, 6, 2)
    assert _mart_rows(mart) == sorted(
        [
            (d1, "DAY", "OB", 20.0, 3, 10.0, 2500.0),
            (d1, "DAY", "ORE", 5.35, 2, 2.675, 2000.5),
            (d1, "NIGHT", "OB", 40.0, 2, 20.0, 3000.0),
            (d2, "NIGHT", "OB", None, 1, None, None),
        ]
    )


def test_other_marts_values(spark):
    marts = build_marts(clean_trips(edge_trips(spark)))
    d1, d2 = dt.date(2026, 6, 1), dt.date(2026, 6, 2)
    assert _mart_rows(marts["daily_production"]) == sorted(
        [(d1, "OB", 60.0, 5, 15.0, 5500.0), (d1, "ORE", 5.35, 2, 2.675, 2000.5), (d2, "OB", None, 1, None, None)]
    )
    assert _mart_rows(marts["equipment_performance"]) == sorted(
        [(d1, "EX1", "M100", 60.0, 5, 15.0, 2), (d1, "EX2", "M200", 5.35, 2, 2.675, 2), (d2, "EX1", "M100", None, 1, None, 1)]
    )
    assert _mart_rows(marts["route_summary"]) == sorted(
        [
            (d1, "PIT A", "DUMP 1", "OB", 60.0, 5, 1100.0, 5500.0),
            (d1, "PIT B", "ROM", "ORE", 5.35, 2, 2000.5, 2000.5),
            (d2, "PIT A", "DUMP 1", "OB", None, 1, None, None),
        ]
    )
    assert _mart_rows(marts["supervisor_performance"]) == sorted(
        [(d1, "ANA", 60.0, 5, 1, 2), (d1, "BO", 5.35, 2, 1, 2), (d2, "ANA", None, 1, 1, 1)]
    )


def test_null_keys_form_groups(spark):
    df = spark.createDataFrame(
        [("x", None, 1.0), ("x", None, 2.0), (None, "A", 3.0)],
        "operation_date string, material_group string, production_volume_bcm double",
    )
    silver = clean_trips(df)
    mart = build_mart(silver, "daily_production")
    assert mart.count() == 2
    assert mart.agg(F.sum("total_trips")).first()[0] == 3


@pytest.mark.parametrize(
    "text,expected",
    [
        (" Day ", "DAY"),
        ("Day\t", "DAY\t"),
        (" day", " DAY"),
        ("   ", ""),
        ("a b", "A B"),
        (None, None),
    ],
)
def test_normalize_text_trims_spaces_only(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(normalize_text("s")).first()[0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-01", dt.date(2024, 1, 1)),
        (" 2024-01-01\t", dt.date(2024, 1, 1)),
        ("2025-11-05 00:00:00", dt.date(2025, 11, 5)),
        ("2025-11-05T08:30", dt.date(2025, 11, 5)),
        ("45292", dt.date(2024, 1, 1)),
        ("1", dt.date(1899, 12, 31)),
        ("123456", None),
        ("01/06/2026", None),
        ("TBC", None),
        ("", None),
        ("   ", None),
        ("2024-02-30", None),
        (None, None),
    ],
)
def test_parse_date_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_date_text("s")).first()[0] == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-05 12:55:36", dt.datetime(2024, 1, 5, 12, 55, 36)),
        ("2024-01-05T12:55:36", dt.datetime(2024, 1, 5, 12, 55, 36)),
        ("2024-01-05 12:55:36.250", dt.datetime(2024, 1, 5, 12, 55, 36, 250000)),
        ("2024-01-05", dt.datetime(2024, 1, 5)),
        (" 2024-01-05 12:55:36 ", dt.datetime(2024, 1, 5, 12, 55, 36)),
        ("2024-02-30 10:00:00", None),
        ("2024-01-05 12:55:3612", None),
        ("pending", None),
        (None, None),
    ],
)
def test_parse_timestamp_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_timestamp_text("s")).first()[0] == expected


def test_restore_missing_columns(spark):
    df = spark.createDataFrame([("2026-06-01", 1.0)], "operation_date string, production_volume_bcm double")
    restored = restore_missing_columns(df)
    assert set(TRIP_COLUMNS) <= set(restored.columns)
    assert dict(restored.dtypes)["hauling_distance_m"] == "double"
    with pytest.raises(ValueError):
        restore_missing_columns(df.drop("production_volume_bcm"))


def test_extra_columns_pass_through_and_take_part_in_dedup(spark):
    base = edge_trips(spark).limit(2)
    with_extra = base.withColumn("checker", F.monotonically_increasing_id().cast("string"))
    silver = clean_trips(with_extra)
    assert "checker" in silver.columns
    assert silver.count() == 2


def _shuffled_bytes(df) -> int:
    """Bytes that the query's shuffles write, its rows being collected."""

    def below(plan):
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return below(plan.executedPlan())
        if kind.endswith("QueryStageExec"):
            return below(plan.plan())
        written = plan.metrics().get("shuffleBytesWritten") if kind == "ShuffleExchangeExec" else None
        children = plan.children()
        return (written.get().value() if written else 0) + sum(below(children.apply(k)) for k in range(children.size()))

    df.collect()
    return below(df._jdf.queryExecution().executedPlan())


def test_only_rows_that_may_have_copies_are_shuffled_whole(spark, tmp_path):
    # Made-up trips: 20,000 single ones, one with 500 copies, and zeros of both signs, which are equal.
    texts = [f"sha2(concat(id, '{c}'), 256) AS {c}" for c in TRIP_COLUMNS if c not in ("production_volume_bcm", "truck_code")]
    single = spark.range(20_000).selectExpr("string(id) AS truck_code", "double(id) AS production_volume_bcm", *texts)
    copies = spark.range(500).selectExpr("-1 AS id").selectExpr("string(null) AS truck_code", "1D AS production_volume_bcm", *texts)
    zeros = spark.range(2).selectExpr("-2 AS id", "IF(id = 0, 0D, -0D) AS zero")
    zeros = zeros.selectExpr("'T' AS truck_code", "zero AS production_volume_bcm", *texts)
    single.unionByName(copies).unionByName(zeros).write.parquet(str(tmp_path / "haul_trips.parquet"))
    distinct, plain = jobs.dedup_exact_job(spark, str(tmp_path)), dedup_exact(spark.read.parquet(str(tmp_path / "haul_trips.parquet")))
    assert 0 < _shuffled_bytes(distinct) < _shuffled_bytes(plain) / 4
    assert distinct.count() == 20_002
    assert distinct.exceptAll(plain).isEmpty()
