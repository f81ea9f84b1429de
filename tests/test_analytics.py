"""Analytics against brute-force versions computed in plain Python.

Inputs are small made-up trips.
"""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from haulmart import jobs
from haulmart.operators import analytics, learn
from haulmart.operators.clean import clean_trips
from haulmart.schema import RAW_TRIP_SCHEMA, SILVER_TRIP_SCHEMA, TRIP_COLUMNS


def _silver(spark, rows):
    full = []
    for r in rows:
        values = dict.fromkeys(TRIP_COLUMNS)
        values.update(r)
        full.append(tuple(values[c] for c in TRIP_COLUMNS))
    return spark.createDataFrame(full, SILVER_TRIP_SCHEMA)


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    label = {}
    for members in groups.values():
        smallest = min(m[1] for m in members if m[0] == "excavator")
        for m in members:
            label[m] = smallest
    return label


def test_fleet_groups_match_union_find(spark):
    rng = random.Random(7)
    rows = []
    for month in (1, 2):
        for _ in range(300):
            exc = f"EXC-{rng.randint(0, 30):02d}"
            truck = f"DT-{rng.randint(0, 60):02d}" if rng.random() > 0.05 else None
            rows.append(
                {"operation_date": dt.date(2025, month, rng.randint(1, 28)), "excavator_code": exc, "truck_code": truck}
            )
    rows.append({"operation_date": dt.date(2025, 1, 3), "excavator_code": "exc-99", "truck_code": "dt-lonely"})
    rows.append({"operation_date": None, "excavator_code": "EXC-00", "truck_code": "DT-00"})
    got = {
        (r["month"], r["kind"], r["code"]): r["group_id"]
        for r in analytics.fleet_groups(_silver(spark, rows)).collect()
    }
    expected = {}
    for month in (1, 2):
        edges = [
            (("excavator", r["excavator_code"]), ("truck", r["truck_code"]))
            for r in rows
            if r["operation_date"] and r["operation_date"].month == month and r["truck_code"]
        ]
        for (kind, code), label in _components(edges).items():
            expected[(dt.date(2025, month, 1), kind, code)] = label
    assert got == expected


def test_volume_outliers_match_numpy_medians(spark):
    rng = random.Random(3)
    rows = []
    for cls in ("A", "B", None):
        for _ in range(200):
            rows.append({"truck_category": cls, "production_volume_bcm": round(rng.uniform(20, 40), 2)})
        rows.append({"truck_category": cls, "production_volume_bcm": 30000.0})
        rows.append({"truck_category": cls, "production_volume_bcm": -4.0})
    got = sorted(
        (r["truck_category"] or "", r["production_volume_bcm"], r["class_median"])
        for r in analytics.volume_outliers(_silver(spark, rows)).collect()
    )
    expected = []
    for cls in ("A", "B", None):
        vals = [r["production_volume_bcm"] for r in rows if r["truck_category"] == cls and r["production_volume_bcm"] > 0]
        m = statistics.median(vals)
        d = statistics.median([abs(v - m) for v in vals])
        expected += [(cls or "", v, m) for v in vals if d > 0 and abs(v - m) > 10 * d]
    assert got == sorted(expected)


def test_approx_counts_and_quantiles_within_tolerance(spark, tables_dir):
    silver = clean_trips(spark.read.parquet(f"{tables_dir}/haul_trips.parquet")).cache()
    approx = analytics.approx_trucks_per_excavator(silver)
    exact = silver.groupBy("excavator_code").agg(F.count_distinct("truck_code").alias("exact"))
    joined = approx.join(exact, approx["excavator_code"].eqNullSafe(exact["excavator_code"]))
    rel = F.abs(F.col("approx_trucks") - F.col("exact")) / F.greatest(F.col("exact"), F.lit(1))
    stats = joined.agg(F.avg((rel <= 0.05).cast("double")).alias("ok")).first()
    assert stats["ok"] >= 0.95

    sup = analytics.approx_trucks_per_supervisor(silver)
    exact_sup = silver.groupBy("operation_date", "supervisor_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("truck_code").alias("trucks"),
        F.count_distinct("excavator_code").alias("excavators"),
    )
    cond = sup["operation_date"].eqNullSafe(exact_sup["operation_date"]) & sup["supervisor_name"].eqNullSafe(
        exact_sup["supervisor_name"]
    )
    both = sup.join(exact_sup, cond)
    assert both.count() == sup.count() == exact_sup.count()

    def within(a, e):
        return (F.abs(F.col(a) - F.col(e)) <= 0.05 * F.greatest(F.col(e), F.lit(1))).cast("double")

    shares = both.agg(
        F.avg(within("approx_trucks", "trucks")).alias("t"),
        F.avg(within("approx_excavators", "excavators")).alias("e"),
        F.sum((F.col("total_trips") != F.col("n")).cast("int")).alias("bad_trips"),
    ).first()
    assert shares["t"] >= 0.95 and shares["e"] >= 0.95 and shares["bad_trips"] == 0

    q = analytics.distance_quantiles(silver).orderBy(F.desc("trips")).first()
    vals = sorted(
        r[0]
        for r in silver.where(
            (F.trunc("operation_date", "month") == F.lit(q["month"]))
            & F.col("loading_area").eqNullSafe(F.lit(q["loading_area"]))
            & F.col("dumping_area").eqNullSafe(F.lit(q["dumping_area"]))
            & F.col("hauling_distance_m").isNotNull()
        )
        .select("hauling_distance_m")
        .collect()
    )
    n = len(vals)
    assert n == q["trips"]
    for p, got in ((0.5, q["p50_m"]), (0.9, q["p90_m"])):
        lo = sum(v < got for v in vals)
        hi = sum(v <= got for v in vals)
        target = p * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_excavator_day_share_sums_to_one(spark, tables_dir):
    silver = clean_trips(spark.read.parquet(f"{tables_dir}/haul_trips.parquet"))
    summary = analytics.excavator_day_summary(silver)
    per_day = summary.where(F.col("operation_date").isNotNull()).groupBy("operation_date").agg(F.sum("share").alias("s"))
    bad = per_day.where(F.abs(F.col("s") - 1) > 1e-9).count()
    assert bad == 0


def test_volume_model_beats_the_mean_on_held_out_rows(spark, tables_dir):
    silver = clean_trips(spark.read.parquet(f"{tables_dir}/haul_trips.parquet"))
    scored = learn.trip_volume_model(silver)
    test = scored.where(F.col("split") == "test")
    mean = scored.where(F.col("split") == "train").agg(F.avg("production_volume_bcm")).first()[0]
    errs = test.agg(
        F.avg((F.col("predicted_volume_bcm") - F.col("production_volume_bcm")) ** 2).alias("model"),
        F.avg((F.lit(mean) - F.col("production_volume_bcm")) ** 2).alias("mean"),
    ).first()
    assert errs["model"] < 0.5 * errs["mean"]


def test_material_group_repair_on_made_up_misspellings(spark):
    rows = []
    for group, code in (("COAL", "CL-1"), ("OVERBURDEN", "OB-1"), ("MUD", "MD-1")):
        rows += [{"material_group": group, "material_code": code}] * 200
    rows += [
        {"material_group": "OVERBURDN", "material_code": "OB-1"},
        {"material_group": "COAL - HIGH ASH SEAM", "material_code": "CL-1"},
        {"material_group": "coal\t", "material_code": "CL-1"},
        {"material_group": "???", "material_code": "MD-1"},
        {"material_group": "???", "material_code": "nothing"},
    ]
    repaired = {
        r["material_group_text"]: (r["repaired_group"], r["method"])
        for r in learn.repair_material_groups(_silver(spark, rows)).collect()
    }
    assert repaired["OVERBURDN"] == ("OVERBURDEN", "edit_distance")
    assert repaired["COAL - HIGH ASH SEAM"] == ("COAL", "leading_word")
    assert repaired["coal\t"] == ("COAL", "exact")
    assert repaired["???"] == ("MUD", "material_code")


@pytest.mark.parametrize("order", ["descending", "shuffled"])
def test_fleet_groups_settle_on_a_long_chain(spark, order):
    # A made-up chain of 300 excavators in one month, each sharing a truck with the next.
    codes = [0, *range(299, 0, -1)]
    if order == "shuffled":
        random.Random(5).shuffle(codes)
    rows = [
        {"operation_date": dt.date(2025, 3, 1), "excavator_code": f"EX{codes[i + k]:03d}", "truck_code": f"T{i:03d}"}
        for i in range(299)
        for k in (0, 1)
    ]
    groups = analytics.fleet_groups(_silver(spark, rows)).collect()
    assert len(groups) == 599 and {r["group_id"] for r in groups} == {"EX000"}


def test_volume_model_predicts_every_trip(spark):
    rng = random.Random(6)
    rows = [
        {"truck_category": "OHT 100T", "material_group": "COAL", "hauling_distance_m": rng.uniform(500, 5000), "production_volume_bcm": 40 + rng.random()}
        for _ in range(200)
    ]
    rows += [
        {"truck_category": "OHT 100T", "material_group": "COAL", "hauling_distance_m": d, "production_volume_bcm": v}
        for d, v in ((None, 41.0), (1000.0, None), (1000.0, 0.0), (-5.0, 40000.0), (None, None))
    ]
    got = learn.trip_volume_model(_silver(spark, rows)).collect()
    assert len(got) == len(rows)
    assert all(38 < r["predicted_volume_bcm"] < 43 for r in got)
    assert sum(r["split"] == "none" for r in got) == 4
    empty = learn.trip_volume_model(_silver(spark, rows[-1:])).collect()
    assert [(r["predicted_volume_bcm"], r["split"]) for r in empty] == [(None, "none")]


def test_trips_are_not_shuffled_by_truck_class(spark):
    rows = [{"truck_category": "OHT 100T", "production_volume_bcm": float(v)} for v in range(1, 50)]
    plan = analytics.volume_outliers(_silver(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning(truck_category" not in plan


def test_code_and_group_matrix_counts_trips_under_repaired_groups(spark, tmp_path):
    trips = [("C1", "COAL"), ("C1", "coal "), ("C1", "OVERBURDN"), ("C2", "TOPSOIL"), (None, "COAL")]
    rows = [
        tuple({"material_code": code, "material_group": group, "driver_name": f"D{k}", "production_volume_bcm": 5.0}.get(c) for c in TRIP_COLUMNS)
        for k, (code, group) in enumerate(trips)
    ]
    spark.createDataFrame(rows, RAW_TRIP_SCHEMA).write.parquet(f"file://{tmp_path}/haul_trips.parquet")
    matrix = jobs.material_code_group_matrix_job(spark, f"file://{tmp_path}").collect()
    assert {(r["material_code"], r["repaired_group"]): r["trips"] for r in matrix} == {
        ("C1", "COAL"): 2, ("C1", "OVERBURDEN"): 1, ("C2", "TOPSOIL"): 1, (None, "COAL"): 1
    }
