"""Shortest hauls and output levels against brute force; all trips are made up."""

from __future__ import annotations

import datetime as dt
import heapq
import math
import random
from collections import defaultdict
from itertools import combinations
from statistics import median

import numpy as np
import pytest

from haulmart.operators.levels import PENALTY, cut_levels, output_level_shifts
from haulmart.operators.roads import haul_detours
from haulmart.schema import SILVER_TRIP_SCHEMA


def _trips(spark, rows):
    names = SILVER_TRIP_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(row.get(c) for c in names) for row in rows], SILVER_TRIP_SCHEMA)


def _dijkstra(roads, start):
    found, ahead = {}, [(0.0, start)]
    while ahead:
        metres, area = heapq.heappop(ahead)
        if area not in found:
            found[area] = metres
            for other, length in roads[area].items():
                heapq.heappush(ahead, (metres + length, other))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_detours_equal_dijkstra(spark, seed):
    rng = random.Random(seed)
    areas = [f"A{k}" for k in range(14)]
    rows = []
    for a, b in combinations(areas, 2):
        if int(b[1:]) == int(a[1:]) + 1 or rng.random() < 0.25:
            for _ in range(rng.randint(1, 4)):
                one, other = (a, b) if rng.random() < 0.6 else (b, a)
                rows.append({"loading_area": one, "dumping_area": other, "hauling_distance_m": float(rng.choice([100, 900, 5000]) + rng.randint(0, 50))})
    odd = [(None, "A1", 5.0), ("A1", "A1", 5.0), ("A1", "A2", 0.0), ("A1", "A2", -3.0), ("A1", "A2", None)]
    made = rows + [dict(zip(("loading_area", "dumping_area", "hauling_distance_m"), row, strict=True)) for row in odd]
    lengths, trips = defaultdict(list), defaultdict(int)
    for row in rows:
        lengths[frozenset((row["loading_area"], row["dumping_area"]))].append(row["hauling_distance_m"])
        trips[row["loading_area"], row["dumping_area"]] += 1
    roads = defaultdict(dict)
    for (a, b), metres in ((tuple(k), median(v)) for k, v in lengths.items()):
        roads[a][b] = roads[b][a] = metres
    got = {(r["loading_area"], r["dumping_area"]): r for r in haul_detours(_trips(spark, made)).collect()}
    assert set(got) == set(trips)
    for (a, b), row in got.items():
        assert (row["trips"], row["road_m"]) == (trips[a, b], roads[a][b])
        assert row["shortest_m"] == pytest.approx(_dijkstra(roads, a)[b])
    assert haul_detours(_trips(spark, [])).count() == 0


def test_cuts_equal_brute_force():
    rng = random.Random(3)
    for _ in range(300):
        n = rng.randint(1, 9)
        values = np.array([rng.choice([1, 2, 3]) * rng.choice([1.0, 10.0]) for _ in range(n)])
        v = float(np.mean(np.diff(values) ** 2)) / 2 if n > 1 else 0.0
        best = None
        for k in range(n):
            for cuts in combinations(range(1, n), k):
                starts = [0, *cuts]
                cost = sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + PENALTY * math.log(n) * v for a, b in zip(starts, [*cuts, n], strict=True))
                if best is None or cost < best[0] - 1e-7:
                    best = cost, starts
        assert cut_levels(values) == best[1], values
        assert cut_levels(2 * values) == best[1]


def test_planted_shift_is_found(spark):
    rng = random.Random(4)
    day = dt.date(2024, 1, 1)
    made = lambda area, k, volume: {"operation_date": day + dt.timedelta(k), "loading_area": area, "production_volume_bcm": volume, "truck_category": "T"}
    rows = [made("steady", k, 50.0 + rng.random()) for k in range(100) for _ in range(4)]
    rows += [made(None, k, 50.0 + rng.random()) for k in range(100) for _ in range(4 if k < 60 else 7)]
    rows += [made("steady", 5, 50_000.0), made("steady", 6, None), {**made("steady", 6, 50.0), "operation_date": None}]
    got = sorted(map(tuple, output_level_shifts(_trips(spark, rows)).drop("mean_volume_bcm").collect()), key=repr)
    at = lambda k: day + dt.timedelta(k)
    assert got == sorted([("steady", at(0), at(99), 100), (None, at(0), at(59), 60), (None, at(60), at(99), 40)], key=repr)
