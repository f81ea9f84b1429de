"""The five aggregate marts of silver trips.

Each mart is a plain grouped aggregate, declared as data: its keys and its
measures. Spark plans each as a partial (map-side) aggregate, one exchange on
the keys and a final aggregate; exact distinct counts add one more level keyed
by (keys, distinct value), which is also partially aggregated, so a hot key
such as the busiest excavator never lands whole in one task.

A NULL key forms its own group and is kept. Sums skip NULLs and are NULL for an
all-NULL group; averages divide by the non-NULL count, so an average can differ
from total over trips; trip counts count every row. Nothing is rounded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulmart.schema import DISTANCE, VOLUME


@dataclass(frozen=True)
class MartSpec:
    """A mart: its name, grouping keys and ordered measures."""

    name: str
    keys: tuple[str, ...]
    measures: tuple[tuple[str, Callable[[], Column]], ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return self.keys + tuple(name for name, _ in self.measures)


def _total_volume() -> Column:
    return F.sum(VOLUME)


def _trips() -> Column:
    return F.count(F.lit(1))


def _avg_volume() -> Column:
    return F.avg(VOLUME)


def _total_distance() -> Column:
    return F.sum(DISTANCE)


def _avg_distance() -> Column:
    return F.avg(DISTANCE)


def _distinct(column: str) -> Callable[[], Column]:
    return lambda: F.count_distinct(F.col(column))


SHIFT_PRODUCTION = MartSpec(
    "shift_production",
    ("operation_date", "work_shift", "material_group"),
    (
        ("total_volume_bcm", _total_volume),
        ("total_trips", _trips),
        ("avg_volume_per_trip", _avg_volume),
        ("total_distance_m", _total_distance),
    ),
)

DAILY_PRODUCTION = MartSpec(
    "daily_production",
    ("operation_date", "material_group"),
    SHIFT_PRODUCTION.measures,
)

EQUIPMENT_PERFORMANCE = MartSpec(
    "equipment_performance",
    ("operation_date", "excavator_code", "excavator_model"),
    (
        ("total_volume_bcm", _total_volume),
        ("total_trips", _trips),
        ("avg_volume_per_trip", _avg_volume),
        ("total_trucks_used", _distinct("truck_code")),
    ),
)

ROUTE_SUMMARY = MartSpec(
    "route_summary",
    ("operation_date", "loading_area", "dumping_area", "material_group"),
    (
        ("total_volume_bcm", _total_volume),
        ("total_trips", _trips),
        ("avg_hauling_distance_m", _avg_distance),
        ("total_distance_m", _total_distance),
    ),
)

SUPERVISOR_PERFORMANCE = MartSpec(
    "supervisor_performance",
    ("operation_date", "supervisor_name"),
    (
        ("total_volume_bcm", _total_volume),
        ("total_trips", _trips),
        ("total_excavators", _distinct("excavator_code")),
        ("total_trucks", _distinct("truck_code")),
    ),
)

MARTS: Mapping[str, MartSpec] = {
    spec.name: spec
    for spec in (
        SHIFT_PRODUCTION,
        DAILY_PRODUCTION,
        EQUIPMENT_PERFORMANCE,
        ROUTE_SUMMARY,
        SUPERVISOR_PERFORMANCE,
    )
}


def build_mart(silver: DataFrame, spec: MartSpec | str) -> DataFrame:
    """Aggregate silver trips into one mart, keys first, then measures."""
    spec = MARTS[spec] if isinstance(spec, str) else spec
    return silver.groupBy(*spec.keys).agg(*[make().alias(name) for name, make in spec.measures])


def build_marts(silver: DataFrame) -> dict[str, DataFrame]:
    """All five marts of one silver snapshot, by mart name."""
    return {name: build_mart(silver, spec) for name, spec in MARTS.items()}
