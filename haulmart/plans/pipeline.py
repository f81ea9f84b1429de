"""The run-date pipeline: exports -> bronze -> silver -> gold -> warehouse.

Each stage is a function that can be called alone for a run date ``ds`` and
reads only what the previous stage stored, so a failed run can be restarted
from any stage: every stage replaces its own ``dt=<ds>`` output, and every
warehouse load replaces a table as a whole new version. ``run_date`` chains the
stages and returns the audit counts as a DataFrame.

Rows are counted in what a stage stored, which reads only the files' footers and
holds for empty snapshots and retried tasks too.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulmart.operators.clean import clean_stored_trips, drop_blank_rows, rejected_trips
from haulmart.operators.marts import MARTS, build_mart
from haulmart.operators.warehouse import (
    CONTRACTS,
    all_violations,
    conform,
    grouped_by_table_key,
    upsert,
)
from haulmart.schema import WORKBOOK_VALUE_COLUMNS
from haulmart.sources.lake import VersionedTable, read_snapshot, snapshot_path, write_snapshot

log = logging.getLogger(__name__)


BRONZE_TABLE = "trips"
SILVER_TABLE = "trips"
REJECTS_TABLE = "trip_rejects"
STAGE_SCHEMA = T.StructType(
    [T.StructField("stage", T.StringType(), False), T.StructField("rows", T.LongType(), False)]
)


@dataclass
class StageCounts:
    """Ordered (stage, rows) audit counts of one run."""

    rows: dict[str, int] = field(default_factory=dict)

    def add(self, stage: str, rows: int) -> None:
        self.rows[stage] = int(rows)
        log.info("stage %s: %d rows", stage, rows)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(list(self.rows.items()), STAGE_SCHEMA)


def ingest_bronze(
    spark: SparkSession,
    workbook_rows: DataFrame,
    root: str,
    ds: str,
    counts: StageCounts | None = None,
) -> str:
    """Land decoded export rows as the bronze snapshot of ``ds``.

    Blank rows are dropped, then every value column that is NULL in all
    remaining rows. Lineage columns (path, sheet row) are not landed, so they
    never take part in repeat removal. Repeated rows stay.

    Which columns are empty depends on all rows, so the snapshot is written
    once with every value column and the stored columns are counted. Only when
    some column turned out empty in every book is the snapshot landed again
    without it, through a staging copy this run writes next to it; the exports
    are decoded once either way. A snapshot without rows keeps all columns.
    """
    values = [c for c in WORKBOOK_VALUE_COLUMNS if c in workbook_rows.columns]
    rows = drop_blank_rows(workbook_rows.select(*values), values)
    path = write_snapshot(rows, root, "bronze", BRONZE_TABLE, ds)
    stored = read_snapshot(spark, root, "bronze", BRONZE_TABLE, ds)
    filled = stored.agg(F.count("*").alias("_rows"), *[F.count(c).alias(c) for c in values]).first()
    empty = [c for c in values if filled["_rows"] and not filled[c]]
    if empty:
        staging = snapshot_path(root, "bronze", f"_staging_{BRONZE_TABLE}_{uuid.uuid4().hex[:8]}", ds)
        read_snapshot(spark, root, "bronze", BRONZE_TABLE, ds).drop(*empty).write.parquet(staging)
        write_snapshot(spark.read.parquet(staging), root, "bronze", BRONZE_TABLE, ds)
    if counts is not None:
        counts.add("bronze", filled["_rows"])
    return path


def write_silver(
    bronze: DataFrame, root: str, ds: str, counts: StageCounts | None = None
) -> str:
    """Clean ``bronze`` and write silver and rejected rows for ``ds``.

    Two writes: silver and the rejected rows, kept apart under their own table.
    Each shuffles only its own rows. ``bronze`` is a stored table.
    """
    path = write_snapshot(clean_stored_trips(bronze), root, "silver", SILVER_TABLE, ds)
    rejects_path = write_snapshot(rejected_trips(bronze), root, "silver", REJECTS_TABLE, ds)
    if counts is not None:
        spark = bronze.sparkSession
        kept, rejected = (spark.read.parquet(p).count() for p in (path, rejects_path))
        counts.add("read", bronze.count())
        counts.add("deduplicated", kept + rejected)
        counts.add("rejected", rejected)
        counts.add("silver", kept)
    return path


def transform_silver(
    spark: SparkSession, root: str, ds: str, counts: StageCounts | None = None
) -> str:
    """Clean the bronze snapshot of ``ds`` into its silver snapshot."""
    return write_silver(read_snapshot(spark, root, "bronze", BRONZE_TABLE, ds), root, ds, counts)


def transform_gold(
    spark: SparkSession, root: str, ds: str, counts: StageCounts | None = None
) -> dict[str, str]:
    """Build the five marts of ``ds`` from its silver snapshot, one write each.

    Each mart reads the stored silver snapshot with only the columns it needs.
    """
    silver = read_snapshot(spark, root, "silver", SILVER_TABLE, ds)
    paths = {}
    for name, spec in MARTS.items():
        paths[name] = write_snapshot(build_mart(silver, spec), root, "gold", name, ds)
        if counts is not None:
            counts.add(name, spark.read.parquet(paths[name]).count())
    return paths


@dataclass
class LoadResult:
    table_name: str
    rows_before: int
    rows_loaded: int
    rows_quarantined: int
    rows_after: int


LOAD_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType(), False)]
    + [
        T.StructField(c, T.LongType(), False)
        for c in ("rows_before", "rows_loaded", "rows_quarantined", "rows_after")
    ]
)


def warehouse_table(spark: SparkSession, warehouse_root: str, table_name: str) -> VersionedTable:
    return VersionedTable(spark, f"{warehouse_root.rstrip('/')}/{table_name}")


def seed_warehouse(
    spark: SparkSession, warehouse_root: str, tables: Mapping[str, DataFrame]
) -> None:
    """Give tables that do not exist yet their initial rows."""
    for name, df in tables.items():
        table = warehouse_table(spark, warehouse_root, name)
        if not table.exists():
            table.commit(df)


def load_marts(
    spark: SparkSession,
    marts: Mapping[str, DataFrame],
    warehouse_root: str,
) -> list[LoadResult]:
    """Validate all marts, then upsert each into its warehouse table.

    Every constraint of every table is checked before the first write and the
    violations are logged; rows breaking one are quarantined, not loaded. A
    missing table is created with the table's layout and primary key. Each table
    is replaced as one new version, so it is committed whole or not at all; a mart
    without a row to load leaves an existing table as it is.
    """
    violation_count = all_violations(marts).count()
    if violation_count:
        log.warning("%d warehouse constraint violations; offending rows are quarantined", violation_count)
    results = []
    for name, mart in marts.items():
        contract = CONTRACTS[name]
        table = warehouse_table(spark, warehouse_root, contract.table)
        source = conform(mart, contract, grouped_by_table_key(name))
        exists, loaded = table.exists(), source.count()
        target = table.read() if exists else spark.createDataFrame([], source.schema)
        before = target.count()
        if loaded or not exists:
            table.commit(upsert(target, source, contract.key, contract.update_columns), contract.key)
        result = LoadResult(contract.table, before, loaded, mart.count() - loaded, table.read().count())
        results.append(result)
        log.info("loaded %s", result)
    return results


def load_warehouse(
    spark: SparkSession, root: str, ds: str, warehouse_root: str, counts: StageCounts | None = None
) -> list[LoadResult]:
    """Publish the stored marts of ``ds`` into the warehouse."""
    marts = {name: read_snapshot(spark, root, "gold", name, ds) for name in MARTS}
    results = load_marts(spark, marts, warehouse_root)
    if counts is not None:
        for r in results:
            counts.add(r.table_name, r.rows_after)
    return results


def load_results_frame(spark: SparkSession, results: Sequence[LoadResult]) -> DataFrame:
    return spark.createDataFrame(
        [(r.table_name, r.rows_before, r.rows_loaded, r.rows_quarantined, r.rows_after) for r in results],
        LOAD_SCHEMA,
    )


STAGES = ("ingest_bronze", "transform_silver", "transform_gold", "load_warehouse")


def run_date(
    spark: SparkSession,
    workbook_rows: Callable[[], DataFrame],
    root: str,
    ds: str,
    warehouse_root: str,
    on_stage: Callable[[str], None] = lambda stage: None,
) -> StageCounts:
    """Run one date end to end and return its audit counts.

    ``workbook_rows`` gives the decoded export rows (see
    ``haulmart.sources.workbook``). Stages run in order; a failure is logged with
    the run date and stage and re-raised, so a scheduler can retry the date.
    ``on_stage`` is called with each stage's name before it starts.
    """
    counts = StageCounts()
    stage = STAGES[0]
    try:
        on_stage(stage)
        rows = workbook_rows()
        decoded = Observation("workbook_rows")
        ingest_bronze(spark, rows.observe(decoded, F.count("*").alias("rows")), root, ds, counts)
        # Without a stored row, planning may have removed what observes the rows.
        counts.rows = {"workbook_rows": decoded.get["rows"] if counts.rows["bronze"] else rows.count(), **counts.rows}
        stage = STAGES[1]
        on_stage(stage)
        silver_counts = StageCounts()
        transform_silver(spark, root, ds, silver_counts)
        for k in ("deduplicated", "rejected", "silver"):
            counts.add(k, silver_counts.rows[k])
        stage = STAGES[2]
        on_stage(stage)
        transform_gold(spark, root, ds, counts)
        stage = STAGES[3]
        on_stage(stage)
        load_warehouse(spark, root, ds, warehouse_root, counts)
    except Exception:
        log.exception("run of %s failed in stage %s", ds, stage)
        raise
    return counts


RUN_STAGE_SCHEMA = T.StructType(
    [
        T.StructField("run_date", T.DateType(), False),
        T.StructField("stage", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
    ]
)


def backfill(
    spark: SparkSession,
    workbook_rows: Callable[[], DataFrame],
    root: str,
    run_dates: Sequence[str],
    warehouse_root: str,
) -> DataFrame:
    """Run several run dates in turn, as a catch-up of missed days.

    Each date reads the whole export, so every date gets the same snapshot
    under its own ``dt``. The warehouse counts are taken after all dates ran.
    """
    if len(set(run_dates)) != len(run_dates):
        raise ValueError("run dates must be distinct")
    per_date = {}
    for ds in run_dates:
        per_date[ds] = run_date(spark, workbook_rows, root, ds, warehouse_root)
    final = {
        c.table: warehouse_table(spark, warehouse_root, c.table).read().count() for c in CONTRACTS.values()
    }
    rows = []
    for ds, counts in per_date.items():
        day = dt.date.fromisoformat(ds)
        for stage, n in counts.rows.items():
            rows.append((day, stage, final.get(stage, n)))
    return spark.createDataFrame(rows, RUN_STAGE_SCHEMA)
