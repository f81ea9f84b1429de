"""Layered lake storage: bronze, silver and gold snapshots keyed by run date.

A run date ``ds`` names a full snapshot, not an increment: every run reads the
whole export. Snapshots live at ``<root>/<layer>/<table>/dt=<ds>``. Writing a
snapshot replaces that one directory and leaves other run dates alone, so a
rerun of one date is idempotent and an empty rerun empties only its own date.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulmart.functions import nanos_to_timestamp
from haulmart.sources.retention import StoredCopies

RUN_DATE_COLUMN = "dt"


def table_path(root: str, layer: str, table: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{table}"


def snapshot_path(root: str, layer: str, table: str, ds: str) -> str:
    return f"{table_path(root, layer, table)}/{RUN_DATE_COLUMN}={ds}"


def write_snapshot(df: DataFrame, root: str, layer: str, table: str, ds: str, copies: StoredCopies | None = None) -> str:
    """Write ``df`` as the snapshot of run date ``ds``, replacing only that date.

    The overwrite is static on the ``dt=<ds>`` directory itself. (A dynamic
    partition overwrite of an empty frame would leave the old files in place.)
    ``copies`` takes note of a new run date, so that it can be removed when outdated.
    """
    path = snapshot_path(root, layer, table, ds)
    with copies.writing(path) if copies else nullcontext():
        df.write.mode("overwrite").parquet(path)
    if copies:
        copies.add(table, ds, path)
    return path


def read_snapshot(spark: SparkSession, root: str, layer: str, table: str, ds: str) -> DataFrame:
    """Read one run date; ``dt`` is not a column of the result."""
    return spark.read.parquet(snapshot_path(root, layer, table, ds))


def read_run_dates(spark: SparkSession, root: str, layer: str, table: str) -> DataFrame:
    """Read every stored run date of a table, with the run date as ``run_date``.

    A filter on ``run_date`` prunes directories, since it is the partition column.
    """
    df = spark.read.parquet(table_path(root, layer, table))
    return df.withColumn("run_date", F.col(RUN_DATE_COLUMN).cast("date")).drop(RUN_DATE_COLUMN)


def read_foreign_parquet(
    spark: SparkSession,
    path: str,
    date_columns: Sequence[str] = (),
    timestamp_columns: Sequence[str] = (),
) -> DataFrame:
    """Read Parquet written by another tool (such as pandas) exactly.

    Nanosecond timestamps are read as BIGINT nanoseconds and converted in
    integers; no calendar rebase is applied, so old dates keep their wall-clock
    value. Spark cannot read nanosecond timestamp columns otherwise, so turning
    ``spark.sql.legacy.parquet.nanosAsLong`` on affects nothing else.
    """
    spark.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    df = (
        spark.read.option("datetimeRebaseMode", "CORRECTED")
        .option("int96RebaseMode", "CORRECTED")
        .parquet(path)
    )
    conversions = {}
    for name in list(date_columns) + list(timestamp_columns):
        data_type = df.schema[name].dataType
        if isinstance(data_type, T.LongType):
            value = nanos_to_timestamp(name)
        elif isinstance(data_type, T.TimestampNTZType):
            value = F.col(name).cast("timestamp")
        else:
            value = F.col(name)
        conversions[name] = value.cast("date") if name in date_columns else value.cast("timestamp")
    return df.withColumns(conversions) if conversions else df


class VersionedTable:
    """A table replaced as a whole new version, never half-written.

    Each version is written to its own directory ``<root>/v=<id>``; a version
    becomes current only when its commit record is appended to
    ``<root>/_commits`` after its data is fully written. Readers see the latest
    committed version, so a failed write leaves the previous version current,
    and the version being read is never the one being written. One writer at
    a time is assumed. Old versions stay, unless ``copies`` is given and asked
    to remove those of this run.
    """

    def __init__(self, spark: SparkSession, root: str, copies: StoredCopies | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.copies = copies
        self._known: str | None = None

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def current_version(self, refresh: bool = False) -> str | None:
        """The latest committed version. The table has one writer, so the
        version this object committed or last looked up stays current until
        ``refresh`` asks for a new lookup."""
        if self._known is not None and not refresh:
            return self._known
        try:
            log = self.spark.read.parquet(self._commits)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        row = log.agg(F.max("version").alias("v")).first()
        self._known = None if row is None else row["v"]
        return self._known

    def exists(self) -> bool:
        return self.current_version() is not None

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(f"{self.root}/v={version}")

    def primary_key(self) -> list[str]:
        """The columns that the latest commit with a key named as the table's key."""
        keyed = self.spark.read.schema("version string, key array<string>").parquet(self._commits).where("size(key) > 0")
        row = keyed.agg(F.max_by("key", "version").alias("key")).first()
        return list(row["key"] or [])

    def commit(self, df: DataFrame, key: Sequence[str] = ()) -> str:
        """Write ``df`` as a new version, then make it current.

        Versions are numbered from the one before, so no clock decides which is newest.
        """
        before = self.current_version()
        number = int(before.split("-")[0]) + 1 if before else 1
        version = f"{number:020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/v={version}"
        with self.copies.writing(path) if self.copies else nullcontext():
            df.write.mode("errorifexists").parquet(path)
        record = self.spark.createDataFrame(
            [(version, list(key))], "version string, key array<string>"
        )
        record.coalesce(1).write.mode("append").parquet(self._commits)
        self._known = version
        if self.copies:
            self.copies.add(self.root.rsplit("/", 1)[-1], number, path)
        return version
