"""Outdated copies go, the newest and those of earlier runs stay."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from haulmart.sources.lake import VersionedTable, read_run_dates, read_snapshot, write_snapshot
from haulmart.sources.retention import StoredCopies


def _dates(spark, root):
    return sorted(r["run_date"].isoformat() for r in read_run_dates(spark, root, "bronze", "trips").select("run_date").distinct().collect())


def test_only_snapshots_of_this_run_are_removed(spark, tmp_path):
    root, copies = f"file://{tmp_path}", StoredCopies(spark)
    write_snapshot(spark.range(1), root, "bronze", "trips", "2026-01-01")
    for day in (1, 2, 3, 4):
        write_snapshot(spark.range(day), root, "bronze", "trips", f"2026-01-0{day}", copies)
    report = {r["copy"]: (r["rows"], r["kept"]) for r in copies.report(keep=2).collect()}
    assert report == {"2026-01-02": (2, False), "2026-01-03": (3, True), "2026-01-04": (4, True)}
    assert copies.remove_outdated(keep=2) == 1
    assert _dates(spark, root) == ["2026-01-01", "2026-01-03", "2026-01-04"]
    assert copies.remove_outdated(keep=2) == 0
    assert read_snapshot(spark, root, "bronze", "trips", "2026-01-04").count() == 4
    with pytest.raises(ValueError):
        copies.remove_outdated(keep=0)


def test_versions_go_by_number_and_failed_writes_are_cleared(spark, tmp_path):
    copies = StoredCopies(spark)
    table = VersionedTable(spark, f"file://{tmp_path}/mart", copies)
    for n in range(1, 12):
        table.commit(spark.range(n))
    with pytest.raises(Exception, match="made up"):
        table.commit(spark.range(3).selectExpr("raise_error('made up') AS id"))
    assert copies.remove_outdated(keep=2) == 9
    left = [p for p in (tmp_path / "mart").iterdir() if p.name.startswith("v=")]
    assert len(left) == 2 and table.read().count() == 11
    assert VersionedTable(spark, table.root).read().count() == 11


def test_a_folder_written_elsewhere_is_never_a_copy(spark, tmp_path):
    copies = StoredCopies(spark)
    path = f"file://{tmp_path}/other"
    spark.range(1).write.parquet(path)
    copies.add("trips", 1, path)
    assert copies.remove_outdated(keep=1) == 0 and spark.read.parquet(path).count() == 1
    with pytest.raises(AnalysisException):
        with copies.writing(path):
            spark.range(1).write.parquet(path)
    copies.remove_outdated(keep=1)
    assert spark.read.parquet(path).count() == 1
