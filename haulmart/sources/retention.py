"""Removal of outdated snapshots and table versions that the running job stored."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class StoredCopies:
    """The copies of tables that one run has stored: snapshots by run date, versions by number.

    Hand it to ``write_snapshot`` and ``VersionedTable``. It removes only folders
    that were not there before it saw them written; what earlier runs stored
    stays, whatever its age.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._unfinished: set[str] = set()
        self._made: set[str] = set()
        self._copies: dict[str, dict[int | str, str]] = {}

    def _locate(self, path: str):
        target = self._spark._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()), target

    def _remove(self, path: str) -> None:
        files, target = self._locate(path)
        files.delete(target, True)

    @contextmanager
    def writing(self, path: str) -> Iterator[None]:
        """Watch a folder being written. A new one whose write fails stays marked as unfinished."""
        files, target = self._locate(path)
        if path not in self._made and not files.exists(target):
            self._unfinished.add(path)
        yield
        if path in self._unfinished:
            self._unfinished.remove(path)
            self._made.add(path)

    def add(self, table: str, copy: int | str, path: str) -> None:
        """Count a folder this run made as a copy of ``table``; higher numbers and later dates are newer."""
        if path in self._made:
            self._copies.setdefault(table, {})[copy] = path

    def _outdated(self, table: str, keep: int) -> list[int | str]:
        if keep < 1:
            raise ValueError("the newest copy of a table always stays")
        return sorted(self._copies[table])[:-keep]

    def report(self, keep: int) -> DataFrame:
        """Each copy's rows, as (table_name, copy, rows, kept); ``kept`` tells what ``remove_outdated`` would leave."""
        rows = [
            (table, str(copy), self._spark.read.parquet(path).count(), copy not in self._outdated(table, keep))
            for table, copies in self._copies.items()
            for copy, path in copies.items()
        ]
        return self._spark.createDataFrame(rows, "table_name string, copy string, rows long, kept boolean")

    def remove_outdated(self, keep: int) -> int:
        """Delete all but the ``keep`` newest copies of each table, and what failed writes left; returns how many copies went."""
        removed = 0
        for table, copies in self._copies.items():
            for copy in self._outdated(table, keep):
                path = copies.pop(copy)
                self._remove(path)
                self._made.remove(path)
                removed += 1
        while self._unfinished:
            self._remove(self._unfinished.pop())
        return removed
