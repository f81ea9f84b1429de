"""Publish the marts into a SQL database by keyed upsert.

Executors write each conformed mart into a staging table in parallel through
Spark's JDBC writer (one connection per partition). Then, for each table, one
set-based statement merges the staging rows into the target inside a single
transaction on the Spark driver's connection, so every table is committed whole
or not at all and no data row passes through the Spark driver. All marts are
validated before the first write.

The statement is either standard ``MERGE`` or PostgreSQL's
``INSERT ... ON CONFLICT``. ``connect`` is any DB-API 2.0 connection factory for
the same database (for example ``psycopg2.connect``), used for the DDL and the
merge.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from haulmart.operators.warehouse import CONTRACTS, TableContract, all_violations, conform

log = logging.getLogger(__name__)

_SQL_TYPES = {
    "date": "DATE",
    "decimal": "DECIMAL(10,2)",
    "int": "INTEGER",
    "whole": "BIGINT",
}


def create_table_sql(contract: TableContract) -> str:
    """DDL of a warehouse table with its primary key."""
    cols = []
    for rule in contract.columns:
        kind = f"VARCHAR({rule.width})" if rule.kind == "text" else _SQL_TYPES[rule.kind]
        cols.append(f"{rule.name} {kind}")
    return f"CREATE TABLE IF NOT EXISTS {contract.table} ({', '.join(cols)}, PRIMARY KEY ({', '.join(contract.key)}))"


def merge_sql(contract: TableContract, staging: str, dialect: str = "merge") -> str:
    """Set-based upsert of the staging rows into the table."""
    cols = contract.column_names
    if dialect == "postgres":
        updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in contract.update_columns)
        return (
            f"INSERT INTO {contract.table} ({', '.join(cols)}) SELECT {', '.join(cols)} FROM {staging} "
            f"ON CONFLICT ({', '.join(contract.key)}) DO UPDATE SET {updates}"
        )
    on = " AND ".join(f"t.{k} = s.{k}" for k in contract.key)
    updates = ", ".join(f"{c} = s.{c}" for c in contract.update_columns)
    return (
        f"MERGE INTO {contract.table} t USING {staging} s ON ({on}) "
        f"WHEN MATCHED THEN UPDATE SET {updates} "
        f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})"
    )


def _count(cursor, table: str) -> int:
    cursor.execute(f"SELECT COUNT(*) FROM {table}")
    return int(cursor.fetchone()[0])


def publish_jdbc(
    marts: Mapping[str, DataFrame],
    url: str,
    properties: Mapping[str, str],
    connect: Callable[[], object],
    dialect: str = "merge",
    write_partitions: int = 8,
) -> list[tuple[str, int, int, int, int]]:
    """Upsert each mart into its table; returns (table, before, loaded, quarantined, after).

    Missing tables are created with their primary keys first. Staging tables
    are named per run and dropped at the end, after a failure too.
    """
    violation_count = all_violations(marts).count()
    if violation_count:
        log.warning("%d warehouse constraint violations; offending rows are quarantined", violation_count)
    run = uuid.uuid4().hex[:8]
    staged = {}
    for name, mart in marts.items():
        contract = CONTRACTS[name]
        source = conform(mart, contract)
        staging = f"{contract.table}_stage_{run}"
        source.repartition(write_partitions).write.jdbc(url, staging, mode="overwrite", properties=dict(properties))
        staged[name] = (contract, staging, mart.count())
    results = []
    conn = connect()
    try:
        for name, (contract, staging, mart_rows) in staged.items():
            cursor = conn.cursor()
            try:
                cursor.execute(create_table_sql(contract))
                before = _count(cursor, contract.table)
                loaded = _count(cursor, staging)
                cursor.execute(merge_sql(contract, staging, dialect))
                after = _count(cursor, contract.table)
                conn.commit()
            except Exception:
                conn.rollback()
                log.exception("publishing %s failed; its table is unchanged", contract.table)
                raise
            results.append((contract.table, before, loaded, mart_rows - loaded, after))
    finally:
        cursor = conn.cursor()
        for _, staging, _ in staged.values():
            cursor.execute(f"DROP TABLE {staging}")
        conn.commit()
        conn.close()
    return results
