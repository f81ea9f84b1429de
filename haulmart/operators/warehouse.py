"""Warehouse contracts: typing, constraint checks and keyed upsert of the marts.

Each warehouse table has a fixed layout with a primary key. ``conform`` coerces a
mart to that layout and keeps only rows that break no constraint;
``violations`` reports, as a DataFrame, every row that would break one, so all
marts can be validated before the first write. ``upsert`` merges a conformed
mart into the current table by key: new keys are inserted, matched keys get the
listed columns replaced (an incoming NULL included), nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulmart.functions import key_text
from haulmart.operators.marts import MARTS

DECIMAL_LIMIT = 99_999_999.99  # largest absolute value of DECIMAL(10,2)
INT_MIN, INT_MAX = -(2**31), 2**31 - 1
BIGINT_LIMIT = 9.2233720368547758e18


@dataclass(frozen=True)
class ColumnRule:
    """Warehouse type of one column.

    kind: 'date', 'text' (with width), 'decimal' (10,2, rounded half away from
    zero), 'int' (32-bit count) or 'whole' (rounded to a whole number, BIGINT).
    """

    name: str
    kind: str
    width: int | None = None


@dataclass(frozen=True)
class TableContract:
    table: str
    mart: str
    columns: tuple[ColumnRule, ...]
    key: tuple[str, ...]
    update_columns: tuple[str, ...]

    @property
    def column_names(self) -> tuple[str, ...]:
        return tuple(c.name for c in self.columns)


def _measures(*pairs: tuple[str, str]) -> tuple[ColumnRule, ...]:
    return tuple(ColumnRule(name, kind) for name, kind in pairs)


CONTRACTS: Mapping[str, TableContract] = {
    c.mart: c
    for c in (
        TableContract(
            "gold_shift_production",
            "shift_production",
            (
                ColumnRule("operation_date", "date"),
                ColumnRule("work_shift", "text", 50),
                ColumnRule("material_group", "text", 100),
            )
            + _measures(
                ("total_volume_bcm", "decimal"),
                ("total_trips", "int"),
                ("avg_volume_per_trip", "decimal"),
                ("total_distance_m", "decimal"),
            ),
            ("operation_date", "work_shift", "material_group"),
            ("total_volume_bcm", "total_trips", "avg_volume_per_trip", "total_distance_m"),
        ),
        TableContract(
            "gold_daily_production",
            "daily_production",
            (
                ColumnRule("operation_date", "date"),
                ColumnRule("material_group", "text", 100),
            )
            + _measures(
                ("total_volume_bcm", "decimal"),
                ("total_trips", "int"),
                ("avg_volume_per_trip", "decimal"),
                ("total_distance_m", "decimal"),
            ),
            ("operation_date", "material_group"),
            ("total_volume_bcm", "total_trips", "avg_volume_per_trip", "total_distance_m"),
        ),
        TableContract(
            "gold_equipment_performance",
            "equipment_performance",
            (
                ColumnRule("operation_date", "date"),
                ColumnRule("excavator_code", "text", 50),
                ColumnRule("excavator_model", "text", 100),
            )
            + _measures(
                ("total_volume_bcm", "decimal"),
                ("total_trips", "int"),
                ("avg_volume_per_trip", "decimal"),
                ("total_trucks_used", "int"),
            ),
            ("operation_date", "excavator_code"),
            ("total_volume_bcm", "total_trips", "avg_volume_per_trip", "total_trucks_used"),
        ),
        TableContract(
            "gold_route_summary",
            "route_summary",
            (
                ColumnRule("operation_date", "date"),
                ColumnRule("loading_area", "text", 50),
                ColumnRule("dumping_area", "text", 50),
                ColumnRule("material_group", "text", 50),
            )
            + _measures(
                ("total_volume_bcm", "decimal"),
                ("total_trips", "int"),
                ("avg_hauling_distance_m", "decimal"),
                ("total_distance_m", "whole"),
            ),
            ("operation_date", "loading_area", "dumping_area", "material_group"),
            ("total_volume_bcm", "total_trips", "avg_hauling_distance_m", "total_distance_m"),
        ),
        TableContract(
            "gold_supervisor_performance",
            "supervisor_performance",
            (
                ColumnRule("operation_date", "date"),
                ColumnRule("supervisor_name", "text", 100),
            )
            + _measures(
                ("total_volume_bcm", "decimal"),
                ("total_trips", "int"),
                ("total_excavators", "int"),
                ("total_trucks", "int"),
            ),
            ("operation_date", "supervisor_name"),
            ("total_volume_bcm", "total_trips", "total_excavators", "total_trucks"),
        ),
    )
}

CONTRACTS_BY_TABLE: Mapping[str, TableContract] = {c.table: c for c in CONTRACTS.values()}


def _typed(rule: ColumnRule) -> Column:
    c = F.col(rule.name)
    if rule.kind == "decimal":
        return F.round(c.cast("double"), 2).cast("decimal(10,2)")
    if rule.kind == "int":
        return c.cast("int")
    if rule.kind == "whole":
        return F.round(c.cast("double"), 0).cast("bigint")
    if rule.kind == "date":
        return c.cast("date")
    return c.cast("string")


def _out_of_range(rule: ColumnRule) -> Column | None:
    c = F.col(rule.name)
    if rule.kind == "decimal":
        d = c.cast("double")
        return F.isnan(d) | (F.abs(F.round(d, 2)) > F.lit(DECIMAL_LIMIT))
    if rule.kind == "whole":
        d = c.cast("double")
        return F.isnan(d) | (F.abs(F.round(d, 0)) >= F.lit(BIGINT_LIMIT))
    if rule.kind == "int":
        return (c < F.lit(INT_MIN)) | (c > F.lit(INT_MAX))
    return None


def _checks(contract: TableContract) -> list[tuple[str, str | None, Column]]:
    """(rule, column_name, condition) for every row-level constraint."""
    checks: list[tuple[str, str | None, Column]] = []
    for k in contract.key:
        checks.append(("null_key", k, F.col(k).isNull()))
    for rule in contract.columns:
        if rule.kind == "text" and rule.width is not None:
            checks.append(("too_long", rule.name, F.length(F.col(rule.name)) > F.lit(rule.width)))
        out = _out_of_range(rule)
        if out is not None:
            checks.append(("out_of_range", rule.name, out))
    return checks


DUPLICATE_FLAG = "_key_rows"


def _with_key_count(df: DataFrame, contract: TableContract, key_unique: bool = False) -> DataFrame:
    """Attach how many rows share each table key (NULLs compared as equal).

    A window over the key: the mart is already aggregated, so this exchange is
    over at most one row per mart group. When the caller knows the key is
    unique (a mart grouped by exactly the table key), the count is 1 and no
    exchange is needed.
    """
    if key_unique:
        return df.withColumn(DUPLICATE_FLAG, F.lit(1).cast("long"))
    w = Window.partitionBy(*contract.key)
    return df.withColumn(DUPLICATE_FLAG, F.count(F.lit(1)).over(w))


def grouped_by_table_key(mart_name: str) -> bool:
    """Whether the named mart is grouped by exactly its table's key, so that
    every table key occurs once in it."""
    return set(MARTS[mart_name].keys) == set(CONTRACTS[mart_name].key)


def violations(mart: DataFrame, contract: TableContract, key_unique: bool = False) -> DataFrame:
    """Every (table_name, rule, column_name, operation_date, key_text) broken by the mart."""
    flagged = _with_key_count(mart, contract, key_unique)
    entries = [
        F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).cast("string").alias("column_name")))
        for rule, col, cond in _checks(contract)
    ]
    entries.append(
        F.when(
            F.col(DUPLICATE_FLAG) > 1,
            F.struct(F.lit("duplicate_key").alias("rule"), F.lit(None).cast("string").alias("column_name")),
        )
    )
    rest_of_key = [k for k in contract.key if k != "operation_date"]
    return (
        flagged.select(
            F.lit(contract.table).alias("table_name"),
            F.col("operation_date").cast("date").alias("operation_date"),
            key_text(rest_of_key).alias("key_text"),
            F.filter(F.array(*entries), lambda e: e.isNotNull()).alias("broken"),
        )
        .where(F.size("broken") > 0)
        .select("table_name", F.explode("broken").alias("v"), "operation_date", "key_text")
        .select("table_name", "v.rule", "v.column_name", "operation_date", "key_text")
        .distinct()
    )


def all_violations(marts: Mapping[str, DataFrame]) -> DataFrame:
    """Violations of every given mart (as built by ``build_mart``) against its
    table, in one frame."""
    parts = [violations(df, CONTRACTS[name], grouped_by_table_key(name)) for name, df in marts.items()]
    return reduce(DataFrame.unionByName, parts)


def passes(contract: TableContract) -> Column:
    """True for a row that breaks no constraint, including the key's uniqueness."""
    broken = [cond for _, _, cond in _checks(contract)] + [F.col(DUPLICATE_FLAG) > 1]
    return ~reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in broken])


def conform(mart: DataFrame, contract: TableContract, key_unique: bool = False) -> DataFrame:
    """Rows of the mart that break no constraint, in the table's types and order.

    ``key_unique`` skips the repeat check of the table key when the caller
    knows each key occurs once (see ``grouped_by_table_key``).
    """
    flagged = _with_key_count(mart, contract, key_unique)
    return flagged.where(passes(contract)).select(
        *[_typed(rule).alias(rule.name) for rule in contract.columns]
    )


def quarantined(mart: DataFrame, contract: TableContract, key_unique: bool = False) -> DataFrame:
    """Mart rows left out by ``conform``."""
    flagged = _with_key_count(mart, contract, key_unique)
    return flagged.where(~passes(contract)).drop(DUPLICATE_FLAG)


_IN_TARGET = "_in_target"
_IN_SOURCE = "_in_source"


def _marked_outer_join(
    target: DataFrame, source: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    t = target.withColumn(_IN_TARGET, F.lit(True)).alias("t")
    s = source.withColumn(_IN_SOURCE, F.lit(True)).alias("s")
    if null_safe:
        parts = [F.col(f"t.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    else:
        parts = [F.col(f"t.{k}") == F.col(f"s.{k}") for k in keys]
    return t.join(s, reduce(lambda a, b: a & b, parts), "full_outer")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Keyed merge of ``source`` into ``target``; returns the new table.

    Key only in target: unchanged. Key only in source: the source row. Key in
    both: ``update_columns`` from the source, a NULL included; every other
    column keeps the target's value. Nothing is deleted, so applying the same
    source twice equals once, and an empty source changes nothing. The choice
    is made by presence markers, never by ``coalesce`` of values. Warehouse
    keys are never NULL; with ``null_safe`` keys match NULL to NULL, for marts
    whose keys may be NULL.
    """
    columns = target.columns
    joined = _marked_outer_join(target, source.select(*columns), keys, null_safe)
    in_source = F.col(f"s.{_IN_SOURCE}").isNotNull()
    in_target = F.col(f"t.{_IN_TARGET}").isNotNull()
    out = []
    for c in columns:
        if c in keys:
            value = F.when(in_target, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}"))
        elif c in update_columns:
            value = F.when(in_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))
        else:
            value = F.when(in_target, F.col(f"t.{c}")).otherwise(F.col(f"s.{c}"))
        out.append(value.alias(c))
    return joined.select(*out)


def change_preview(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    compare_columns: Sequence[str],
) -> DataFrame:
    """What an upsert would do per key: insert, keep, update or unchanged."""
    joined = _marked_outer_join(target, source, keys)
    in_source = F.col(f"s.{_IN_SOURCE}").isNotNull()
    in_target = F.col(f"t.{_IN_TARGET}").isNotNull()
    differs = reduce(
        lambda a, b: a | b,
        [~F.col(f"t.{c}").eqNullSafe(F.col(f"s.{c}")) for c in compare_columns],
    )
    change = (
        F.when(in_source & ~in_target, "insert")
        .when(in_target & ~in_source, "keep")
        .when(differs, "update")
        .otherwise("unchanged")
    )
    key_cols = [F.coalesce(F.col(f"t.{k}"), F.col(f"s.{k}")).alias(k) for k in keys]
    return joined.select(*key_cols, change.alias("change"))
