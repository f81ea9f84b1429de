"""Cleaning operators: raw trips to silver trips.

Each operator is a ``DataFrame -> DataFrame`` step that can be chained with
``DataFrame.transform``. ``clean_trips`` runs them in the pipeline's fixed
order: remove exact repeats, fill the driver, drop negative volumes, normalise
text, parse the date and the sample time. The order matters: repeats are removed
on the raw values, so rows differing only in case or padding both survive.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulmart.functions import normalize_text, parse_date_text, parse_timestamp_text
from haulmart.schema import (
    DRIVER_DEFAULTS,
    NORMALIZED_COLUMNS,
    NUMERIC_COLUMNS,
    REQUIRED_COLUMNS,
    TRIP_COLUMNS,
    VOLUME,
)

VALID_FLAG = "is_valid"
# Slots of the bitmap of repeated hashes: at most 2**20 words of 64 bits are broadcast.
_HASH_SLOTS = 1 << 26


def dedup_exact(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column; NULL equals NULL.

    Runs as a partial hash aggregate before the shuffle, so a group of copies
    collapses on the map side however large it is.
    """
    return df.dropDuplicates()


def split_repeats(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a stored table into (rows that occur once, rows that may have copies).

    A first pass counts the rows by a 64-bit hash. Hashes found more than once are
    marked in a bitmap of fixed size that every executor gets. A hash or slot that
    different rows share only sends more rows to the second part. The table is read
    several times and must give the same rows each time.
    """
    row_hash = F.xxhash64(*df.columns)
    word, bit = F.shiftright("_slot", 6), F.expr("shiftleft(1L, int(_slot & 63))")
    repeated = df.select(row_hash.alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1")
    slots = repeated.select(F.pmod("_hash", F.lit(_HASH_SLOTS)).alias("_slot"))
    marks = slots.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_marks"))
    rows = df.withColumn("_slot", F.pmod(row_hash, F.lit(_HASH_SLOTS))).join(F.broadcast(marks), word == F.col("_word"), "left")
    marked = F.coalesce(F.col("_marks").bitwiseAND(bit) != 0, F.lit(False))
    return rows.where(~marked).select(*df.columns), rows.where(marked).select(*df.columns)


def dedup_stored(df: DataFrame) -> DataFrame:
    """``dedup_exact`` for a stored table: only rows that may have copies are shuffled whole."""
    once, repeated = split_repeats(df)
    return once.unionAll(dedup_exact(repeated))


def fill_defaults(df: DataFrame, defaults: Mapping[str, object] = DRIVER_DEFAULTS) -> DataFrame:
    """Replace NULL in the given columns by a default; empty strings stay."""
    present = {c: v for c, v in defaults.items() if c in df.columns}
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in present.items()})


def valid_volume(volume: str = VOLUME) -> Column:
    """True unless the volume is below zero; NULL and zero volumes are valid."""
    return ~F.coalesce(F.col(volume) < 0, F.lit(False))


def flag_validity(df: DataFrame, volume: str = VOLUME, flag: str = VALID_FLAG) -> DataFrame:
    """Add a never-NULL boolean flag, false only for a negative volume."""
    return df.withColumn(flag, valid_volume(volume))


def split_rejects(df: DataFrame, flag: str = VALID_FLAG) -> tuple[DataFrame, DataFrame]:
    """Split a flagged frame into (valid rows, rejected rows), both without the flag."""
    valid = df.where(F.col(flag)).drop(flag)
    rejected = df.where(~F.col(flag)).drop(flag)
    return valid, rejected


def normalize_strings(df: DataFrame, columns: Iterable[str] = NORMALIZED_COLUMNS) -> DataFrame:
    """Trim U+0020 spaces and upper-case the descriptive text columns."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: normalize_text(c) for c in present})


def as_date(df: DataFrame, column: str = "operation_date", keep_text_as: str | None = None) -> DataFrame:
    """Parse a typed date column in place; optionally keep the raw text."""
    out = df.withColumn(keep_text_as, F.col(column)) if keep_text_as else df
    source = F.col(column)
    parsed = _date_of(source, df.schema[column].dataType)
    return out.withColumn(column, parsed)


def as_timestamp(df: DataFrame, column: str = "sample_updated_at", keep_text_as: str | None = None) -> DataFrame:
    """Parse a typed timestamp column in place; optionally keep the raw text."""
    out = df.withColumn(keep_text_as, F.col(column)) if keep_text_as else df
    source = F.col(column)
    parsed = _timestamp_of(source, df.schema[column].dataType)
    return out.withColumn(column, parsed)


def _date_of(column: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.DateType):
        return column
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return column.cast("date")
    return parse_date_text(column.cast("string"))


def _timestamp_of(column: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.TimestampType):
        return column
    if isinstance(data_type, (T.TimestampNTZType, T.DateType)):
        return column.cast("timestamp")
    return parse_timestamp_text(column.cast("string"))


def restore_missing_columns(
    df: DataFrame,
    columns: Sequence[str] = TRIP_COLUMNS,
    required: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Add trip columns that a snapshot lacks as typed NULL columns.

    An export whose optional column is empty throughout loses that column when
    empty columns are dropped. A missing required column is an error, because no
    mart can be keyed or measured without it.
    """
    missing_required = [c for c in required if c not in df.columns]
    if missing_required:
        raise ValueError(f"trip snapshot lacks required columns: {missing_required}")
    additions = {
        c: F.lit(None).cast("double" if c in NUMERIC_COLUMNS else "string")
        for c in columns
        if c not in df.columns
    }
    return df.withColumns(additions) if additions else df


def _trip_frame(df: DataFrame) -> DataFrame:
    """Trip columns first, in sheet order, then any extra columns."""
    base = restore_missing_columns(df)
    extras = [c for c in base.columns if c not in TRIP_COLUMNS]
    return base.select(*TRIP_COLUMNS, *extras)


def clean_trips(df: DataFrame) -> DataFrame:
    """Silver trips: the cleaning chain in its fixed order.

    The order is: remove exact repeats, fill the driver, drop negative volumes,
    normalise text, parse the date and the sample time. The volume rule looks
    only at a column that is part of the repeat-removal key and that filling
    does not touch, so it is applied first: the same rows survive, and only the
    kept rows are shuffled for repeat removal. Extra columns pass through and
    take part in repeat removal; missing optional trip columns are restored as
    NULL first.
    """
    return _cleaned(kept_raw_trips(df))


def clean_stored_trips(df: DataFrame) -> DataFrame:
    """``clean_trips`` for a stored table, which it reads several times to shuffle far less (see ``dedup_stored``)."""
    return _cleaned(kept_stored_trips(df))


def _cleaned(distinct: DataFrame) -> DataFrame:
    return as_timestamp(as_date(normalize_strings(fill_defaults(distinct))))


def kept_raw_trips(df: DataFrame) -> DataFrame:
    """Distinct raw rows that pass the volume rule, values not yet cleaned."""
    return dedup_exact(_trip_frame(df).where(valid_volume()))


def kept_stored_trips(df: DataFrame) -> DataFrame:
    """``kept_raw_trips`` for a stored table."""
    return dedup_stored(_trip_frame(df).where(valid_volume()))


def rejected_trips(df: DataFrame) -> DataFrame:
    """Rows a cleaning run rejects: deduplicated, driver filled, negative volume.

    Only negative-volume rows are shuffled for their repeat removal. Two
    rejected rows that become equal after the fill both stay.
    """
    return fill_defaults(dedup_exact(_trip_frame(df).where(~valid_volume())))


def drop_blank_rows(df: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Drop rows in which every value column is NULL; a space counts as a value."""
    return df.dropna(how="all", subset=list(value_columns))


def column_fill_report(df: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """One row per column: its non-NULL count over all rows and whether it is kept.

    A single aggregate over the whole frame, so the decision depends on all
    input files together, not on one file.
    """
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in value_columns])
    stacked = counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("non_null"))
                    for c in value_columns
                ]
            )
        ).alias("c")
    ).select("c.column_name", "c.non_null")
    return stacked.select("column_name", (F.col("non_null") > 0).alias("kept"), "non_null")


def drop_empty_columns(df: DataFrame, value_columns: Sequence[str]) -> DataFrame:
    """Drop the value columns that are NULL in every row.

    The decision needs one aggregate action; its result has one number per
    column, so only those counts reach the Spark driver.
    """
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in value_columns]).first()
    empty = [c for c in value_columns if counts[c] == 0]
    return df.drop(*empty)
