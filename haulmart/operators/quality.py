"""Data-quality reports over raw and silver trips.

All reports are grouped aggregates with partial (map-side) aggregation, so a
group of copies holding a large share of the rows is combined before it is
shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulmart.functions import parse_date_text


def repeated_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct rows occurring at least twice, with their number of copies.

    NULL equals NULL. The sum of (copies - 1) is the number of rows that exact
    repeat removal drops.
    """
    cols = list(columns or df.columns)
    return (
        df.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def date_parse_failures(df: DataFrame, column: str = "operation_date") -> DataFrame:
    """Raw date texts that do not parse, with the number of rows carrying each."""
    return (
        df.where(parse_date_text(F.col(column)).isNull())
        .groupBy(F.col(column).alias(f"{column}_text"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def model_conflicts(silver: DataFrame) -> DataFrame:
    """Excavator-days reported with two or more models (NULL counts as one).

    These keys break the two-column key of the equipment warehouse table.
    """
    return (
        silver.groupBy("operation_date", "excavator_code", "excavator_model")
        .agg(F.lit(1).alias("_one"))
        .groupBy("operation_date", "excavator_code")
        .agg(
            F.array_sort(F.collect_list("excavator_model")).alias("models"),
            F.count(F.lit(1)).alias("model_count"),
        )
        .where(F.col("model_count") > 1)
    )


def reconcile(silver: DataFrame, marts: Mapping[str, DataFrame]) -> DataFrame:
    """One row per mart: trips and volume of the mart against silver.

    ``matches`` is true when the trip total equals the silver row count and the
    volumes agree within 1e-9 relative. The silver totals are one aggregate
    row, computed first and applied to each mart's row as constants.
    """
    base = silver.agg(
        F.count(F.lit(1)).alias("silver_rows"),
        F.sum("production_volume_bcm").alias("silver_volume"),
    ).first()
    parts = [
        df.agg(
            F.lit(name).alias("mart"),
            F.coalesce(F.sum("total_trips"), F.lit(0)).cast("long").alias("mart_trips"),
            F.sum("total_volume_bcm").cast("double").alias("mart_volume"),
        )
        for name, df in marts.items()
    ]
    per_mart = reduce(DataFrame.unionByName, parts).withColumns(
        {
            "silver_rows": F.lit(base["silver_rows"]).cast("long"),
            "silver_volume": F.lit(base["silver_volume"]).cast("double"),
        }
    )
    volume_close = F.coalesce(
        F.abs(F.col("mart_volume") - F.col("silver_volume"))
        <= F.lit(1e-9) * F.greatest(F.abs("silver_volume"), F.abs("mart_volume")),
        F.col("mart_volume").isNull() & F.col("silver_volume").isNull(),
    )
    return per_mart.select(
        "mart",
        "silver_rows",
        "mart_trips",
        "silver_volume",
        "mart_volume",
        ((F.col("mart_trips") == F.col("silver_rows")) & volume_close).alias("matches"),
    )


def model_history(silver: DataFrame) -> DataFrame:
    """First and last operation date and trips of each (excavator, model) pair.

    Shows when a model spelling appeared and stopped, which tells which model the
    warehouse should keep for an excavator.
    """
    return silver.groupBy("excavator_code", "excavator_model").agg(
        F.min("operation_date").alias("first_date"),
        F.max("operation_date").alias("last_date"),
        F.count(F.lit(1)).alias("trips"),
    )
