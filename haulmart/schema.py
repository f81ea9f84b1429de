"""Trip record layout shared by every stage.

The column names are the data contract of the haulage pipeline: raw exports,
bronze, silver, the marts and the warehouse tables all use them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 columns of a trip sheet, in sheet order.
TRIP_COLUMNS: tuple[str, ...] = (
    "operation_date",
    "work_shift",
    "material_code",
    "material_group",
    "loading_area",
    "dumping_area",
    "production_activity",
    "sampling_status",
    "truck_category",
    "supervisor_name",
    "driver_name",
    "excavator_code",
    "excavator_model",
    "truck_code",
    "production_volume_bcm",
    "hauling_distance_m",
    "sample_updated_at",
    "remarks",
)

NUMERIC_COLUMNS: tuple[str, ...] = ("production_volume_bcm", "hauling_distance_m")

# Descriptive text columns that cleaning trims and upper-cases. Driver, codes and
# model are left as typed, so 'dt-000101' and 'DT-000101' stay two trucks.
NORMALIZED_COLUMNS: tuple[str, ...] = (
    "work_shift",
    "material_code",
    "material_group",
    "loading_area",
    "dumping_area",
    "production_activity",
    "sampling_status",
    "truck_category",
    "supervisor_name",
)

# Columns a run cannot do without: every mart is keyed by the date and measures
# the volume, so their absence is an error rather than a NULL column.
REQUIRED_COLUMNS: tuple[str, ...] = ("operation_date", "production_volume_bcm")

# Optional trailing column some exports carry after the trip columns.
CHECKER_COLUMN = "checker"

VOLUME = "production_volume_bcm"
DISTANCE = "hauling_distance_m"
DRIVER_DEFAULTS = {"driver_name": "UNKNOWN"}

RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField(c, T.DoubleType() if c in NUMERIC_COLUMNS else T.StringType(), True)
        for c in TRIP_COLUMNS
    ]
)


def _silver_type(name: str) -> T.DataType:
    if name == "operation_date":
        return T.DateType()
    if name == "sample_updated_at":
        return T.TimestampType()
    if name in NUMERIC_COLUMNS:
        return T.DoubleType()
    return T.StringType()


SILVER_TRIP_SCHEMA = T.StructType(
    [T.StructField(c, _silver_type(c), True) for c in TRIP_COLUMNS]
)

# Value columns of a decoded workbook row: the trip columns plus the checker.
WORKBOOK_VALUE_COLUMNS: tuple[str, ...] = TRIP_COLUMNS + (CHECKER_COLUMN,)

WORKBOOK_ROW_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("sheet_row", T.IntegerType(), False),
    ]
    + [
        T.StructField(c, T.DoubleType() if c in NUMERIC_COLUMNS else T.StringType(), True)
        for c in WORKBOOK_VALUE_COLUMNS
    ]
)
