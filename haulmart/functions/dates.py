"""Date and timestamp parsing for typed spreadsheet values.

Dates arrive as ISO text, ISO text with a time, spreadsheet serial day numbers
held as text, or junk. Parsing never fails a job: anything that is not a real
calendar date becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day zero of the 1900 spreadsheet date system as used by the serial numbers
# (serial 1 is 1899-12-31, serial 45292 is 2024-01-01).
EXCEL_EPOCH_1900 = "1899-12-30"
# Day zero of the 1904 date system.
EXCEL_EPOCH_1904 = "1904-01-01"

# Shapes accepted before Spark's own cast validates the calendar values.
_ISO_DATE_WITH_OPTIONAL_TIME = r"^\d{4}-\d{2}-\d{2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?$"
_ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d+)?)?$"
_SERIAL = r"^\d{1,5}$"
# Whitespace removed around typed values: space, tab, line feed, vertical tab,
# form feed, carriage return.
_WHITESPACE = " \t\n\x0b\f\r"


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def strip_whitespace(column: Column | str) -> Column:
    """Remove surrounding whitespace (spaces, tabs, line breaks)."""
    return F.btrim(_col(column), F.lit(_WHITESPACE))


def excel_serial_to_date(days: Column, epoch: str = EXCEL_EPOCH_1900) -> Column:
    """Date of a spreadsheet serial day number."""
    return F.date_add(F.lit(epoch).cast("date"), days.cast("int"))


def parse_date_text(column: Column | str, epoch: str = EXCEL_EPOCH_1900) -> Column:
    """Calendar date of typed text.

    'YYYY-MM-DD', optionally followed by a space or 'T' and a time, gives that
    date if it exists; 1 to 5 digits are a serial day number; everything else
    (blank, 'TBC', 'DD/MM/YYYY', impossible dates) is NULL. One pattern test
    picks the form; ``try_cast`` checks that the date exists.
    """
    text = strip_whitespace(column)
    return (
        F.when(text.rlike(_ISO_DATE_WITH_OPTIONAL_TIME), F.substring(text, 1, 10).try_cast("date"))
        .when(text.rlike(_SERIAL), excel_serial_to_date(text, epoch))
        .otherwise(F.lit(None).cast("date"))
    )


def parse_timestamp_text(column: Column | str) -> Column:
    """Timestamp of typed text.

    'YYYY-MM-DD HH:MM:SS' or with a 'T', optionally with fractional seconds
    (kept to the microsecond), gives that instant in the session time zone;
    'YYYY-MM-DD' alone gives midnight. Anything else, impossible dates and
    times included, is NULL.
    """
    text = strip_whitespace(column)
    return F.when(text.rlike(_ISO_TIMESTAMP), text.try_cast("timestamp")).otherwise(
        F.lit(None).cast("timestamp")
    )


def nanos_to_timestamp(column: Column | str) -> Column:
    """Timestamp of a count of nanoseconds since the epoch.

    Parquet files written by pandas store timestamps in nanoseconds; Spark reads
    them as BIGINT when ``spark.sql.legacy.parquet.nanosAsLong`` is on. The
    division is done in integers, flooring, so no precision is lost.
    """
    nanos = _col(column).cast("long")
    return F.timestamp_micros(F.call_function("div", nanos - F.pmod(nanos, F.lit(1000)), F.lit(1000)))
