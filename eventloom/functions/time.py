"""Event-time expressions.

Operators work on epoch microseconds (``BIGINT``) internally: band tests and
gap tests are then plain integer arithmetic inside whole-stage codegen, and
zone-less ``TIMESTAMP_NTZ`` inputs are read as UTC regardless of the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_micros(df: DataFrame, col: str) -> Column:
    """Epoch microseconds of a TIMESTAMP or TIMESTAMP_NTZ column (NTZ read as UTC)."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.TimestampNTZType):
        return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{col}`)")
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(F.col(col))
    if isinstance(dtype, T.DateType):
        return F.unix_micros(F.to_timestamp(F.col(col)))
    raise TypeError(f"{col} is {dtype.simpleString()}, not a timestamp")


def as_timestamp(micros: Column | str) -> Column:
    """TIMESTAMP (an instant) from epoch microseconds."""
    return F.timestamp_micros(F.col(micros) if isinstance(micros, str) else micros)


def utc_day(micros: Column | str) -> Column:
    """UTC day number (days since 1970-01-01) of epoch microseconds."""
    c = F.col(micros) if isinstance(micros, str) else micros
    return F.floor(c / F.lit(MICROS_PER_DAY)).cast("bigint")

