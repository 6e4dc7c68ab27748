"""Normalisation of dirty review fields: rating, moderation label and date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_DATE = dt.datetime(2020, 1, 1)

# Label spellings after trimming and upper-casing: 1 marks a fake review, 0 a genuine one.
FAKE_LABELS = ["CG", "FAKE", "1", "1.0", "TRUE"]
GENUINE_LABELS = ["OR", "GENUINE", "REAL", "0", "0.0", "FALSE"]

# A number as Python's float() would read it: decimal, exponent, inf, nan.
_NUMBER = r"^[+-]?((\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity|nan))$"
_EDGE_WS = r"(?U)^[\s\x{1c}-\x{1f}]+|[\s\x{1c}-\x{1f}]+$"
# Seconds since 1970 for 2100-01-01: later epoch values are treated as invalid dates.
_EPOCH_END = 4102444800


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` only removes spaces)."""
    return F.regexp_replace(col, _EDGE_WS, "")


def parse_number(col: Column) -> Column:
    """A string read as a double, NULL when it is not a number. NaN stays NaN."""
    s = strip_ws(col.cast("string"))
    return F.when(s.rlike(_NUMBER), s.try_cast("double"))


def normalize_rating(col: Column, data_type: T.DataType | None = None, default: float = 3.0) -> Column:
    """Rating as a double in [1, 5]; missing, NaN or unparseable values become ``default``."""
    if isinstance(data_type, T.NumericType):
        value = col.cast("double")
    else:
        value = parse_number(col)
    value = F.when(F.isnan(value), F.lit(None)).otherwise(value)
    value = F.coalesce(value, F.lit(default))
    return F.least(F.greatest(value, F.lit(1.0)), F.lit(5.0))


def normalize_label(col: Column) -> Column:
    """1 for a fake label, 0 for a genuine one, -1 for anything else or NULL."""
    s = F.upper(strip_ws(col.cast("string")))
    return (
        F.when(s.isin(FAKE_LABELS), 1).when(s.isin(GENUINE_LABELS), 0).otherwise(-1).cast("int")
    )


def epoch_seconds_to_ntz(seconds: Column) -> Column:
    """timestamp_ntz for seconds since 1970-01-01 00:00:00, independent of the session zone."""
    return F.timestamp_add("SECOND", seconds.cast("long"), F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"))


# Text date layouts tried in order for string date columns.
DATE_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd", "MM d, yyyy", "dd/MM/yyyy"]


def normalize_date(
    col: Column,
    data_type: T.DataType | None,
    default: dt.datetime | None = DEFAULT_DATE,
) -> Column:
    """Review date as timestamp_ntz.

    Numbers are seconds since 1970; timestamps and dates are kept; strings are tried
    against ``DATE_FORMATS`` and as epoch seconds. Values outside the years 1970-2099,
    missing or unparseable ones become ``default`` (which may be None).
    """
    if isinstance(data_type, T.NumericType):
        secs = col.cast("double")
        parsed = F.when(
            (secs >= 0) & (secs < _EPOCH_END) & ~F.isnan(secs), epoch_seconds_to_ntz(F.floor(secs))
        )
    elif isinstance(data_type, (T.TimestampType, T.TimestampNTZType, T.DateType)):
        parsed = col.cast("timestamp_ntz")
    else:
        s = strip_ws(col.cast("string"))
        candidates = [F.try_to_timestamp(s, F.lit(fmt)).cast("timestamp_ntz") for fmt in DATE_FORMATS]
        secs = parse_number(s)
        candidates.append(
            F.when((secs >= 0) & (secs < _EPOCH_END) & ~F.isnan(secs), epoch_seconds_to_ntz(F.floor(secs)))
        )
        parsed = F.coalesce(*candidates)
    in_range = (F.year(parsed) >= 1970) & (F.year(parsed) <= 2099)
    fallback = F.lit(default).cast("timestamp_ntz") if default is not None else F.lit(None).cast("timestamp_ntz")
    return F.when(in_range, parsed).otherwise(fallback)
