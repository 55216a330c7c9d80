"""Parsing of geometry text, trip times and padded category text.

All parsers are regular expressions plus casts, evaluated on the executors
as native Spark expressions.  A value either matches the full grammar or is
rejected; no cast is attempted on text that failed the grammar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One number of a geometry text: a signed decimal literal, NaN or Infinity.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+|NaN|Infinity)"

#: A trip point: ``(x,y)`` with blanks allowed around the parentheses and numbers.
PAREN_POINT = rf"^\s*\(\s*({NUMBER})\s*,\s*({NUMBER})\s*\)\s*$"

#: A bare point: ``x,y`` with blanks allowed around each number.
BARE_POINT = rf"^\s*({NUMBER})\s*,\s*({NUMBER})\s*$"

#: A rectangle: ``x1,y1,x2,y2``, two opposite corners in any order.
RECTANGLE = rf"^\s*({NUMBER})\s*,\s*({NUMBER})\s*,\s*({NUMBER})\s*,\s*({NUMBER})\s*$"

#: Trip timestamps are written exactly like 2031-01-05 13:04:59 (24-hour clock).
TRIP_TIME = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"


def is_blank(text: Column) -> Column:
    """True for null text or text made only of white space."""
    return text.isNull() | text.rlike(r"^\s*$")


def numbers(text: Column, strip: str = r"[\s()]") -> Column:
    """The comma-separated numbers of ``text`` as strings, after removing blanks and parentheses.

    Only meaningful once ``text`` matched its full grammar; one regex
    replacement and one split serve every number of the text.
    """
    return F.split(F.regexp_replace(text, strip, ""), ",")


def nth_number(parts: Column, i: int) -> Column:
    """The i-th number (from 0) of ``numbers(...)`` as a double; null when absent."""
    return F.get(parts, i).try_cast("double")


def doubles(text: Column, strip: str = r"[\s()]") -> Column:
    """All numbers of ``text`` as an array of doubles; null where a part is no number."""
    return F.transform(numbers(text, strip), lambda part: part.try_cast("double"))


def with_parsed(df: DataFrame, **columns: Column) -> DataFrame:
    """Add costly columns that are computed once per row.

    They come from a generator of one row.  Filters on them stay above it,
    while a filter on ordinary computed columns repeats their expressions.
    """
    return df.select("*", F.inline(F.array(F.struct(*[value.alias(name) for name, value in columns.items()]))))


def number_group(text: Column, pattern: str, group: int) -> Column:
    """Number ``group`` (from 1) of ``text`` as a double when it matches ``pattern``, else null."""
    return F.when(text.rlike(pattern), nth_number(numbers(text), group - 1))


def is_finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


#: Pattern of the trip timestamps for Spark's datetime parser.
TRIP_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def is_trip_time(text: Column) -> Column:
    """True when text is written exactly yyyy-MM-dd HH:mm:ss and names a real instant."""
    return text.rlike(TRIP_TIME) & F.try_to_timestamp(text, F.lit(TRIP_TIME_FORMAT)).isNotNull()


def trip_time_value(text: Column) -> Column:
    """The timestamp (no time zone) of a text already known to pass ``is_trip_time``."""
    return F.to_timestamp_ntz(text, F.lit(TRIP_TIME_FORMAT))


def parse_time(text: Column) -> Column:
    """Timestamp without time zone for text written exactly ``yyyy-MM-dd HH:mm:ss``, else null."""
    return F.when(is_trip_time(text), trip_time_value(text))


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space (blanks and tabs)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
