"""Parse dates, times and counts from raw strings.

Input is never trimmed, and invalid values become null. Validation uses regular expressions because
Spark's parsers are too lenient and throw an exception internally for every malformed value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "M/d/yyyy"

_DAYS_OF_EVERY_MONTH = r"(?:0?[1-9]|1[0-2])/(?:0?[1-9]|1\d|2[0-8])"
_DAYS_29_AND_30 = r"(?:0?[13-9]|1[0-2])/(?:29|30)"
_DAY_31 = r"(?:0?[13578]|1[02])/31"
_MULTIPLE_OF_FOUR = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_DAY = rf"0?2/29/(?:\d\d{_MULTIPLE_OF_FOUR}|{_MULTIPLE_OF_FOUR}00)"
_DATE = rf"(?:{_DAYS_OF_EVERY_MONTH}|{_DAYS_29_AND_30}|{_DAY_31})/(?!0000)\d{{4}}|{_LEAP_DAY}"
_TIME = r"(?:[01]?\d|2[0-3]):[0-5]\d"
_INTEGER = r"[+-]?\d++"
_DECIMAL = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

INT_RANGE = (-(2**31), 2**31 - 1)


def _matches(text: Column, pattern: str) -> Column:
    return text.isNotNull() & text.rlike(rf"\A(?:{pattern})\z")


def is_date(text: Column) -> Column:
    """Check whether ``text`` is a valid M/d/yyyy calendar date, with optional zero padding."""
    return _matches(text, _DATE)


def is_time(text: Column) -> Column:
    """Check whether ``text`` is a time from 0:00 to 23:59, with an optionally zero-padded hour."""
    return _matches(text, _TIME)


def is_decimal(text: Column) -> Column:
    """Check whether ``text`` is a decimal number with optional sign, fraction and exponent."""
    return _matches(text, _DECIMAL)


def parse_date(text: Column) -> Column:
    """Parse an M/d/yyyy string as a date."""
    return F.when(is_date(text), F.try_to_date(text, DATE_FORMAT))


def parse_long(text: Column) -> Column:
    """Parse optionally signed digits as a 64-bit integer; null if invalid or out of range."""
    return F.when(_matches(text, _INTEGER), text.try_cast("bigint"))


def parse_int(text: Column) -> Column:
    """Parse optionally signed digits as a 32-bit integer; null if invalid or out of range."""
    return F.when(_matches(text, _INTEGER), text.try_cast("int"))


def extract_month(valid_date: Column) -> Column:
    """Extract the month (1-12) from a string validated by ``is_date``."""
    return F.substring_index(valid_date, "/", 1).try_cast("int")


def extract_year(valid_date: Column) -> Column:
    """Extract the year from a string validated by ``is_date``."""
    return F.substring_index(valid_date, "/", -1).try_cast("int")


def extract_year_month(valid_date: Column) -> Column:
    """Extract the year and month as yyyy-MM from a string validated by ``is_date``."""
    month = F.lpad(F.substring_index(valid_date, "/", 1), 2, "0")
    return F.concat_ws("-", F.substring_index(valid_date, "/", -1), month)


def extract_hour(valid_time: Column) -> Column:
    """Extract the hour (0-23) from a string validated by ``is_time``."""
    return F.substring_index(valid_time, ":", 1).try_cast("int")


def extract_minute(valid_time: Column) -> Column:
    """Extract the minute (0-59) from a string validated by ``is_time``."""
    return F.substring_index(valid_time, ":", -1).try_cast("int")


def fractional_hour(hour: Column, minute: Column) -> Column:
    """Return fractional hours since midnight, e.g. 9.5 for 9:30."""
    return hour + minute / 60
