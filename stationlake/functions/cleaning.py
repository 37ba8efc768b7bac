"""Typed parsing of delivered text fields, and missing-marker handling for stored values.

All parsers are total: text that is not a value of the type gives NULL, whatever the
ANSI setting, so a bad field never fails a job. Callers decide which NULLs make a line bad.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.functions.text import trim_ascii
from stationlake.schemas import DATE_PATTERN, MISSING_MARKER

# Padding allowed around a value: ASCII control characters and the space.
_PAD = "[\\x00-\\x20]*"
# An optionally signed decimal integer, leading zeros allowed, padded.
INTEGER_TEXT = "^" + _PAD + "[+-]?[0-9]+" + _PAD + "$"
# An optionally signed decimal number with a point, optionally with an exponent, padded.
DECIMAL_TEXT = "^" + _PAD + "[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?" + _PAD + "$"
# Eight digits, the only shape a yyyyMMdd date can have.
DATE_TEXT = r"^[0-9]{8}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(text) -> Column:
    """Padded text to INT; NULL for empty text, decimals, junk and 32-bit overflow.

    The pattern admits only digits with padding; Spark's cast itself drops the
    padding, so no separate trim runs per field.
    """
    t = _col(text)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))


def parse_double(text) -> Column:
    """Padded text to DOUBLE; NULL for empty text, decimal commas, NaN and junk."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_date(text, pattern: str = DATE_PATTERN) -> Column:
    """Trimmed yyyyMMdd text to DATE; impossible dates such as 20210229 give NULL."""
    t = trim_ascii(text)
    return F.when(t.rlike(DATE_TEXT), F.try_to_date(t, pattern))


def null_marker(c, marker: int = MISSING_MARKER) -> Column:
    """NULL where a value equals the missing marker (in value, so -999 and -999.0 alike)."""
    col = _col(c)
    return F.when(col != F.lit(marker), col)


def measured(c, marker: int = MISSING_MARKER) -> Column:
    """NULL where a stored double is the missing marker or NaN."""
    col = _col(c)
    return F.when((col != F.lit(marker)) & ~F.isnan(col), col)


def clean_int_text(text, marker: int = MISSING_MARKER, exact_sentinel: bool = False) -> Column:
    """Quality-code field: parse_int, then the missing marker becomes NULL.

    With ``exact_sentinel`` only the untrimmed text equal to the marker is missing,
    so a padded marker survives as a value (the rule of older loaders).
    """
    if exact_sentinel:
        return F.when(_col(text) != F.lit(str(marker)), parse_int(text))
    return null_marker(parse_int(text), marker)


def clean_double_text(text, marker: int = MISSING_MARKER, exact_sentinel: bool = False) -> Column:
    """Measure field: parse_double, then the missing marker becomes NULL (in value,
    so '-999', ' -999' and '-999.0' alike). ``exact_sentinel`` as for integers."""
    if exact_sentinel:
        return F.when(_col(text) != F.lit(str(marker)), parse_double(text))
    return null_marker(parse_double(text), marker)


def is_missing(c, marker: int = MISSING_MARKER) -> Column:
    """True where a stored value is NULL or the missing marker."""
    col = _col(c)
    return col.isNull() | (col == F.lit(marker))


def utc_date(ts) -> Column:
    """Calendar day in UTC of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / F.lit(86400)).cast("int"))
