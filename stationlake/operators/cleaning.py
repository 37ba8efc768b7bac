"""Typed cleaning of whole tables: convert a list of text columns in one projection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.cleaning import clean_double_text, clean_int_text, parse_date
from stationlake.schemas import DATE_PATTERN, MISSING_MARKER


def _convert(df: DataFrame, columns, expr) -> DataFrame:
    cols = set(columns)
    missing = cols - set(df.columns)
    if missing:
        raise ValueError(f"no such columns: {sorted(missing)}")
    return df.select(*[expr(c).alias(c) if c in cols else F.col(c) for c in df.columns])


def clean_int_columns(df: DataFrame, columns, sentinel: int = MISSING_MARKER,
                      exact_sentinel: bool = False) -> DataFrame:
    """Text columns to INT: the sentinel, empty text, decimals, junk and overflow give
    NULL. ``exact_sentinel`` applies the sentinel to the untrimmed text only."""
    return _convert(df, columns, lambda c: clean_int_text(c, sentinel, exact_sentinel))


def clean_double_columns(df: DataFrame, columns, sentinel: int = MISSING_MARKER,
                         exact_sentinel: bool = False) -> DataFrame:
    """Text columns to DOUBLE: the sentinel (in value), empty text, decimal commas and
    junk give NULL. ``exact_sentinel`` applies the sentinel to the untrimmed text only."""
    return _convert(df, columns, lambda c: clean_double_text(c, sentinel, exact_sentinel))


def parse_date_columns(df: DataFrame, columns, pattern: str = DATE_PATTERN) -> DataFrame:
    """Text columns to DATE by pattern; impossible dates give NULL, never roll over."""
    return _convert(df, columns, lambda c: parse_date(c, pattern))
