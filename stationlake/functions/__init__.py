"""Column expressions shared by the operators."""

from stationlake.functions.cleaning import (
    clean_double_text,
    clean_int_text,
    is_missing,
    null_marker,
    parse_date,
    parse_double,
    parse_int,
)
from stationlake.functions.geo import haversine_km, unit_vector
from stationlake.functions.moments import STAT_COLUMNS, five_statistics
from stationlake.functions.text import ASCII_BLANKS, contains_any, decode_bytes, trim_ascii

__all__ = [
    "ASCII_BLANKS", "STAT_COLUMNS", "clean_double_text", "clean_int_text", "contains_any",
    "decode_bytes", "five_statistics", "haversine_km", "is_missing", "null_marker",
    "parse_date", "parse_double", "parse_int", "trim_ascii", "unit_vector",
]
