"""Raw text lines to typed rows: marker filtering, delimited and fixed-width layouts.

Parsing is driven by field lists (``schemas``), so the same operators serve other
layouts. Every parse is a JVM expression; a line that cannot give a row is kept with
a reason instead of failing the job, and callers choose to drop or quarantine it.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.cleaning import (
    clean_double_text,
    clean_int_text,
    parse_date,
    parse_double,
    parse_int,
)
from stationlake.functions.text import contains_any, is_blank, trim_ascii
from stationlake.schemas import (
    CATALOG_LAYOUT,
    CATALOG_MARKERS,
    CATALOG_MIN_LENGTH,
    FIELD_SEPARATOR,
    OBSERVATION_FIELD_COUNT,
    OBSERVATION_HEADER_MARKER,
    observation_fields,
)

# Reasons a delivered observation line gives no row, in the order they are tested.
BLANK = "blank"
TOO_FEW_FIELDS = "too_few_fields"
BAD_SID = "bad_sid"
BAD_DATE = "bad_date"
# Extra reasons for catalogue lines.
SHORT_LINE = "short_line"


def drop_marker_lines(lines: DataFrame, markers: Iterable[str], value: str = "value") -> DataFrame:
    """Drop every line containing any marker, anywhere in the text; blank lines stay."""
    return lines.where(~contains_any(value, list(markers)))


def _fields(value: str = "value") -> Column:
    # limit -1 keeps trailing empty fields, so "a;b;" has three fields
    return F.split(F.col(value), FIELD_SEPARATOR, -1)


def _field(parts: Column, i: int) -> Column:
    return F.get(parts, i)


def _typed_observation(parts: Column, exact_sentinel: bool = False) -> list[Column]:
    cols = []
    for name, pos, kind in observation_fields():
        text = _field(parts, pos)
        if name == "sid":
            cols.append(parse_int(text).alias(name))
        elif kind == "date":
            cols.append(parse_date(text).alias(name))
        elif kind == "int":
            cols.append(clean_int_text(text, exact_sentinel=exact_sentinel).alias(name))
        else:
            cols.append(clean_double_text(text, exact_sentinel=exact_sentinel).alias(name))
    return cols




def observation_line_problem(value: str = "value") -> Column:
    """Why a non-header observation line gives no row (blank, too_few_fields,
    bad_sid, bad_date: the first that applies), or NULL. One expression."""
    parts = _fields(value)
    return (
        F.when(is_blank(value), F.lit(BLANK))
        .when(F.size(parts) < OBSERVATION_FIELD_COUNT, F.lit(TOO_FEW_FIELDS))
        .when(parse_int(_field(parts, 0)).isNull(), F.lit(BAD_SID))
        .when(parse_date(_field(parts, 1)).isNull(), F.lit(BAD_DATE))
    )


def good_observation_line(value: str = "value") -> Column:
    """True for a non-header line that gives an observation row. One expression, for
    use in a projection."""
    return ~F.col(value).contains(OBSERVATION_HEADER_MARKER) & observation_line_problem(value).isNull()


def without_headers(lines: DataFrame, value: str = "value") -> DataFrame:
    """Drop observation header lines (those containing the header marker)."""
    return lines.where(~F.col(value).contains(OBSERVATION_HEADER_MARKER))


def with_full_fields(lines: DataFrame, value: str = "value") -> DataFrame:
    """Keep lines with at least the 18 typed fields (trailing empty fields count)."""
    return lines.where(F.size(_fields(value)) >= OBSERVATION_FIELD_COUNT)


def checked_observation_lines(lines: DataFrame, value: str = "value",
                              exact_sentinel: bool = False) -> DataFrame:
    """Non-header lines, typed, with a ``problem`` column (NULL for good lines).

    The line is split once into a column of fields and every field is parsed once;
    the problem (blank, too_few_fields, bad_sid, bad_date, first that applies) is
    then read off the typed values.
    """
    keep = [c for c in lines.columns if c != value]
    split = without_headers(lines, value).select(*keep, value, _fields(value).alias("__parts"))
    typed = split.select(*keep, value, F.size("__parts").alias("__n"),
                         *_typed_observation(F.col("__parts"), exact_sentinel))
    problem = (
        F.when(is_blank(value), F.lit(BLANK))
        .when(F.col("__n") < OBSERVATION_FIELD_COUNT, F.lit(TOO_FEW_FIELDS))
        .when(F.col("sid").isNull(), F.lit(BAD_SID))
        .when(F.col("date").isNull(), F.lit(BAD_DATE))
    )
    return typed.withColumn("problem", problem).drop("__n")


def fail_on_problem(checked: DataFrame, value: str = "value") -> DataFrame:
    """Stop the job at the first line with a problem, quoting the line and reason.

    The check sits in a filter, so it runs even where later projections would let
    the optimiser prune the parsed columns.
    """
    message = F.concat(F.lit("bad line ("), F.col("problem"), F.lit("): "), F.col(value))
    ok = F.when(F.col("problem").isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean"))
    return checked.where(ok)


def delimited_to_table(lines: DataFrame, keep=("path", "member", "line_no"),
                       value: str = "value", on_error: str = "drop",
                       exact_sentinel: bool = False) -> DataFrame:
    """Good observation lines as typed rows, with the ``keep`` columns first.

    Header lines go; blank lines, lines with fewer than 18 fields and lines whose
    sid or date does not parse give no row (``on_error="drop"``) or fail the job
    naming the line (``on_error="raise"``). ``exact_sentinel`` applies the missing
    marker to the untrimmed text only.
    """
    checked = checked_observation_lines(lines, value, exact_sentinel)
    if on_error == "raise":
        checked = fail_on_problem(checked, value)
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'drop' or 'raise', not {on_error!r}")
    cols = [name for name, _, _ in observation_fields()]
    return checked.where(F.col("problem").isNull()).select(*keep, *cols)


def _piece(value: str, start: int, end: int) -> Column:
    return trim_ascii(F.substring(F.col(value), start + 1, end - start))


def station_columns_from_text(value: str = "value", layout=CATALOG_LAYOUT) -> list[Column]:
    """Typed station columns cut from a fixed-width line by character position."""
    cols = []
    for name, start, end, kind in layout:
        piece = _piece(value, start, end)
        if kind == "int":
            cols.append(parse_int(piece).alias(name))
        elif kind == "double":
            cols.append(parse_double(piece).alias(name))
        elif kind == "date":
            cols.append(parse_date(piece).alias(name))
        else:
            cols.append(piece.alias(name))
    return cols


def catalog_line_problem(value: str = "value", layout=CATALOG_LAYOUT,
                         min_length: int = CATALOG_MIN_LENGTH) -> Column:
    """Why a catalogue line gives no row (blank, short_line, bad_<column>), or NULL."""
    cond = F.when(is_blank(value), F.lit(BLANK)).when(
        F.char_length(F.col(value)) < min_length, F.lit(SHORT_LINE)
    )
    for name, start, end, kind in layout:
        piece = _piece(value, start, end)
        if kind == "int":
            parsed = parse_int(piece)
        elif kind == "double":
            parsed = parse_double(piece)
        elif kind == "date":
            parsed = parse_date(piece)
        else:
            continue
        cond = cond.when(parsed.isNull(), F.lit(f"bad_{name}"))
    return cond


def checked_catalog_lines(lines: DataFrame, value: str = "value",
                          markers=CATALOG_MARKERS, layout=CATALOG_LAYOUT,
                          min_length: int = CATALOG_MIN_LENGTH) -> DataFrame:
    """Catalogue lines without marker lines, with a ``problem`` column."""
    return drop_marker_lines(lines, markers, value).withColumn(
        "problem", catalog_line_problem(value, layout, min_length)
    )


def fixed_width_to_table(lines: DataFrame, keep=("line_no",), value: str = "value",
                         markers=CATALOG_MARKERS, on_error: str = "drop", layout=CATALOG_LAYOUT,
                         min_length: int = CATALOG_MIN_LENGTH) -> DataFrame:
    """Good fixed-width lines as typed rows, with the ``keep`` columns first.

    ``layout`` lists (column, start, end, kind) with 0-based, end-exclusive character
    ranges and kinds int, double, date or str; the default is the station catalogue.
    Bad lines give no row (``on_error="drop"``) or fail the job naming the line
    (``on_error="raise"``).
    """
    checked = checked_catalog_lines(lines, value, markers, layout, min_length)
    if on_error == "raise":
        checked = fail_on_problem(checked, value)
    elif on_error != "drop":
        raise ValueError(f"on_error must be 'drop' or 'raise', not {on_error!r}")
    return checked.where(F.col("problem").isNull()).select(
        *keep, *station_columns_from_text(value, layout)
    )

