"""Generic table operators: lookups, row means, previews and bag set operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.cleaning import null_marker
from stationlake.operators.joins import bounded_broadcast
from stationlake.operators.ordering import top_rows


def keyed_lookup(records: DataFrame, value: str, fields, key: str = "object",
                 keep=("path",)) -> DataFrame:
    """Every record whose key, trimmed of spaces, equals ``value`` (case-sensitive).

    Returns ``keep`` columns, the untrimmed key and the requested fields; a field the
    records lack comes back as NULL. No match gives no rows.
    """
    have = set(records.columns)
    cols = [F.col(f) if f in have else F.lit(None).cast("string").alias(f) for f in fields]
    return records.where(F.trim(F.col(key)) == F.lit(value)).select(*keep, key, *cols)


def row_mean(df: DataFrame, a: str, b: str, name: str, marker: int | None = None) -> DataFrame:
    """Add ``name`` = (a + b) / 2 as a double; NULL if either side is NULL (or the marker)."""
    x = null_marker(a, marker) if marker is not None else F.col(a)
    y = null_marker(b, marker) if marker is not None else F.col(b)
    return df.withColumn(name, (x.cast("double") + y.cast("double")) / F.lit(2.0))


def preview_rows(df: DataFrame, order: list[Column], n: int = 20, name: str = "pos") -> DataFrame:
    """The first ``n`` rows in a repeatable order, numbered from 1."""
    return top_rows(df, order, n, name)


def append_rows(df: DataFrame, other: DataFrame) -> DataFrame:
    """All rows of both tables, columns matched by name, duplicates kept."""
    return df.unionByName(other)


def remove_rows(df: DataFrame, other: DataFrame, key=None, max_keys: int = 5_000_000) -> DataFrame:
    """Remove one occurrence per matching row: each distinct row keeps
    max(0, left count - right count) copies. NULLs compare equal.

    The bag difference shuffles every row it sees. With ``key`` (columns that are
    never NULL), only left rows whose key occurs on the right take part; the others
    pass through where they are. The right side's keys are broadcast when at most
    ``max_keys``, so removing a few rows from a large table moves only those rows.
    """
    other = other.select(*df.columns)
    if not key:
        return df.exceptAll(other)
    keys = bounded_broadcast(other.select(*key).distinct(), max_keys)
    touched = df.join(keys, list(key), "left_semi")
    untouched = df.join(keys, list(key), "left_anti")
    return untouched.unionByName(touched.exceptAll(other))
