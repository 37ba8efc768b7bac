"""Catalogue releases: comparison, upsert and a versioned station dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.operators.catalog import current_rows
from stationlake.schemas import STATION_COLUMNS


def _as_text(c: str):
    # canonical text of a value: exact for ints, dates, strings and shortest-repr doubles
    return F.col(c).cast("string")


def release_diff(old: DataFrame, new: DataFrame, key: str = "sid") -> DataFrame:
    """Per key: 'added', 'withdrawn', 'changed' (distinct row sets differ) or 'same',
    and the sorted names of columns whose distinct value sets differ.

    Built from aggregations over (key, column, value) and (key, row) facts tagged
    with their side; no per-key lists of rows are collected.
    """
    cols = [c for c in old.columns if c != key]
    tagged = old.select(F.lit(1).alias("side"), *old.columns).unionByName(
        new.select(F.lit(2).alias("side"), *old.columns)
    )
    # rows: present on one side only?
    row_text = F.to_json(F.struct(*[_as_text(c).alias(c) for c in cols]))
    rows = tagged.select(key, "side", row_text.alias("row")).groupBy(key, "row").agg(
        F.bit_or(F.col("side")).alias("sides")
    )
    per_key = rows.groupBy(key).agg(
        F.bit_or("sides").alias("seen"),
        F.max(F.when(F.col("sides") != 3, 1).otherwise(0)).alias("row_diff"),
    )
    # columns: value present on one side only?
    values = tagged.select(
        key, "side",
        F.explode(F.array(*[F.struct(F.lit(c).alias("c"), _as_text(c).alias("v")) for c in cols])).alias("cv"),
    ).select(key, "side", "cv.c", "cv.v")
    col_diff = (
        values.groupBy(key, "c", "v").agg(F.bit_or("side").alias("sides"))
        .where(F.col("sides") != 3)
        .groupBy(key).agg(F.array_sort(F.collect_set("c")).alias("fields"))
    )
    joined = per_key.join(col_diff, key, "left")
    change = (
        F.when(F.col("seen") == 2, F.lit("added"))
        .when(F.col("seen") == 1, F.lit("withdrawn"))
        .when(F.col("row_diff") == 1, F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    fields = F.when(change == "changed", F.coalesce(F.col("fields"), F.array().cast("array<string>"))) \
        .otherwise(F.array().cast("array<string>"))
    return joined.select(key, change.alias("change"), fields.alias("fields"))


def upsert_release(stored: DataFrame, release: DataFrame, order: str = "line_no",
                   key: str = "sid") -> DataFrame:
    """Stored rows with every key of the release replaced by its last release row.

    ``release`` carries ``order`` (e.g. line number); per key the row with the
    greatest order wins. Stored keys absent from the release keep all their rows.
    """
    latest = release.groupBy(key).agg(
        F.max_by(F.struct(*STATION_COLUMNS), F.col(order)).alias("r")
    ).select(*[F.col("r").getField(c).alias(c) for c in STATION_COLUMNS])
    kept = stored.join(latest.select(key), key, "left_anti").select(*STATION_COLUMNS)
    return kept.unionByName(latest)


def versioned_dimension(releases: list[tuple[dt.date, DataFrame]], key: str = "sid") -> DataFrame:
    """A type-2 dimension from dated catalogue releases.

    Per key and release the row is the current one (latest bis, then latest von,
    then smallest wsname). A version starts where the row differs from the previous
    release's row or the key (re)appears, and ends (``valid_to``) at the next release
    where the row differs or the key is absent. ``is_current`` marks open versions.
    Windows run per key over at most one row per release.
    """
    dates = sorted(d for d, _ in releases)
    parts = []
    for d, df in releases:
        parts.append(current_rows(df, ("wsname",)).withColumn("rel", F.lit(d)))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)

    def following(col):
        expr = F.lit(None).cast("date")
        for a, b in reversed(list(zip(dates, dates[1:]))):
            expr = F.when(col == F.lit(a), F.lit(b)).otherwise(expr)
        return expr

    def preceding(col):
        expr = F.lit(None).cast("date")
        for a, b in zip(dates, dates[1:]):
            expr = F.when(col == F.lit(b), F.lit(a)).otherwise(expr)
        return expr

    body = F.struct(*[F.col(c) for c in STATION_COLUMNS])
    w = Window.partitionBy(key).orderBy("rel")
    marked = rows.select(
        *STATION_COLUMNS, "rel",
        F.lag("rel").over(w).alias("prev_rel"),
        F.lag(body).over(w).alias("prev_row"),
        F.lead("rel").over(w).alias("next_rel"),
        F.lead(body).over(w).alias("next_row"),
    )
    starts = (
        F.col("prev_rel").isNull()
        | (F.col("prev_rel") != preceding(F.col("rel")))
        | (F.col("prev_row") != body)
    )
    nxt = following(F.col("rel"))
    ends = (
        F.when(nxt.isNull(), F.lit(None).cast("date"))
        .when(F.col("next_rel").isNull() | (F.col("next_rel") != nxt), nxt)
        .when(F.col("next_row") != body, F.col("next_rel"))
    )
    flagged = marked.select(
        *STATION_COLUMNS, "rel", starts.cast("int").alias("start"), ends.alias("end")
    ).withColumn("version", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = flagged.groupBy(key, "version").agg(
        F.min("rel").alias("valid_from"),
        F.min_by(F.struct(*[F.col(c) for c in STATION_COLUMNS if c != key]), F.col("rel")).alias("r"),
        F.max_by(F.col("end"), F.col("rel")).alias("valid_to"),
    )
    return versions.select(
        key, "valid_from", *[F.col(f"r.{c}").alias(c) for c in STATION_COLUMNS if c != key],
        "valid_to", F.col("valid_to").isNull().alias("is_current"),
    )
