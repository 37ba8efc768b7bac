"""Runs of consecutive calendar days (gaps and islands) and record coverage.

Inputs are station-days, so each per-station window is bounded by the calendar.
Within a run of consecutive days, day number minus row number is constant; that
constant names the run, and runs become plain groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.operators.joins import bounded_broadcast


def day_runs(days: DataFrame, condition: Column, value: str | None = None) -> DataFrame:
    """Maximal runs of consecutive present days meeting ``condition``, per sid:
    sid, start_date, end_date, length and (if ``value`` is given) its peak."""
    d = days.where(condition)
    w = Window.partitionBy("sid").orderBy("date")
    keyed = d.withColumn("run", F.unix_date("date") - F.row_number().over(w))
    aggs = [
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("length"),
    ]
    if value:
        aggs.append(F.max(value).alias("peak"))
    return keyed.groupBy("sid", "run").agg(*aggs).drop("run")


def longest_run(runs: DataFrame) -> DataFrame:
    """Per sid, the longest run; ties by earliest start."""
    best = runs.groupBy("sid").agg(
        F.min_by(F.struct("length", "start_date"),
                 F.struct((-F.col("length")).alias("l"), F.col("start_date").alias("s"))).alias("b")
    )
    return best.select("sid", F.col("b.length").alias("length"), F.col("b.start_date").alias("start_date"))


def coverage(obs: DataFrame) -> DataFrame:
    """Per sid: first and last day, distinct days, span, missing days, repeated rows
    and the longest stretch of absent days inside the span."""
    per_day = obs.groupBy("sid", "date").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("sid").orderBy("date")
    gaps = per_day.withColumn(
        "gap", F.datediff(F.col("date"), F.lag("date").over(w)) - F.lit(1)
    )
    agg = gaps.groupBy("sid").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("days"),
        F.sum("n").alias("rows"),
        F.coalesce(F.max("gap"), F.lit(0)).cast("bigint").alias("longest_gap"),
    )
    span = (F.datediff("last_date", "first_date") + 1).cast("bigint")
    return agg.select(
        "sid", "first_date", "last_date", "days",
        span.alias("span_days"),
        (span - F.col("days")).alias("missing_days"),
        (F.col("rows") - F.col("days")).alias("repeat_rows"),
        "longest_gap",
    )


def missing_periods(expected: DataFrame, held: DataFrame, max_periods: int = 1_000_000) -> DataFrame:
    """The unbroken runs of expected days that are not held: (sid, first_date, last_date, days).

    ``expected``: periods (sid, von, bis), both days included; overlapping and adjoining ones
    count as one, and one that ends before it begins expects nothing. ``held``: days (sid,
    date), repeats allowed. Held days are matched with the few periods where they lie and
    reduced to one row per day; a station's days are then read in order.
    """
    by_start = Window.partitionBy("sid").orderBy("von", "bis")
    reached = F.max("bis").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    marked = expected.where("bis >= von").withColumn("new", (F.coalesce(F.datediff("von", reached), F.lit(2)) > 1).cast("int"))
    periods = marked.withColumn("period", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0))).groupBy("sid", "period").agg(
        F.min("von").alias("von"), F.max("bis").alias("bis"))
    near = bounded_broadcast(periods.withColumnRenamed("sid", "of"), max_periods)
    inside = (F.col("sid") == F.col("of")) & F.col("date").between(F.col("von"), F.col("bis"))
    days = held.join(near, inside).select("sid", "period", "date").distinct()
    # the days around a period close the gaps at its ends
    ends = periods.select("sid", "period", F.explode(F.array(F.date_sub("von", 1), F.date_add("bis", 1))).alias("date"))
    following = F.lead("date").over(Window.partitionBy("sid", "period").orderBy("date"))
    gaps = days.unionByName(ends).withColumn("next", following).where(F.datediff("next", "date") > 1)
    return gaps.select("sid", F.date_add("date", 1).alias("first_date"), F.date_sub("next", 1).alias("last_date"),
                       (F.datediff("next", "date") - 1).cast("bigint").alias("days"))
