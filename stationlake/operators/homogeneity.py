"""Long temperature series: breaks against a neighbour, and the national course.

Both start from monthly means, at most one row per station and calendar month, so every
window over a station is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.cleaning import measured
from stationlake.operators.joins import bounded_broadcast


def monthly_means(obs: DataFrame, measure: str = "tmk") -> DataFrame:
    """(sid, month, mean): the mean of the month's station-days. ``month`` counts months
    from year 0, so that a year earlier is 12 less."""
    values = obs.select("sid", "date", measured(measure).alias("value")).where(F.col("value").isNotNull())
    days = values.groupBy("sid", "date").agg(F.avg("value").alias("value"))
    month = F.year("date") * 12 + F.month("date") - 1
    return days.groupBy("sid", month.alias("month")).agg(F.avg("value").alias("mean"))


def best_partners(months: DataFrame, pairs: DataFrame) -> DataFrame:
    """(sid, partner_sid): of each station's neighbours in ``pairs`` (sid, neighbour_sid),
    the one with the most months in common; ties go to the smaller sid.

    A station's months are packed into 64-bit sets, so a pair meets in a few rows (one per
    64 months) and not once per month.
    """
    sets = months.groupBy("sid", F.floor(F.col("month") / 64).alias("part")).agg(
        F.expr("bit_or(shiftleft(1L, cast(month % 64 as int)))").alias("months"))
    theirs = sets.select(F.col("sid").alias("neighbour_sid"), "part", F.col("months").alias("theirs"))
    common = pairs.join(sets, "sid").join(theirs, ["neighbour_sid", "part"]).groupBy("sid", "neighbour_sid").agg(
        F.sum(F.bit_count(F.col("months").bitwiseAND(F.col("theirs")))).alias("shared"))
    best = F.max(F.when(F.col("shared") > 0, F.struct("shared", (-F.col("neighbour_sid")).alias("other"))))
    return common.groupBy("sid").agg(best.alias("best")).where(F.col("best").isNotNull()).select(
        "sid", (-F.col("best.other")).alias("partner_sid"))


def breaks(months: DataFrame, partners: DataFrame, min_months: int = 24, max_stations: int = 100_000) -> DataFrame:
    """Where each station's series jumps against its partner's (Alexandersson's test):
    (sid, partner_sid, months, break_month, statistic, shift).

    The difference of the two series, free of its mean yearly course, is split after every
    month in turn; running sums give the statistic of all splits in one pass. The greatest
    is reported, the earliest if several are equal. Series that never differ give no row.
    """
    own = months.join(bounded_broadcast(partners, max_stations), "sid")
    other = months.select(F.col("sid").alias("partner_sid"), "month", F.col("mean").alias("other"))
    both = own.join(other, ["partner_sid", "month"]).withColumn("gap", F.col("mean") - F.col("other"))
    course = Window.partitionBy("sid", F.col("month") % 12)
    q = both.select("sid", "partner_sid", "month", (F.col("gap") - F.avg("gap").over(course)).alias("q"))
    station = Window.partitionBy("sid")
    ordered = station.orderBy("month")
    sums = q.select("sid", "partner_sid", F.lead("month").over(ordered).alias("next"), F.row_number().over(ordered).alias("k"), F.sum("q").over(ordered).alias("before"),
                    F.count("*").over(station).alias("n"), F.sum("q").over(station).alias("all"), F.stddev_samp("q").over(station).alias("sd"), F.max(F.abs("q")).over(station).alias("most"))
    sums = sums.where((F.col("n") >= min_months) & (F.col("most") >= 1e-9) & (F.col("k") < F.col("n")))
    after, left = F.col("all") - F.col("before"), F.col("n") - F.col("k")
    statistic = (F.col("before") * F.col("before") / F.col("k") + after * after / left) / (F.col("sd") * F.col("sd"))
    split = F.struct(statistic.alias("statistic"), (-F.col("k")).alias("first"), "next", (after / left - F.col("before") / F.col("k")).alias("shift"))
    best = sums.groupBy("sid", "partner_sid", F.col("n").alias("months")).agg(F.max(split).alias("best"))
    month = F.make_date(F.floor(F.col("best.next") / 12).cast("int"), (F.col("best.next") % 12 + 1).cast("int"), F.lit(1))
    return best.select("sid", "partner_sid", "months", month.alias("break_month"), "best.statistic", "best.shift")


def national_series(months: DataFrame, positions: DataFrame, max_stations: int = 100_000) -> DataFrame:
    """The national temperature from year to year: (year, change, level, months, stations).

    Each station is only compared with itself a year earlier (first differences), so neither
    an offset of a station nor the opening of a warm one shows. Stations in one square degree
    are averaged first and the squares weighted by their area, so crowded regions count once.
    ``level`` adds the changes up from the first year on.
    """
    earlier = Window.partitionBy("sid").orderBy("month").rangeBetween(-12, -12)
    changes = months.select("sid", "month", (F.col("mean") - F.max("mean").over(earlier)).alias("change")).where(F.col("change").isNotNull())
    places = positions.select("sid", F.floor("lat").alias("south"), F.floor("lon").alias("west"))
    changes = changes.join(bounded_broadcast(places, max_stations), "sid").withColumn("year", F.floor(F.col("month") / 12).cast("int"))
    cells = changes.groupBy("year", "month", "south", "west").agg(F.avg("change").alias("change"))
    area = F.cos(F.radians(F.col("south") + 0.5))
    national = cells.groupBy("year", "month").agg((F.sum(F.col("change") * area) / F.sum(area)).alias("change"))
    years = national.groupBy("year").agg(F.avg("change").alias("change"), F.count("*").alias("months"))
    used = changes.groupBy("year").agg(F.count_distinct("sid").alias("stations"))
    # one row per year: a single ordered window holds a few hundred rows at any size
    level = F.sum("change").over(Window.orderBy("year"))
    return years.join(used, "year").select("year", "change", level.alias("level"), "months", "stations")
