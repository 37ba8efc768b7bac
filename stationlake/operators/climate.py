"""Climate summaries over station-days (see ``observations.station_days``).

Every per-station window here runs over station-days, at most one row per station
and calendar day, so a window partition is bounded by the length of the calendar
whatever the skew of the raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.cleaning import null_marker
from stationlake.operators.ordering import top_rows


def in_years(first_year: int | None, last_year: int | None) -> Column:
    """Whether ``date`` lies in the years given, as date bounds that reach the scan."""
    low = F.lit(True) if first_year is None else F.col("date") >= F.lit(dt.date(first_year, 1, 1))
    high = F.lit(True) if last_year is None else F.col("date") <= F.lit(dt.date(last_year, 12, 31))
    return low & high


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def monthly_climate(days: DataFrame) -> DataFrame:
    """Per sid and calendar month: mean and extremes of temperature, totals, day counts."""
    return days.groupBy(
        "sid", F.year("date").alias("year"), F.month("date").alias("month")
    ).agg(
        F.avg("tmk").alias("tmk_mean"),
        F.max("txk").alias("txk_max"),
        F.min("tnk").alias("tnk_min"),
        F.sum("rsk").alias("rsk_sum"),
        F.sum("sdk").alias("sdk_sum"),
        F.count(F.lit(1)).alias("days"),
        F.count("tmk").alias("tmk_days"),
    )


def annual_summary(days: DataFrame) -> DataFrame:
    """Per sid and year: mean temperature, precipitation total, snow days, completeness."""
    year_days = F.dayofyear(F.make_date(F.col("year"), F.lit(12), F.lit(31)))
    agg = days.groupBy("sid", F.year("date").alias("year")).agg(
        F.avg("tmk").alias("tmk_mean"),
        F.sum("rsk").alias("rsk_sum"),
        _count_if(F.col("shk_tag") > 0).alias("snow_days"),
        F.count(F.lit(1)).alias("days"),
    )
    return agg.withColumn("completeness", F.col("days") / year_days)


def threshold_days(days: DataFrame) -> DataFrame:
    """Per sid and year: frost, ice, summer, hot and heavy-precipitation days."""
    return days.groupBy("sid", F.year("date").alias("year")).agg(
        _count_if(F.col("tnk") < 0).alias("frost_days"),
        _count_if(F.col("txk") < 0).alias("ice_days"),
        _count_if(F.col("txk") >= 25).alias("summer_days"),
        _count_if(F.col("txk") >= 30).alias("hot_days"),
        _count_if(F.col("rsk") >= 10).alias("heavy_rain_days"),
    )


def growing_degree_days(days: DataFrame, base: float = 5.0) -> DataFrame:
    """Per sid and year: sum of max(0, tmk - base) over days with a mean temperature."""
    d = days.where(F.col("tmk").isNotNull())
    return d.groupBy("sid", F.year("date").alias("year")).agg(
        F.sum(F.greatest(F.lit(0.0), F.col("tmk") - F.lit(base))).alias("gdd_sum"),
        F.count(F.lit(1)).alias("days"),
    )


def network_daily(days: DataFrame) -> DataFrame:
    """Per date: stations reporting, stations with a mean temperature, and its mean,
    minimum and maximum over those stations."""
    return days.groupBy("date").agg(
        F.count(F.lit(1)).alias("stations"),
        F.count("tmk").alias("tmk_stations"),
        F.avg("tmk").alias("tmk_mean"),
        F.min("tmk").alias("tmk_min"),
        F.max("tmk").alias("tmk_max"),
    )




def daily_anomalies(days: DataFrame, first_year: int = 1991, last_year: int = 2020) -> DataFrame:
    """Each station-day's tmk minus that station's normal for the same calendar day.

    One window per (sid, month, day of month) holds at most one row per year, so it
    stays small; the normal is the mean over the rows inside the normal period, and
    the station-days are read once instead of being joined with their own aggregate.
    """
    d = days.where(F.col("tmk").isNotNull()).select(
        "sid", "date", "tmk", F.month("date").alias("m"), F.dayofmonth("date").alias("d")
    )
    in_period = in_years(first_year, last_year)
    w = Window.partitionBy("sid", "m", "d")
    normal = F.avg(F.when(in_period, F.col("tmk"))).over(w)
    out = d.select("sid", "date", "tmk", normal.alias("normal"))
    return out.where(F.col("normal").isNotNull()).select(
        "sid", "date", "tmk", "normal", (F.col("tmk") - F.col("normal")).alias("anomaly")
    )


def trailing_mean(days: DataFrame, measure: str = "tmk", span_days: int = 30) -> DataFrame:
    """Per station-day: mean and count of the measure over the trailing calendar window
    of ``span_days`` days ending that day (gaps shrink it)."""
    w = (
        Window.partitionBy("sid")
        .orderBy(F.unix_date("date"))
        .rangeBetween(-(span_days - 1), 0)
    )
    return days.select(
        "sid",
        "date",
        F.avg(measure).over(w).alias(f"{measure}_{span_days}d"),
        F.count(measure).over(w).cast("int").alias(f"days_{span_days}d"),
    )


def annual_trend(days: DataFrame, min_days: int = 300, min_years: int = 10) -> DataFrame:
    """Per sid: least-squares slope of annual mean tmk on year, per decade.

    Years need ``min_days`` days with tmk; stations need ``min_years`` such years.
    """
    annual = (
        days.groupBy("sid", F.year("date").alias("year"))
        .agg(F.avg("tmk").alias("mean"), F.count("tmk").alias("n"))
        .where(F.col("n") >= min_days)
    )
    per = annual.groupBy("sid").agg(
        (F.regr_slope("mean", F.col("year").cast("double")) * 10.0).alias("slope_per_decade"),
        F.count(F.lit(1)).cast("int").alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    return per.where(F.col("years") >= min_years)


def extreme_records(obs: DataFrame, marker: int = -999) -> DataFrame:
    """Per sid: highest txk and lowest tnk with the first day each was reached.

    Pure aggregates (max over (value, -day) structs), so a hot station is reduced
    map-side.
    """
    txk = null_marker("txk", marker)
    tnk = null_marker("tnk", marker)
    day = F.unix_date("date")
    hi = F.max(F.when(txk.isNotNull(), F.struct(txk.alias("v"), (-day).alias("d"))))
    lo = F.max(F.when(tnk.isNotNull(), F.struct((-tnk).alias("v"), (-day).alias("d"))))
    agg = obs.groupBy("sid").agg(hi.alias("hi"), lo.alias("lo"))
    out = agg.where(F.col("hi").isNotNull() | F.col("lo").isNotNull())
    return out.select(
        "sid",
        F.col("hi.v").alias("txk_record"),
        F.date_from_unix_date(-F.col("hi.d")).alias("txk_date"),
        (-F.col("lo.v")).alias("tnk_record"),
        F.date_from_unix_date(-F.col("lo.d")).alias("tnk_date"),
    )


def warmest_stations(obs: DataFrame, n: int = 10, min_count: int = 365,
                     marker: int = -999) -> DataFrame:
    """The ``n`` stations with the highest mean tmk among those with ``min_count``
    values; ties by smaller sid; rank 1 is warmest."""
    per = obs.groupBy("sid").agg(
        F.avg(null_marker("tmk", marker)).alias("tmk_mean"),
        F.count(null_marker("tmk", marker)).alias("n"),
    ).where(F.col("n") >= min_count)
    top = top_rows(per, [F.col("tmk_mean").desc(), F.col("sid").asc()], n, "rank")
    return top.select(F.col("rank").cast("int").alias("rank"), "sid", "tmk_mean", "n")


def hottest_days(days: DataFrame, n: int = 3) -> DataFrame:
    """Per sid, the ``n`` station-days with the highest txk; ties by earlier date."""
    w = Window.partitionBy("sid").orderBy(F.col("txk").desc(), F.col("date").asc())
    d = days.where(F.col("txk").isNotNull()).select("sid", "date", "txk")
    ranked = d.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("sid", F.col("rank").cast("int").alias("rank"), "date", "txk")


def season_of(date_col):
    """Meteorological season of a date: DJF, MAM, JJA or SON."""
    m = F.month(date_col)
    return (
        F.when(m.isin(12, 1, 2), F.lit("DJF"))
        .when(m.isin(3, 4, 5), F.lit("MAM"))
        .when(m.isin(6, 7, 8), F.lit("JJA"))
        .otherwise(F.lit("SON"))
    )


def seasonal_profile(days: DataFrame) -> DataFrame:
    """Per sid and meteorological season: day count and mean daily values."""
    return days.groupBy("sid", season_of("date").alias("season")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count("tmk").alias("tmk_days"),
        F.avg("tmk").alias("tmk_mean"),
        F.avg("txk").alias("txk_mean"),
        F.avg("tnk").alias("tnk_mean"),
        F.avg("rsk").alias("rsk_daily_mean"),
        F.avg("sdk").alias("sdk_daily_mean"),
    )


def monthly_normals(days: DataFrame, first_year: int = 1991, last_year: int = 2020) -> DataFrame:
    """Per sid and calendar month over the normal period: mean daily tmk, the days it
    rests on, the normal precipitation total and the years with a value of either.

    The total is the mean daily precipitation times the length of the month, so a month
    of which few days were reported does not pass for a dry one. A station that measures
    only one of the two has NULL for the other.
    """
    d = days.where(in_years(first_year, last_year) & (F.col("tmk").isNotNull() | F.col("rsk").isNotNull()))
    month_length = F.when(F.col("rsk").isNotNull(), F.dayofmonth(F.last_day("date")))
    return d.groupBy("sid", F.month("date").cast("int").alias("month")).agg(
        F.avg("tmk").alias("tmk_normal"),
        F.count("tmk").alias("tmk_days"),
        (F.avg("rsk") * F.avg(month_length)).alias("rsk_normal"),
        F.size(F.collect_set(F.year("date"))).cast("bigint").alias("years"),
    )


def frost_dates(days: DataFrame) -> DataFrame:
    """Per sid and year with a minimum temperature: the last frost day (tnk < 0) of
    the first half-year, the first of the second half-year, and the frost-free days
    between them (NULL when either is missing)."""
    d = days.where(F.col("tnk").isNotNull())
    frost = F.col("tnk") < 0
    per = d.groupBy("sid", F.year("date").alias("year")).agg(
        F.max(F.when(frost & (F.month("date") <= 6), F.col("date"))).alias("last_spring_frost"),
        F.min(F.when(frost & (F.month("date") >= 7), F.col("date"))).alias("first_autumn_frost"),
    )
    free = F.datediff("first_autumn_frost", "last_spring_frost") - F.lit(1)
    return per.select("sid", "year", "last_spring_frost", "first_autumn_frost",
                      free.cast("int").alias("frost_free_days"))
