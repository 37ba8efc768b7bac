"""Precipitation extremes: droughts and heavy rain, from station-days of ``rsk``.

Every window runs over the months or years of one station, whose number the calendar
bounds, whatever the number of stored rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.cleaning import measured
from stationlake.functions.distributions import gamma_cdf, normal_quantile

EULER_GAMMA = 0.5772156649


def rain_days(obs: DataFrame) -> DataFrame:
    """(sid, date, rsk): the mean of each station-day's measured precipitation."""
    values = obs.select("sid", "date", measured("rsk").alias("rsk")).where(F.col("rsk").isNotNull())
    return values.groupBy("sid", "date").agg(F.avg("rsk").alias("rsk"))


def monthly_rain(obs: DataFrame, min_days: int = 25) -> DataFrame:
    """(sid, month, rain): the month's mean daily precipitation times its days, for months
    with at least ``min_days`` days. ``month`` counts months from year 0. Negative values
    are faults and left out."""
    months = rain_days(obs.where(F.col("rsk") >= 0)).groupBy(
        "sid", (F.year("date") * 12 + F.month("date") - 1).alias("month")
    ).agg(F.avg("rsk").alias("daily"), F.count("*").alias("days"), F.max(F.dayofmonth(F.last_day("date"))).alias("length"))
    return months.where(F.col("days") >= min_days).select("sid", "month", (F.col("daily") * F.col("length")).alias("rain"))


def precipitation_index(months: DataFrame, span: int = 3, limit: float = 3.0) -> DataFrame:
    """Standardised Precipitation Index of every month that ends ``span`` months with rain
    data: (sid, year, month, rsk_<span>m, spi).

    Per station and calendar month a gamma distribution is fitted to the positive sums
    (Thom's estimate), with a share of its own for sums of 0; ``spi`` is the normal quantile
    of a sum's probability, kept within ``limit``, and NULL where fewer than two different
    positive sums leave nothing to fit.
    """
    recent = Window.partitionBy("sid").orderBy("month").rangeBetween(1 - span, 0)
    sums = months.select("sid", "month", F.sum("rain").over(recent).alias("total"), F.count("*").over(recent).alias("n"))
    sums = sums.where(F.col("n") == span).select(
        "sid", F.floor(F.col("month") / 12).cast("int").alias("year"), (F.col("month") % 12 + 1).cast("int").alias("month"), "total")
    alike = Window.partitionBy("sid", "month")
    positive = F.when(F.col("total") > 0, F.col("total"))
    fitted = sums.select("*", F.avg(positive).over(alike).alias("mean"), F.avg((F.col("total") == 0).cast("double")).over(alike).alias("dry"),
                         (F.max(positive).over(alike) - F.min(positive).over(alike)).alias("range"))
    # ln(mean S) - mean(ln S), from deviations so that nearly equal sums do not cancel
    off = positive / F.col("mean") - 1
    fitted = fitted.withColumn("a", F.avg(off - F.log1p(off)).over(alike))
    shape = (1 + F.sqrt(1 + 4 * F.col("a") / 3)) / (4 * F.col("a"))
    fitted = fitted.withColumn("shape", F.when((F.col("range") > 1e-9 * F.col("mean")) & (F.col("a") > 0), shape))
    share = F.col("dry") + (1 - F.col("dry")) * gamma_cdf(F.col("total") * F.col("shape") / F.col("mean"), F.col("shape"))
    spi = F.greatest(F.lit(-limit), F.least(F.lit(limit), normal_quantile(share)))
    return fitted.select("sid", "year", "month", F.col("total").alias(f"rsk_{span}m"), F.when(F.col("shape").isNotNull(), spi).alias("spi"))


def return_levels(days: DataFrame, periods: tuple[int, ...] = (10, 50, 100), min_days: int = 300, min_years: int = 2) -> DataFrame:
    """Daily rain that each station must expect once in so many years: (sid, years, max_rsk,
    level_<period>...), from a Gumbel distribution fitted by moments to the greatest day of
    every year with at least ``min_days`` days."""
    years = days.groupBy("sid", F.year("date").alias("year")).agg(F.max("rsk").alias("peak"), F.count("*").alias("days"))
    fit = years.where(F.col("days") >= min_days).groupBy("sid").agg(
        F.count("*").alias("years"), F.max("peak").alias("max_rsk"), F.avg("peak").alias("mean"), F.stddev_samp("peak").alias("sd"))
    scale = F.col("sd") * (math.sqrt(6) / math.pi)
    level = lambda t: F.col("mean") - scale * (EULER_GAMMA + math.log(-math.log(1 - 1 / t)))
    return fit.where(F.col("years") >= min_years).select("sid", "years", "max_rsk", *[level(t).alias(f"level_{t}") for t in periods])
