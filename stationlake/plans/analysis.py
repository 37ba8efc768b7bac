"""Jobs over the stored observation table (``obs_history``).

Each job takes a session and the folder holding the tables, reads what it needs and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators import approx, climate, forecast, models, observations, quality, rainfall, runs, soil, statistics
from stationlake.operators.tables import remove_rows as _remove_rows
from stationlake.operators.tables import row_mean as _row_mean
from stationlake.sources.tables import read_observations, read_stations, table_path

OBSERVATIONS = "obs_history"
STATIONS = "station_catalog"
# The station holding the largest share of observations; the default for
# single-station jobs.
DEFAULT_SID = 3034


def observations_of(spark: SparkSession, base: str) -> DataFrame:
    """The observation table of a folder, checked against the declared schema."""
    return read_observations(spark, table_path(base, OBSERVATIONS))


def stations_of(spark: SparkSession, base: str) -> DataFrame:
    """The station table of a folder, checked against the declared schema."""
    return read_stations(spark, table_path(base, STATIONS))


def days_of(spark: SparkSession, base: str) -> DataFrame:
    """Station-days of the observation table (marker-free means per sid and date)."""
    return observations.station_days(observations_of(spark, base))


def station_day_values(spark: SparkSession, base: str) -> DataFrame:
    """One row per station and day: each measure the mean of its non-missing stored
    values (NULL if none), and how many rows the day had. The basis of the daily
    climatologies; written out, it lets them skip the collapse."""
    return days_of(spark, base)


def monthly_normals(spark: SparkSession, base: str) -> DataFrame:
    """Per station and calendar month: 1991-2020 normals of tmk and precipitation."""
    return climate.monthly_normals(days_of(spark, base))


def frost_dates(spark: SparkSession, base: str) -> DataFrame:
    """Per station and year: last spring frost, first autumn frost, frost-free days."""
    return climate.frost_dates(days_of(spark, base))


def parquet_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every stored observation row, unchanged, after the schema check."""
    return observations_of(spark, base)


def station_filter(spark: SparkSession, base: str, sid: int = DEFAULT_SID) -> DataFrame:
    """The stored rows of one station, unchanged; the filter reaches the scan."""
    return observations_of(spark, base).where(F.col("sid") == F.lit(sid))


def station_statistics(spark: SparkSession, base: str, sid: int = DEFAULT_SID) -> DataFrame:
    """The five tmk statistics of one station, exactly one row."""
    return statistics.station_statistics(observations_of(spark, base), sid)


def all_station_statistics(spark: SparkSession, base: str) -> DataFrame:
    """The five tmk statistics of every observed station."""
    return statistics.all_station_statistics(observations_of(spark, base))


def record_count(spark: SparkSession, base: str) -> DataFrame:
    """Row counts of the observation and station tables."""
    return statistics.record_counts({
        OBSERVATIONS: observations_of(spark, base),
        STATIONS: stations_of(spark, base),
    })


def row_mean(spark: SparkSession, base: str) -> DataFrame:
    """Daily mid-range tmid = (txk + tnk) / 2 per stored row (markers count as NULL)."""
    obs = observations_of(spark, base).select("sid", "date", "txk", "tnk")
    return _row_mean(obs, "txk", "tnk", "tmid", marker=-999)


def dedupe_observations(spark: SparkSession, base: str) -> DataFrame:
    """One copy of each distinct stored row; values are not cleaned."""
    return observations.dedupe(observations_of(spark, base))


def remove_rows(spark: SparkSession, base: str, sid: int = DEFAULT_SID, year: int = 2001) -> DataFrame:
    """The observation table minus one copy per row of one station-year's rows."""
    obs = observations_of(spark, base)
    right = obs.where((F.col("sid") == F.lit(sid)) & (F.year("date") == F.lit(year)))
    return _remove_rows(obs, right, key=["sid", "date"])


def duplicate_key_report(spark: SparkSession, base: str) -> DataFrame:
    """Station-days stored more than once and whether the copies agree."""
    return quality.duplicate_keys(observations_of(spark, base))


def sentinel_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per measure column: stored markers, NULLs and all rows."""
    return quality.sentinel_audit(observations_of(spark, base))


def missing_value_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per station and measure: the share of rows missing (NULL or marker)."""
    return quality.missing_profile(observations_of(spark, base))


def range_check_violations(spark: SparkSession, base: str) -> DataFrame:
    """Rows breaking physical consistency rules, one row per broken rule."""
    return quality.range_violations(observations_of(spark, base))


def quality_level_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Rows per station, quality-code group and level."""
    return quality.quality_levels(observations_of(spark, base))


def station_records(spark: SparkSession, base: str) -> DataFrame:
    """Each station's highest txk and lowest tnk with the first day reached."""
    return climate.extreme_records(observations_of(spark, base))


def top_warmest_stations(spark: SparkSession, base: str) -> DataFrame:
    """The ten warmest stations with at least a year of tmk values."""
    return climate.warmest_stations(observations_of(spark, base))


def hottest_days_per_station(spark: SparkSession, base: str) -> DataFrame:
    """Each station's three hottest station-days by txk."""
    return climate.hottest_days(days_of(spark, base))


def monthly_station_climate(spark: SparkSession, base: str) -> DataFrame:
    """Per station and month: temperatures, totals and reporting days."""
    return climate.monthly_climate(days_of(spark, base))


def annual_station_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per station and year: mean tmk, precipitation, snow days, completeness."""
    return climate.annual_summary(days_of(spark, base))


def threshold_day_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per station and year: frost, ice, summer, hot and heavy-rain days."""
    return climate.threshold_days(days_of(spark, base))


def growing_degree_days(spark: SparkSession, base: str) -> DataFrame:
    """Per station and year: growing degree days above 5 degrees."""
    return climate.growing_degree_days(days_of(spark, base))


def daily_network_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per day: stations reporting and the network's tmk mean, minimum and maximum."""
    return climate.network_daily(days_of(spark, base))


def daily_anomaly(spark: SparkSession, base: str) -> DataFrame:
    """Each station-day's tmk departure from its 1991-2020 calendar-day normal."""
    return climate.daily_anomalies(days_of(spark, base))


def rolling_mean_30d(spark: SparkSession, base: str) -> DataFrame:
    """Each station-day's trailing 30-calendar-day mean tmk."""
    return climate.trailing_mean(days_of(spark, base), "tmk", 30)


def station_trend(spark: SparkSession, base: str) -> DataFrame:
    """Each station's warming trend per decade from annual means."""
    return climate.annual_trend(days_of(spark, base))


def station_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Each station's record span, days, gaps and repeated rows."""
    return runs.coverage(observations_of(spark, base).select("sid", "date"))


def longest_dry_spell(spark: SparkSession, base: str) -> DataFrame:
    """Each station's longest run of consecutive days with rsk below 1 mm."""
    d = days_of(spark, base)
    return runs.longest_run(runs.day_runs(d, F.col("rsk") < 1.0))


def heat_wave_runs(spark: SparkSession, base: str, threshold: float = 30.0,
                   min_length: int = 3) -> DataFrame:
    """Runs of at least three consecutive days with txk of 30 or more."""
    d = days_of(spark, base)
    r = runs.day_runs(d, F.col("txk") >= threshold, value="txk")
    return r.where(F.col("length") >= min_length).select(
        "sid", "start_date", "end_date", "length", "peak"
    )


def tmk_model_from_extremes(spark: SparkSession, base: str) -> DataFrame:
    """Least-squares fit of tmk on txk and tnk over all complete rows."""
    return models.fit_tmk_from_extremes(observations_of(spark, base))


def gap_fill_tmk(spark: SparkSession, base: str) -> DataFrame:
    """Missing tmk values estimated from that day's txk and tnk with the fitted model."""
    obs = observations_of(spark, base)
    fit = models.fit_tmk_from_extremes(obs).first().asDict()
    return models.fill_tmk(obs, fit)


def approx_tmk_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per station: approximate tmk deciles q10, q50, q90."""
    return approx.approx_deciles(observations_of(spark, base))


def approx_station_days(spark: SparkSession, base: str) -> DataFrame:
    """Per station: estimated distinct days and exact row count."""
    return approx.approx_days(observations_of(spark, base))


def drought_index(spark: SparkSession, base: str) -> DataFrame:
    """Three-month Standardised Precipitation Index of every station and month."""
    return rainfall.precipitation_index(rainfall.monthly_rain(observations_of(spark, base)))


def rain_return_levels(spark: SparkSession, base: str) -> DataFrame:
    """Daily rain each station must expect once in 10, 50 and 100 years."""
    return rainfall.return_levels(rainfall.rain_days(observations_of(spark, base)))


def soil_water_deficit(spark: SparkSession, base: str) -> DataFrame:
    """How far and how long each station's soil dried out in every year."""
    return soil.yearly_deficit(soil.water_balance(observations_of(spark, base)))


def frost_forecast(spark: SparkSession, base: str) -> DataFrame:
    """How likely each station's next day is to bring frost, for every day since 2011."""
    return forecast.frost_forecast(days_of(spark, base))


# Jobs of this module that run on a folder of tables.
JOBS = [
    "parquet_scan",
    "station_filter",
    "station_statistics",
    "all_station_statistics",
    "record_count",
    "row_mean",
    "dedupe_observations",
    "remove_rows",
    "duplicate_key_report",
    "sentinel_audit",
    "missing_value_profile",
    "range_check_violations",
    "quality_level_distribution",
    "station_records",
    "top_warmest_stations",
    "hottest_days_per_station",
    "monthly_station_climate",
    "annual_station_summary",
    "threshold_day_counts",
    "growing_degree_days",
    "daily_network_summary",
    "daily_anomaly",
    "rolling_mean_30d",
    "station_trend",
    "station_coverage",
    "longest_dry_spell",
    "heat_wave_runs",
    "tmk_model_from_extremes",
    "gap_fill_tmk",
    "approx_tmk_quantiles",
    "approx_station_days",
    "station_day_values",
    "monthly_normals",
    "frost_dates",
    "drought_index",
    "rain_return_levels",
    "soil_water_deficit",
    "frost_forecast",
]
