"""Jobs over the station catalogue, its raw text release and the observations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.moments import STAT_COLUMNS
from stationlake.functions.text import trim_ascii
from stationlake.operators import catalog, homogeneity, mapping, records, release, spatial, statistics, storms
from stationlake.operators.joins import bounded_broadcast
from stationlake.operators.tables import append_rows as _append_rows
from stationlake.operators.tables import preview_rows as _preview_rows
from stationlake.plans.analysis import days_of, observations_of, stations_of
from stationlake.schemas import ALL_HEADER_MARKERS, STATION_COLUMNS
from stationlake.session import cut_lineage
from stationlake.sources.tables import read_table, table_path
from stationlake.sources.text_lines import decode_lines

LINES = "station_lines"
# Upper bound on rows of a per-station dimension broadcast to every task: station
# ids have five digits, so one row per sid stays below this.
MAX_STATION_ROWS = 100_000
# Upper bound on neighbour pairs broadcast to every task (two ints a pair); above it
# the pairs are joined by a shuffle instead.
MAX_NEIGHBOUR_PAIRS = 2_000_000


def catalog_text_of(spark: SparkSession, base: str) -> DataFrame:
    """The raw catalogue release decoded from ISO-8859-1: line_no, value."""
    return decode_lines(read_table(spark, table_path(base, LINES)))


def release_rows_of(spark: SparkSession, base: str) -> DataFrame:
    """Good lines of the raw catalogue release as typed rows with their line_no."""
    return records.fixed_width_to_table(catalog_text_of(spark, base))


def text_line_scan(spark: SparkSession, base: str) -> DataFrame:
    """Raw catalogue lines decoded so umlauts survive; nothing trimmed or dropped."""
    return catalog_text_of(spark, base)


def drop_marker_lines(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue text without header and separator lines, wherever they occur."""
    return records.drop_marker_lines(catalog_text_of(spark, base), ALL_HEADER_MARKERS)


def fixed_width_to_table(spark: SparkSession, base: str) -> DataFrame:
    """Catalogue text cut into typed station columns by character position."""
    return release_rows_of(spark, base)


def station_columns(spark: SparkSession, base: str) -> DataFrame:
    """The catalogue in browsing columns."""
    return catalog.station_columns(stations_of(spark, base))


def station_listing(spark: SparkSession, base: str) -> DataFrame:
    """The catalogue in browsing columns, numbered in German collation order."""
    return catalog.station_listing(stations_of(spark, base), "de")


def preview_rows(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    """The first 20 catalogue rows by sid, von and then every other column."""
    st = stations_of(spark, base)
    order = [F.col(c).asc_nulls_first() for c in ["sid", "von", "bis", "height", "lat", "lon", "wsname", "state"]]
    out = _preview_rows(st, order, n)
    return out.select(F.col("pos").cast("int").alias("pos"), *STATION_COLUMNS)


def station_report(spark: SparkSession, base: str) -> DataFrame:
    """Every catalogue row with the five tmk statistics of its station.

    Statistics are computed once per observed sid; the catalogue (checked small) is
    broadcast into the join, so the per-sid result is not shuffled again.
    """
    return statistics.station_report(stations_of(spark, base), observations_of(spark, base),
                                     max_stations=MAX_STATION_ROWS)


def _state_of_station(stations: DataFrame) -> DataFrame:
    cur = catalog.current_rows(stations.withColumn("state", trim_ascii("state")), ("state",))
    return cur.select("sid", "state")


def state_statistics(spark: SparkSession, base: str) -> DataFrame:
    """The five tmk statistics per federal state over its catalogued stations' rows."""
    states = bounded_broadcast(_state_of_station(stations_of(spark, base)), MAX_STATION_ROWS)
    obs = observations_of(spark, base).select("sid", "tmk").join(states, "sid")
    return statistics.grouped_statistics(obs, "state").select("state", *STAT_COLUMNS)


def orphan_observations(spark: SparkSession, base: str) -> DataFrame:
    """Observed sids the catalogue does not list, with rows and date range."""
    per = observations_of(spark, base).groupBy("sid").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    return per.join(stations_of(spark, base).select("sid"), "sid", "left_anti")


def stations_without_observations(spark: SparkSession, base: str) -> DataFrame:
    """Catalogued sids with no observation, with name and state of the current row."""
    cur = catalog.current_rows(stations_of(spark, base), ("wsname",)).select("sid", "wsname", "state")
    seen = observations_of(spark, base).select("sid").distinct()
    return cur.join(seen, "sid", "left_anti")


def observations_outside_period(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows of catalogued sids dated outside every operating period, with the
    distance in days to the nearest period edge; repeats included.

    The catalogue becomes one row per sid with its list of periods and, checked small,
    is broadcast, so every observation is measured where it lies, without a shuffle.
    """
    periods = stations_of(spark, base).groupBy("sid").agg(F.collect_set(F.struct("von", "bis")).alias("periods"))
    rows = observations_of(spark, base).select("sid", "date").join(bounded_broadcast(periods, MAX_STATION_ROWS), "sid")

    def days_off(period):
        early = F.when(F.col("date") < period["von"], F.datediff(period["von"], "date"))
        return early.when(F.col("date") > period["bis"], F.datediff("date", period["bis"])).otherwise(0)

    nearest = F.array_min(F.transform("periods", days_off))
    return rows.select("sid", "date", nearest.alias("days_outside")).where(F.col("days_outside") > 0)


def positions_of(spark: SparkSession, base: str) -> DataFrame:
    """sid, lat, lon of each sid's current catalogue row."""
    return catalog.station_positions(stations_of(spark, base))


def nearest_stations(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Each station's three nearest other stations by great-circle distance."""
    return spatial.nearest_neighbours(positions_of(spark, base), k)


def _neighbour_values(days: DataFrame, pairs: DataFrame) -> DataFrame:
    """Each station-day value sent to every station that lists its station as a
    neighbour: (sid, date, ntmk). The pair table is broadcast after a size check,
    so the station-days are not shuffled for this join."""
    pairs = bounded_broadcast(pairs.select("sid", "neighbour_sid"), MAX_NEIGHBOUR_PAIRS)
    sent = days.select(F.col("sid").alias("neighbour_sid"), "date", F.col("tmk").alias("ntmk"))
    return sent.join(pairs, "neighbour_sid").select("sid", "date", "ntmk", "neighbour_sid")


def neighbour_correlation(spark: SparkSession, base: str, min_days: int = 365) -> DataFrame:
    """Pearson correlation of each station's daily tmk with its nearest neighbour's.

    The neighbour's day values are sent to the station, then joined with the
    station's own days on (sid, date); both sides are hash-partitioned on those keys.
    """
    nn = spatial.nearest_neighbours(positions_of(spark, base), 1)
    days = days_of(spark, base).where(F.col("tmk").isNotNull()).select("sid", "date", "tmk")
    j = days.join(_neighbour_values(days, nn), ["sid", "date"])
    # NULL where one side is constant: ``corr`` would divide by zero and fail the job
    spread = F.stddev_pop("tmk") * F.stddev_pop("ntmk")
    per = j.groupBy("sid", "neighbour_sid").agg(
        F.try_divide(F.covar_pop("tmk", "ntmk"), spread).alias("r"), F.count(F.lit(1)).alias("common_days")
    )
    return per.where(F.col("common_days") >= min_days).select("sid", "neighbour_sid", "r", "common_days")


def neighbour_consistency(spark: SparkSession, base: str, radius_km: float = 50.0,
                          min_neighbours: int = 3, max_departure: float = 8.0) -> DataFrame:
    """Station-days whose tmk departs more than 8 degrees from the median of at least
    three neighbours within 50 km reporting that day.

    The station-days are shuffled once, by date. Each is then sent to its station and to
    the neighbours within that partition, where a day's values meet: a group holds at
    most one value per neighbour and is sorted as a small array. The number of partitions
    is given, as the work lies in the values sent and not in the bytes shuffled.
    """
    near = cut_lineage(spatial.neighbours_within(positions_of(spark, base), radius_km).select("sid", "neighbour_sid"))
    itself = near.select("sid", F.col("sid").alias("neighbour_sid")).distinct()
    days = days_of(spark, base).where(F.col("tmk").isNotNull()).select("sid", "date", "tmk")
    days = days.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "date")
    own = F.col("neighbour_sid") == F.col("sid")
    per = _neighbour_values(days, near.unionByName(itself)).groupBy("sid", "date").agg(
        F.max(F.when(own, F.col("ntmk"))).alias("tmk"),
        F.sort_array(F.collect_list(F.when(~own, F.col("ntmk")))).alias("near"),
    )
    n = F.size("near")
    middle = (F.get("near", F.floor((n - 1) / 2).cast("int")) + F.get("near", F.floor(n / 2).cast("int"))) / 2
    per = per.select("sid", "date", "tmk", middle.alias("neighbour_median"), n.alias("neighbours"))
    return per.where(
        (F.col("neighbours") >= min_neighbours)
        & (F.abs(F.col("tmk") - F.col("neighbour_median")) > max_departure)
    ).select("sid", "date", "tmk", "neighbour_median", "neighbours")


def station_homogeneity(spark: SparkSession, base: str, radius_km: float = 100.0) -> DataFrame:
    """Where each station's monthly temperature jumps against that of the neighbour within
    100 km with which it shares the most months."""
    months = cut_lineage(homogeneity.monthly_means(observations_of(spark, base)))
    near = spatial.neighbours_within(positions_of(spark, base), radius_km).select("sid", "neighbour_sid")
    return homogeneity.breaks(months, cut_lineage(homogeneity.best_partners(months, near)), max_stations=MAX_STATION_ROWS)


def national_temperature_series(spark: SparkSession, base: str) -> DataFrame:
    """Nationwide temperature change from year to year, free of changes in the network."""
    return homogeneity.national_series(homogeneity.monthly_means(observations_of(spark, base)), positions_of(spark, base),
                                       max_stations=MAX_STATION_ROWS)


def storm_events(spark: SparkSession, base: str) -> DataFrame:
    """Storms of the record: gales within 100 km and a day of each other, as one event each."""
    places = catalog.current_rows(stations_of(spark, base), ("lat", "lon")).select("sid", "lat", "lon")
    return storms.storms(storms.gales(observations_of(spark, base), places, max_stations=MAX_STATION_ROWS), places, max_stations=MAX_STATION_ROWS)


def temperature_map(spark: SparkSession, base: str) -> DataFrame:
    """Every month's mean temperature at sea level on a grid of half degrees."""
    places = catalog.current_rows(stations_of(spark, base), ("lat", "lon", "height")).select("sid", "lat", "lon", "height")
    months = mapping.sea_level_months(observations_of(spark, base), places, max_stations=MAX_STATION_ROWS)
    return mapping.temperature_grid(months, mapping.points_around(places))


def append_rows(spark: SparkSession, base: str) -> DataFrame:
    """Stored catalogue rows plus the parsed release rows, duplicates kept."""
    rel = release_rows_of(spark, base).select(*STATION_COLUMNS)
    return _append_rows(stations_of(spark, base), rel)


def catalog_release_diff(spark: SparkSession, base: str) -> DataFrame:
    """Stations added, withdrawn, changed or the same between stored catalogue and release."""
    rel = release_rows_of(spark, base).select(*STATION_COLUMNS)
    return release.release_diff(stations_of(spark, base), rel)




STORED_RELEASE_DATE = dt.date(2025, 12, 31)
TEXT_RELEASE_DATE = dt.date(2026, 12, 31)


def station_history_scd(spark: SparkSession, base: str) -> DataFrame:
    """Versioned station dimension over the stored catalogue and the new release."""
    rel = release_rows_of(spark, base).select(*STATION_COLUMNS)
    return release.versioned_dimension([
        (STORED_RELEASE_DATE, stations_of(spark, base)),
        (TEXT_RELEASE_DATE, rel),
    ])


# Jobs of this module that run on a folder of tables.
JOBS = [
    "text_line_scan",
    "drop_marker_lines",
    "fixed_width_to_table",
    "station_columns",
    "station_listing",
    "preview_rows",
    "station_report",
    "state_statistics",
    "orphan_observations",
    "stations_without_observations",
    "observations_outside_period",
    "nearest_stations",
    "neighbour_correlation",
    "neighbour_consistency",
    "append_rows",
    "catalog_release_diff",
    "station_history_scd",
    "station_homogeneity",
    "national_temperature_series",
    "storm_events",
    "temperature_map",
]
