"""The five statistics of a measure: for one station, per station, per any key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.cleaning import null_marker
from stationlake.functions.moments import five_statistics
from stationlake.functions.text import trim_ascii
from stationlake.operators.catalog import current_rows
from stationlake.operators.joins import bounded_broadcast
from stationlake.schemas import MISSING_MARKER


def _measure(measure: str, marker):
    return null_marker(measure, marker) if marker is not None else F.col(measure)


def station_statistics(obs: DataFrame, sid: int, measure: str = "tmk",
                       marker: int | None = MISSING_MARKER) -> DataFrame:
    """Statistics of one station's measure: exactly one row, even with no observations.

    The equality filter reaches the Parquet scan and only ``sid`` and the measure are
    read. A global aggregate always yields one row.
    """
    return obs.where(F.col("sid") == F.lit(sid)).agg(*five_statistics(_measure(measure, marker)))


def grouped_statistics(df: DataFrame, keys, measure: str = "tmk",
                       marker: int | None = MISSING_MARKER) -> DataFrame:
    """Statistics per group; partial moments merge after a single shuffle on the keys."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(*five_statistics(_measure(measure, marker)))


def all_station_statistics(obs: DataFrame, measure: str = "tmk",
                           marker: int | None = MISSING_MARKER) -> DataFrame:
    """Statistics for every observed station in one pass (tcount 0 if all missing)."""
    return grouped_statistics(obs, "sid", measure, marker)


def record_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named table with its row count, repeats included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out



def station_report(stations: DataFrame, obs: DataFrame, measure: str = "tmk",
                   marker: int | None = MISSING_MARKER, max_stations: int = 100_000) -> DataFrame:
    """Every catalogue row (sid, wsname) with the five statistics of its station.

    Statistics are computed once per observed sid (partial aggregation, one shuffle);
    the catalogue rows are broadcast into the join when at most ``max_stations``, so
    the per-sid result is not shuffled again. A station without observations has
    tcount 0 and NULL statistics; observations of uncatalogued sids do not appear.
    """
    stats = all_station_statistics(obs, measure, marker)
    listed = bounded_broadcast(stations.select("sid", "wsname"), max_stations)
    joined = stats.join(listed, "sid", "right")
    return joined.select(
        "sid", "wsname", "tavg", "tvar", "tskewness", "tkurtosis",
        F.coalesce(F.col("tcount"), F.lit(0).cast("bigint")).alias("tcount"),
    )


def station_overview(stations: DataFrame, obs: DataFrame, max_stations: int = 100_000) -> DataFrame:
    """One row per catalogued sid: name and state of its current catalogue row, the date of
    its last observation and the five tmk statistics (tcount 0 if it has none)."""
    names = stations.withColumns({"wsname": trim_ascii("wsname"), "state": trim_ascii("state")})
    listed = bounded_broadcast(current_rows(names, ("wsname", "state")).select("sid", "wsname", "state"), max_stations)
    found = obs.groupBy("sid").agg(F.max("date").alias("last_date"), *five_statistics(_measure("tmk", MISSING_MARKER)))
    joined = found.join(listed, "sid", "right")
    return joined.select("sid", "wsname", "state", "last_date", "tavg", "tvar", "tskewness", "tkurtosis",
                         F.coalesce("tcount", F.lit(0).cast("bigint")).alias("tcount"))
