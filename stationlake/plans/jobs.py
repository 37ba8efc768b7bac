"""Jobs that write tables: ingest, cleaning, upserts, overwrite and append.

Each library function takes explicit source DataFrames or paths and target paths
and returns a report; writes go through ``sinks`` so a failed run leaves the
previous table version readable. The ``(spark, base)`` functions at the end run a
job on a folder of tables, write into a fresh folder under the session's shared
folder and return the written table read back.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stationlake.operators import records, release, statistics
from stationlake.operators.catalog import current_rows
from stationlake.operators.joins import bounded_broadcast
from stationlake.operators.observations import dedupe, null_markers
from stationlake.operators.runs import missing_periods
from stationlake.plans.analysis import observations_of, stations_of
from stationlake.plans.archives import archives_of, checked_scan
from stationlake.plans.catalog import catalog_text_of, release_rows_of
from stationlake.schemas import LEGACY_CHARSET, MEASURE_COLUMNS, OBSERVATION_COLUMNS, STATION_COLUMNS
from stationlake.session import cut_lineage, hadoop_path, partitions_for, work_path
from stationlake.sinks.parquet import (
    WriteReport,
    append_table,
    new_folder,
    observed_rows,
    publish,
    remove_folder,
    replace_table,
    write_data,
)
from stationlake.sources.tables import read_observations, read_table, table_path
from stationlake.sources.text_lines import read_numbered_lines
from stationlake.sources.zip_members import member_lines, read_archive_files, zip_lines

log = logging.getLogger(__name__)

# Upper bound on the rows that tell every task which station-days are delivered (64 days of
# a station in each, tens of MB); above it they are joined by a shuffle.
MAX_DELIVERED_KEYS = 5_000_000
# The same for whole delivered rows (18 numbers each, about 150 bytes).
MAX_DELIVERED_ROWS = 500_000


@dataclass
class LoadReport:
    """Outcome of a load: the table write and the quarantine write."""

    table: WriteReport
    quarantine: WriteReport

    @property
    def rows_written(self) -> int:
        return self.table.rows_written


def parsed_archive_rows(scan: DataFrame, keep=("path", "member", "line_no")) -> DataFrame:
    """Typed observation rows of the good lines of a ``zip_lines`` scan."""
    carried = [c for c in keep if c not in ("path", "member", "line_no")]
    return records.delimited_to_table(member_lines(scan, carried), keep=keep)


def _delivered_lines(archives: DataFrame, keep=()) -> DataFrame:
    """Every line and unreadable archive of the archives, typed; each is inflated once."""
    spread = archives.sparkSession.sparkContext.defaultParallelism
    return checked_scan(zip_lines(archives, keep=keep, min_partitions=spread, lone_cr=False), keep)


def _write_apart(lines: DataFrame, target: str, quarantine: str) -> LoadReport:
    """Write the good lines to a new data folder of ``target`` and the others to one of
    ``quarantine``, in one pass over the lines. Nothing is published.

    The rows are written in two partitions, and the folder of the second is then renamed
    into the quarantine table, so both tables must lie on one file system.
    """
    spark, bad = lines.sparkSession, F.col("reason").isNotNull()
    folder, aside, seen = new_folder("load"), new_folder("load"), Observation(f"load_{uuid.uuid4().hex[:8]}")
    counted = lines.withColumn("set_aside", bad).observe(
        seen, F.count_if(~bad).alias("good"), F.count_if(bad).alias("bad"))
    try:
        counted.sortWithinPartitions("set_aside", "sid", "date").write.partitionBy("set_aside").parquet(f"{target}/{folder}")
        empty = spark.createDataFrame([], lines.schema)
        for part in ("false", "true"):
            fs, p = hadoop_path(spark, f"{target}/{folder}/set_aside={part}")
            if not fs.exists(p):
                empty.write.parquet(f"{target}/{folder}/set_aside={part}")
        fs.mkdirs(hadoop_path(spark, quarantine)[1])
        if not fs.rename(p, hadoop_path(spark, f"{quarantine}/{aside}")[1]):
            raise OSError(f"cannot move the lines set aside to {quarantine}")
    except Exception:
        remove_folder(spark, f"{target}/{folder}")
        raise
    return LoadReport(WriteReport(target, f"{folder}/set_aside=false", observed_rows(seen, "good")),
                      WriteReport(quarantine, aside, observed_rows(seen, "bad")))


def load_observations(archives: DataFrame, target: str, quarantine: str) -> LoadReport:
    """Replace the observation table with every good line of every archive.

    The quarantine takes bad lines with path, member, line number, reason and text,
    unreadable archives and archives without a data member. Both tables are written in one
    pass and published when both are complete; a run that fails leaves the old ones. They
    share their columns: read the table with ``read_observations``.
    """
    report = _write_apart(_delivered_lines(archives), target, quarantine)
    for done in (report.quarantine, report.table):
        publish(archives.sparkSession, done.path, [done.folder])
    log.info("observations: %d rows written to %s", report.rows_written, target)
    return report


def _bad_catalog_lines(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("problem").isNotNull()).select(
        "line_no", F.col("problem").alias("reason"), F.col("value").alias("text"))


def load_stations(lines: DataFrame, target: str, quarantine: str) -> LoadReport:
    """Replace the station table with the good lines of decoded catalogue text
    (``line_no``, ``value``); bad lines go to the quarantine with line number,
    reason and text."""
    checked = records.checked_catalog_lines(lines)
    good = checked.where(F.col("problem").isNull()).select(*records.station_columns_from_text())
    table = replace_table(good, target, sort_by=["sid"])
    bad = replace_table(_bad_catalog_lines(checked), quarantine)
    log.info("stations: %d rows written to %s", table.rows_written, target)
    return LoadReport(table, bad)


@dataclass
class CleanReport:
    """Rows read from the source and written to the cleaned table."""

    rows_read: int
    table: WriteReport


def clean_observations(obs: DataFrame, target: str, partitions: int | None = None) -> CleanReport:
    """Rewrite observations with markers as NULL and exact repeats collapsed, range
    clustered and sorted by sid and date so per-station reads skip most files.

    ``partitions`` sets the number of output ranges (files); size it from the input
    (``session.partitions_for``) so files stay near a fixed size at any scale.
    """
    seen = Observation("clean_read")
    counted = obs.observe(seen, F.count(F.lit(1)).alias("rows"))
    cleaned = dedupe(null_markers(counted))
    table = replace_table(cleaned, target, cluster_by=["sid", "date"], sort_by=["sid", "date"],
                          partitions=partitions)
    report = CleanReport(observed_rows(seen), table)
    log.info("clean: %d rows read, %d written", report.rows_read, table.rows_written)
    return report


def latest_delivered(parsed: DataFrame) -> DataFrame:
    """Per station-day the line delivered last, with the ``path`` of its archive.

    ``parsed``: typed archive rows with path, member, line_no and the archive's
    modificationTime. The latest archive wins, then the greatest path, member and line: one
    aggregate (``max_by``), reduced map-side, so a station-day delivered many times stays
    cheap. The result is checkpointed, as it is counted and then used more than once.
    """
    order = F.struct("modificationTime", "path", "member", "line_no")
    latest = parsed.groupBy("sid", "date").agg(F.max_by(F.struct(*MEASURE_COLUMNS, "path"), order).alias("r"))
    return cut_lineage(latest.select("sid", "date", *[F.col(f"r.{c}").alias(c) for c in [*MEASURE_COLUMNS, "path"]]))


def with_delivered(history: DataFrame, latest: DataFrame) -> DataFrame:
    """History with a column ``delivered``: whether ``latest`` has the row's station-day.

    The delivered days are broadcast as bits, 64 days of a station in one row, so the history
    is marked where it lies and a station-day stored many times never gathers in one task.
    """
    day = F.unix_date("date")
    block, bit = F.floor(day / 64), F.pmod(day, F.lit(64))
    days = latest.groupBy(F.col("sid").alias("of_sid"), block.alias("of_block")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("days"))
    marked = history.join(bounded_broadcast(days, MAX_DELIVERED_KEYS),
                          (F.col("sid") == F.col("of_sid")) & (block == F.col("of_block")), "left")
    found = F.coalesce(F.getbit("days", bit) == 1, F.lit(False))
    return marked.withColumn("delivered", found).drop("of_sid", "of_block", "days")


def merge_recent(history: DataFrame, parsed: DataFrame) -> DataFrame:
    """History with every delivered station-day replaced by its latest delivered line (see
    ``latest_delivered``)."""
    latest = latest_delivered(parsed).select(*OBSERVATION_COLUMNS)
    kept = with_delivered(history, latest).where(~F.col("delivered"))
    return kept.select(*OBSERVATION_COLUMNS).unionByName(latest)


def revisions(history: DataFrame, parsed: DataFrame) -> DataFrame:
    """What the deliveries change: (sid, date, change, measures, path) per delivered
    station-day, ``parsed`` being as in ``latest_delivered``.

    ``change`` is 'new' where nothing is stored, 'same' where a stored row equals the line in
    every measure, else 'revised', with the names of the ``measures`` whose delivered value no
    stored row has. Each stored row is compared where it lies and becomes one number, a bit per
    equal measure; a station-day's rows are then merged by OR, so its copies never gather.
    """
    latest = latest_delivered(parsed)
    names = sorted(MEASURE_COLUMNS)
    new = latest.select("sid", "date", F.struct(*MEASURE_COLUMNS).alias("line"))
    # rows of other days stay where they are, even where the lines are too many to broadcast
    touched = with_delivered(history, latest).where("delivered").select(*OBSERVATION_COLUMNS)
    rows = null_markers(touched).join(bounded_broadcast(new, MAX_DELIVERED_ROWS), ["sid", "date"])
    equal = F.lit(0)
    for i, name in enumerate(names):
        equal = equal + F.when(F.col(name).eqNullSafe(F.col(f"line.{name}")), 1 << i).otherwise(0)
    every = (1 << len(names)) - 1
    stored = rows.select("sid", "date", equal.alias("equal")).groupBy("sid", "date").agg(
        F.bit_or("equal").alias("found"), F.max(F.col("equal") == every).alias("same"))
    known = latest.select("sid", "date", "path").join(stored, ["sid", "date"], "left")
    change = F.when(F.col("same").isNull(), "new").when(F.col("same"), "same").otherwise("revised")
    changed = F.array_compact(F.array(*[F.when(F.col("found").bitwiseAND(1 << i) == 0, name) for i, name in enumerate(names)]))
    return known.select("sid", "date", change.alias("change"),
                        F.when(change == "revised", changed).otherwise(F.array().cast("array<string>")).alias("measures"), "path")


def _parsed_lines(archives: DataFrame) -> DataFrame:
    """Good lines of the archives as typed rows, with what orders the deliveries."""
    keep = ("path", "member", "line_no", "modificationTime")
    scan = zip_lines(archives, keep=["modificationTime"], lone_cr=False,
                     min_partitions=archives.sparkSession.sparkContext.defaultParallelism)
    return parsed_archive_rows(scan, keep)


def upsert_observations(history: DataFrame, archives: DataFrame, target: str) -> WriteReport:
    """Write ``merge_recent`` of the history and the archives as the new table.

    ``target`` may be the history's own table: the new rows land in a new data folder and
    become current only when it is published.
    """
    return replace_table(merge_recent(history, _parsed_lines(archives)), target, sort_by=["sid", "date"])


@dataclass
class RefreshReport:
    """Rows written by a refresh: to both tables and to both quarantines."""

    observations: WriteReport
    stations: WriteReport
    bad_observations: WriteReport
    bad_stations: WriteReport


def refresh_store(history: DataFrame, archives: DataFrame, stored: DataFrame, catalog_lines: DataFrame,
                  observations: str, stations: str, quarantine: str) -> RefreshReport:
    """Bring the observation and the station table up to date in one run.

    The observations take the latest delivered line of every station-day in ``archives``, the
    stations the last good line of every station in ``catalog_lines`` (decoded text). What
    cannot be read goes to ``<quarantine>/observations`` and ``<quarantine>/stations`` with the
    reason. Everything is written first and published only then, so a run that fails leaves
    both tables as they were. The targets may be the tables read; a second run on the same
    deliveries writes the same rows again.
    """
    spark = history.sparkSession
    checked = records.checked_catalog_lines(catalog_lines)
    # the parsed lines are staged beside the quarantine, so that the archives are inflated once
    lines = _write_apart(_delivered_lines(archives, ["modificationTime"]), f"{quarantine}/staged", f"{quarantine}/observations")
    made = [lines.quarantine]
    try:
        parsed = spark.read.parquet(f"{lines.table.path}/{lines.table.folder}")
        made.append(write_data(merge_recent(history, parsed), observations, sort_by=["sid", "date"]))
        release_rows = records.fixed_width_to_table(catalog_lines)
        made.append(write_data(release.upsert_release(stored, release_rows), stations, sort_by=["sid"]))
        made.append(write_data(_bad_catalog_lines(checked), f"{quarantine}/stations"))
    except Exception:
        for done in made:
            remove_folder(spark, f"{done.path}/{done.folder}")
        raise
    finally:
        remove_folder(spark, f"{lines.table.path}/{lines.table.folder.split('/')[0]}")
    for done in made:
        publish(spark, done.path, [done.folder])
    bad_observations, merged, updated, bad_stations = made
    log.info("refresh: %d observations, %d stations written", merged.rows_written, updated.rows_written)
    return RefreshReport(merged, updated, bad_observations, bad_stations)


def upsert_stations(stored: DataFrame, release_rows: DataFrame, target: str) -> WriteReport:
    """Write the stored catalogue with a release applied as the new table version."""
    return replace_table(release.upsert_release(stored, release_rows), target, sort_by=["sid"])


def ingest_archive_files(spark: SparkSession, paths, target: str, quarantine: str) -> LoadReport:
    """Load observation archives found at ``paths`` (files, folders or globs of ZIP
    files) as the whole observation table in one write."""
    return load_observations(read_archive_files(spark, paths), target, quarantine)


def ingest_catalog_files(spark: SparkSession, paths, target: str, quarantine: str,
                         charset: str = LEGACY_CHARSET) -> LoadReport:
    """Load station catalogue text files at ``paths`` (fixed-width, ``charset``) as
    the whole station table; bad lines go to the quarantine with their line number."""
    lines = read_numbered_lines(spark, paths, charset).select("line_no", "value")
    return load_stations(lines, target, quarantine)


# ---- jobs over a folder of tables -------------------------------------------------

def ingest_observations(spark: SparkSession, base: str) -> DataFrame:
    """Load all archives into a new observation table; returns the table read back."""
    target = work_path(spark, "observations")
    load_observations(archives_of(spark, base), target, work_path(spark, "observations_quarantine"))
    return read_observations(spark, target)


def ingest_stations(spark: SparkSession, base: str) -> DataFrame:
    """Load the catalogue text into a new station table; returns the table read back."""
    target = work_path(spark, "stations")
    load_stations(catalog_text_of(spark, base), target, work_path(spark, "stations_quarantine"))
    return read_table(spark, target).select(*STATION_COLUMNS)


def clean_history(spark: SparkSession, base: str) -> DataFrame:
    """Write the cleaned, de-duplicated, clustered history; returns it read back."""
    target = work_path(spark, "history_clean")
    source = table_path(base, "obs_history")
    # files near 256 MB at scale; at least one range per core on small inputs
    ranges = max(partitions_for(spark, source), spark.sparkContext.defaultParallelism)
    clean_observations(observations_of(spark, base), target, ranges)
    return read_table(spark, target).select(*OBSERVATION_COLUMNS)


def parquet_overwrite(spark: SparkSession, base: str) -> DataFrame:
    """Write the station catalogue as the whole content of a table; read it back."""
    target = work_path(spark, "stations_copy")
    replace_table(stations_of(spark, base), target)
    return read_table(spark, target).select(*STATION_COLUMNS)


def parquet_append(spark: SparkSession, base: str) -> DataFrame:
    """Append the observation table twice to an empty table; read it back."""
    target = work_path(spark, "observations_twice")
    obs = observations_of(spark, base)
    append_table(obs, target)
    append_table(obs, target)
    return read_table(spark, target).select(*OBSERVATION_COLUMNS)


def upsert_recent_observations(spark: SparkSession, base: str) -> DataFrame:
    """Merge archive rows into the history as a new table; returns it read back."""
    target = work_path(spark, "history_merged")
    upsert_observations(observations_of(spark, base), archives_of(spark, base), target)
    return read_table(spark, target).select(*OBSERVATION_COLUMNS)


def observation_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Station-days that archives bring anew or with other values than the history."""
    return revisions(observations_of(spark, base), _parsed_lines(archives_of(spark, base)))


def redelivery_requests(spark: SparkSession, base: str) -> DataFrame:
    """Periods that a station of the new catalogue should have reported, but that neither the
    history nor an archive holds, with the station's name."""
    listed = release_rows_of(spark, base)
    held = observations_of(spark, base).select("sid", "date").unionByName(_parsed_lines(archives_of(spark, base)).select("sid", "date"))
    names = current_rows(listed, ("wsname",)).select("sid", "wsname")
    gaps = missing_periods(listed.select("sid", "von", "bis"), held)
    return gaps.join(names, "sid").select("sid", "first_date", "last_date", "days", "wsname")


def refresh_climate_store(spark: SparkSession, base: str) -> DataFrame:
    """Refresh both tables from the deliveries into new ones; returns every station of the
    new catalogue with its last day and the five tmk statistics."""
    root = work_path(spark, "refresh")
    observations, stations = f"{root}/obs_history.parquet", f"{root}/station_catalog.parquet"
    refresh_store(observations_of(spark, base), archives_of(spark, base), stations_of(spark, base),
                  catalog_text_of(spark, base), observations, stations, f"{root}/quarantine")
    return statistics.station_overview(stations_of(spark, root), observations_of(spark, root))


def upsert_station_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Apply the catalogue release to the stored catalogue as a new table."""
    target = work_path(spark, "stations_updated")
    upsert_stations(stations_of(spark, base), release_rows_of(spark, base), target)
    return read_table(spark, target).select(*STATION_COLUMNS)


# Jobs of this module that run on a folder of tables.
JOBS = [
    "ingest_observations",
    "ingest_stations",
    "clean_history",
    "parquet_overwrite",
    "parquet_append",
    "upsert_recent_observations",
    "upsert_station_catalog",
    "observation_revisions",
    "refresh_climate_store",
    "redelivery_requests",
]
