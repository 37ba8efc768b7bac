"""Structured Streaming over a landing folder of observation archives.

Archives are read with the file stream source in ``binaryFile`` format, oldest
modification time first. Each micro-batch inflates its archives with the same
scanner as the batch jobs; an archive is always handled whole inside one batch.

Restarts: the stream's checkpoint (offsets, commits and aggregation state, in the
shared folder) lets a restarted query resume after the last committed batch. Sinks
are written through ``sinks`` with the batch id as an idempotency token, so a batch
replayed after a failure is not applied twice.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stationlake.functions.cleaning import utc_date
from stationlake.functions.moments import STAT_COLUMNS
from stationlake.operators import extremes, records, statistics
from stationlake.plans.archives import problems_from_scan
from stationlake.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from stationlake.sinks.parquet import append_table, replace_table, table_folders
from stationlake.sources.tables import read_table
from stationlake.sources.zip_members import archive_status, member_lines, zip_lines


# Columns of Spark's binaryFile source.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


@dataclass
class StreamPaths:
    """Where a streaming job keeps its output tables and its checkpoint."""

    checkpoint: str
    table: str
    quarantine: str | None = None


INGESTED_SCHEMA = ", ".join(
    f"{f.name} {f.dataType.simpleString()}" for f in OBSERVATION_SCHEMA.fields
) + ", path string"
STATISTICS_SCHEMA = ("sid int, tavg double, tvar double, tskewness double, tkurtosis double, "
                     "tcount bigint")
LATE_SCHEMA = ("path string, delivered date, late_lines bigint, timely_lines bigint, "
               "earliest_date date, latest_date date")
RECORDS_SCHEMA = "path string, sid int, kind string, date date, value double, previous double"
DELIVERY_SCHEMA = "delivery_day date, archives bigint, bad_archives bigint, lines bigint"


def _table_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if table_folders(spark, path) is None:
        return spark.createDataFrame([], schema)
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    return read_table(spark, path).select(*cols)


def ingested_observations(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The observation rows an ingest stream has committed so far (with their path)."""
    return _table_or_empty(spark, paths.table, INGESTED_SCHEMA)


def station_statistics_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The station statistics as of the stream's last batch."""
    return _table_or_empty(spark, paths.table, STATISTICS_SCHEMA)


def late_observations(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Late and timely line counts of every archive processed so far."""
    return _table_or_empty(spark, paths.table, LATE_SCHEMA)


def archive_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None,
                   relative_to: str | None = None) -> DataFrame:
    """Archives landing under ``landing`` as a stream of (path, modificationTime, content).

    Files are taken oldest first. With ``relative_to``, paths are reported relative
    to that folder (with a leading ``/``), so they match the names the delivering
    side used.
    """
    reader = (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", "*.zip")
        .option("recursiveFileLookup", "true")
        .option("latestFirst", "false")
        # The default skips files a week older than the newest one seen; backfills are older.
        .option("maxFileAge", "36500d")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    df = reader.load(landing)
    path = F.col("path")
    if relative_to is not None:
        root = relative_to.rstrip("/")
        path = F.regexp_replace(path, r"^(file:)?" + re.escape(root.removeprefix("file:")), "")
    return df.select(path.alias("path"), "modificationTime", "content")


def _good_rows(scan: DataFrame, keep=()) -> DataFrame:
    return records.delimited_to_table(member_lines(scan, keep), keep=("path", *keep))


def _run(query_builder, trigger_once: bool) -> StreamingQuery:
    q = query_builder.trigger(availableNow=True).start() if trigger_once else \
        query_builder.trigger(processingTime="30 seconds").start()
    if trigger_once:
        q.awaitTermination()
    return q


def ingest_archive_stream(stream: DataFrame, paths: StreamPaths, run_once: bool = True,
                          writer_id: str = "ingest") -> StreamingQuery:
    """Append the parsed rows of each batch of archives to the observation table.

    Per batch: good lines become rows (with the archive path) appended to
    ``paths.table``; bad lines and unreadable archives are appended to
    ``paths.quarantine``. Both appends carry the batch id, so a replay is skipped.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spread = batch.sparkSession.sparkContext.defaultParallelism
        scan = zip_lines(batch, min_partitions=spread, lone_cr=False)
        rows = _good_rows(scan).select(*OBSERVATION_COLUMNS, "path")
        append_table(rows, paths.table, txn=(writer_id, batch_id))
        if paths.quarantine:
            append_table(problems_from_scan(scan), paths.quarantine, txn=(writer_id, batch_id))

    builder = stream.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint)
    return _run(builder, run_once)


def station_statistics_stream(stream: DataFrame, paths: StreamPaths, run_once: bool = True) -> StreamingQuery:
    """Keep per-station tmk statistics up to date as archives arrive.

    A streaming aggregation holds each station's moment buffers in the state store;
    after each batch the complete result (one row per station) replaces the table.
    """
    rows = _good_rows(zip_lines(stream, lone_cr=False))
    stats = statistics.all_station_statistics(rows, marker=None)

    def write(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch.select("sid", *STAT_COLUMNS), paths.table)

    builder = (
        stats.writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", paths.checkpoint)
    )
    return _run(builder, run_once)


def delivery_counts_stream(stream: DataFrame, paths: StreamPaths, run_once: bool = True) -> StreamingQuery:
    """Count archives, unreadable archives and good lines per UTC delivery day.

    The table gets a day's counts once archives of a later day have arrived, and corrected ones when a
    late archive adds to it. The newest day waits in ``<table>_open`` until it is passed or, with
    ``run_once``, the stream ends. State and tables hold one row per calendar day, however
    many archives arrive.
    """
    open_path = f"{paths.table}_open"
    scan = zip_lines(stream, keep=["modificationTime"], lone_cr=False)
    # one projection over the scan: a streaming plan cannot cache, so a second branch
    # over the same stream would inflate every archive twice
    is_archive = F.col("kind") == "archive"
    is_line = (F.col("kind") == "line") & F.coalesce(records.good_observation_line(), F.lit(False))
    per_day = scan.groupBy(utc_date("modificationTime").alias("delivery_day")).agg(
        F.count(F.when(is_archive, 1)).alias("archives"),
        F.count(F.when(is_archive & F.col("problem").isNotNull(), 1)).alias("bad_archives"),
        F.count(F.when(is_line, 1)).alias("lines"),
    )

    def publish_days(rows: DataFrame) -> None:
        replace_table(_replace_days(_table_or_empty(rows.sparkSession, paths.table, DELIVERY_SCHEMA), rows), paths.table)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            changed = _replace_days(_table_or_empty(batch.sparkSession, open_path, DELIVERY_SCHEMA), batch)
            newest = F.lit(changed.agg(F.max("delivery_day")).first()[0]).cast("date")
            publish_days(changed.where(F.col("delivery_day") < newest))
            replace_table(changed.where(F.col("delivery_day") == newest), open_path)
        finally:
            batch.unpersist()

    query = _run(per_day.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", paths.checkpoint), run_once)
    if run_once:
        publish_days(_table_or_empty(stream.sparkSession, open_path, DELIVERY_SCHEMA))
    return query


def _replace_days(counts: DataFrame, newer: DataFrame) -> DataFrame:
    """``counts`` with the days of ``newer`` taken from there."""
    return counts.join(newer.select("delivery_day"), "delivery_day", "left_anti").unionByName(newer)


def delivery_counts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Delivery counts of the days published so far."""
    return _table_or_empty(spark, paths.table, DELIVERY_SCHEMA)


def late_observations_stream(stream: DataFrame, paths: StreamPaths, run_once: bool = True,
                             late_after_days: int = 30, writer_id: str = "late") -> StreamingQuery:
    """Per readable archive: lines more than 30 days older than the UTC delivery day
    (late, backfills) and the others (timely), with the range of observed days.

    An archive never spans batches, so each batch aggregates its own archives and
    appends them; no state is needed.
    """
    scan = zip_lines(stream, keep=["modificationTime"], lone_cr=False)

    def write(batch_scan: DataFrame, batch_id: int) -> None:
        # one row per readable archive (its status) plus one per good line; every row
        # carries the archive's modification time, so one grouping by path does it all
        s = batch_scan.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            readable = archive_status(s, ["modificationTime"]).where(F.col("problem").isNull())
            facts = readable.select(
                "path", "modificationTime", F.lit(None).cast("date").alias("date")
            ).unionByName(_good_rows(s, ["modificationTime"]).select("path", "modificationTime", "date"))
            delivered = utc_date("modificationTime")
            late = F.col("date") < F.date_sub(delivered, late_after_days)
            per = facts.groupBy("path").agg(
                F.min(delivered).alias("delivered"),
                F.count(F.when(late, 1)).alias("late_lines"),
                F.count(F.when(~late, 1)).alias("timely_lines"),
                F.min("date").alias("earliest_date"),
                F.max("date").alias("latest_date"),
            )
            append_table(per, paths.table, txn=(writer_id, batch_id))
        finally:
            s.unpersist()

    builder = scan.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint)
    return _run(builder, run_once)


def new_records_stream(stream: DataFrame, paths: StreamPaths, history: DataFrame | None = None, run_once: bool = True,
                       writer_id: str = "records") -> StreamingQuery:
    """Append the station records that each batch of archives breaks: a maximum above or a
    minimum below everything in ``history`` (observation rows) and in earlier archives.

    The standing extremes, one row per station, are kept beside the table in
    ``<table>_standing``; the first batch takes them from ``history``. Archives of one batch count in order of
    modification time and path, so batches may be cut anywhere as long as they arrive in that
    order, as ``archive_stream`` gives them. Records are appended under the batch's number before the
    extremes move on, so a replayed batch neither loses nor repeats one.
    """
    standing_path = f"{paths.table}_standing"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = _good_rows(zip_lines(batch, min_partitions=spark.sparkContext.defaultParallelism, keep=["modificationTime"], lone_cr=False), ["modificationTime"])
        if table_folders(spark, standing_path) is None:
            empty = spark.createDataFrame([], "sid int, high double, low double")
            replace_table(empty if history is None else extremes.station_extremes(history), standing_path)
        standing = read_table(spark, standing_path)
        found = extremes.archive_extremes(rows).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            append_table(extremes.broken_records(found, standing), paths.table, txn=(writer_id, batch_id))
            replace_table(extremes.merge_extremes(standing, found), standing_path)
        finally:
            found.unpersist()

    builder = stream.writeStream.foreachBatch(write).option("checkpointLocation", paths.checkpoint)
    return _run(builder, run_once)


def new_records(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The station records broken so far."""
    return _table_or_empty(spark, paths.table, RECORDS_SCHEMA)
