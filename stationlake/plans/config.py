"""Jobs over JSON job configuration documents (the ``job_config`` table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.operators import climate
from stationlake.operators.joins import bounded_broadcast
from stationlake.operators.tables import keyed_lookup as _keyed_lookup
from stationlake.plans.analysis import days_of
from stationlake.plans.catalog import MAX_STATION_ROWS
from stationlake.sources.json_records import json_array_elements
from stationlake.sources.tables import read_table, table_path

CONFIG = "job_config"
# Settings a job may read from its record, in the order they are reported.
SETTING_FIELDS = ["outPath", "pqFile", "inPath", "inFile", "catalogFile", "wsStation"]
# Known record fields, in the order they are reported; other fields follow.
RECORD_FIELDS = ["object", *SETTING_FIELDS[:5], "wsStation", "note"]
SETTINGS_SCHEMA = (
    "struct<object: string, outPath: string, pqFile: string, inPath: string, "
    "inFile: string, catalogFile: string, wsStation: array<bigint>>"
)


def config_documents(spark: SparkSession, base: str) -> DataFrame:
    """Configuration documents: path, text (a JSON array of records)."""
    return read_table(spark, table_path(base, CONFIG))


def json_multiline_scan(spark: SparkSession, base: str) -> DataFrame:
    """One row per record of every configuration document, union of fields as columns."""
    rows = json_array_elements(config_documents(spark, base), order=RECORD_FIELDS)
    return rows.drop("pos")


def keyed_lookup(spark: SparkSession, base: str, key: str = "Data") -> DataFrame:
    """Every record whose trimmed object equals the key, with outPath and pqFile."""
    rows = json_array_elements(config_documents(spark, base), order=RECORD_FIELDS)
    return _keyed_lookup(rows, key, ["outPath", "pqFile"])


def resolved_settings(docs: DataFrame) -> DataFrame:
    """Per distinct trimmed object name, the settings of its first record (documents
    by path, records by position). The element schema is fixed, so no inference pass."""
    rows = json_array_elements(docs, schema=SETTINGS_SCHEMA)
    rows = rows.where(F.col("object").isNotNull()).withColumn("object", F.trim("object"))
    first = rows.groupBy("object").agg(
        F.min_by(F.struct(*SETTING_FIELDS), F.struct("path", "pos")).alias("s")
    )
    return first.select("object", *[F.col(f"s.{f}").alias(f) for f in SETTING_FIELDS])


def config_settings(spark: SparkSession, base: str) -> DataFrame:
    """The settings each job reads: first record per trimmed object name."""
    return resolved_settings(config_documents(spark, base))


def seasonal_station_profile(spark: SparkSession, base: str, job: str = "Season") -> DataFrame:
    """Climate by meteorological season for the stations the job's record lists.

    The station list comes from the resolved settings of ``job`` (its ``wsStation``);
    it is joined, never collected, and broadcast only below a checked row count.
    """
    settings = config_settings(spark, base).where(F.col("object") == F.lit(job))
    listed = settings.select(F.explode("wsStation").alias("sid"))
    wanted = listed.select(F.col("sid").cast("int").alias("sid")).distinct()
    days = days_of(spark, base).join(bounded_broadcast(wanted, MAX_STATION_ROWS), "sid", "left_semi")
    return climate.seasonal_profile(days)


# Jobs of this module that run on a folder of tables.
JOBS = [
    "json_multiline_scan",
    "keyed_lookup",
    "config_settings",
    "seasonal_station_profile",
]
