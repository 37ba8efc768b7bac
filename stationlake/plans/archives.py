"""Jobs over delivered observation archives (the ``archives`` listing table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.text import trim_ascii
from stationlake.operators import cleaning, records
from stationlake.schemas import (
    DOUBLE_COLUMNS,
    OBSERVATION_COLUMNS,
    OBSERVATION_HEADER_MARKER,
    QUALITY_COLUMNS,
    observation_fields,
)
from stationlake.sources.tables import read_table, table_path
from stationlake.sources.zip_members import member_lines, zip_lines

ARCHIVES = "archives"
LINE_KEYS = ("path", "member", "line_no")


def archives_of(spark: SparkSession, base: str) -> DataFrame:
    """The archive listing table: path, modificationTime, length, content."""
    return read_table(spark, table_path(base, ARCHIVES))


def scan_of(spark: SparkSession, base: str, lone_cr: bool = True) -> DataFrame:
    """Lines and archive problems of every archive (see ``zip_lines``)."""
    return zip_lines(archives_of(spark, base), min_partitions=spark.sparkContext.defaultParallelism,
                     lone_cr=lone_cr)


def zip_member_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every text line of every data member of every readable archive."""
    return member_lines(scan_of(spark, base))


def data_lines(spark: SparkSession, base: str) -> DataFrame:
    """Member lines without headers and with at least the 18 typed fields."""
    lines = records.without_headers(zip_member_scan(spark, base))
    return records.with_full_fields(lines)


def _field(i: int):
    return F.get(F.split(F.col("value"), ";", -1), i)


def delimited_to_table(spark: SparkSession, base: str) -> DataFrame:
    """Good observation lines of all archives as typed rows with their source line."""
    return records.delimited_to_table(zip_member_scan(spark, base))


def _field_texts(spark: SparkSession, base: str, columns) -> DataFrame:
    pos = {n: p for n, p, _ in observation_fields()}
    return data_lines(spark, base).select(*LINE_KEYS, *[_field(pos[c]).alias(c) for c in columns])


def clean_int_columns(spark: SparkSession, base: str) -> DataFrame:
    """Quality-code fields of every full data line as integers (marker and junk NULL)."""
    return cleaning.clean_int_columns(_field_texts(spark, base, QUALITY_COLUMNS), QUALITY_COLUMNS)


def clean_double_columns(spark: SparkSession, base: str) -> DataFrame:
    """Measure fields of every full data line as doubles (marker and junk NULL)."""
    return cleaning.clean_double_columns(_field_texts(spark, base, DOUBLE_COLUMNS), DOUBLE_COLUMNS)


def parse_date_columns(spark: SparkSession, base: str) -> DataFrame:
    """The date field of every full data line: trimmed text and the real date or NULL."""
    texts = data_lines(spark, base).select(*LINE_KEYS, trim_ascii(_field(1)).alias("raw"))
    return cleaning.parse_date_columns(texts.withColumn("date", F.col("raw")), ["date"])


def problems_from_scan(scan: DataFrame) -> DataFrame:
    """Archive-level and line-level problems of a scan: path, member, line_no, reason, text.

    One projection over the scan, so the archives are inflated once even when the
    scan is not cached.
    """
    is_archive = F.col("kind") == "archive"
    header = F.col("value").contains(OBSERVATION_HEADER_MARKER)
    reason = F.when(is_archive, F.col("problem")).when(~header, records.observation_line_problem())
    return scan.select(
        "path", "member", "line_no", reason.alias("reason"),
        F.when(~is_archive, F.col("value")).alias("text"),
    ).where(F.col("reason").isNotNull())


def checked_scan(scan: DataFrame, keep=()) -> DataFrame:
    """Everything a scan found, once: typed observation columns, ``path``, ``member``,
    ``line_no``, the ``keep`` columns, and for what gives no row its ``reason`` and ``text``."""
    found = scan.where((F.col("kind") == "line") | F.col("problem").isNotNull()).select(
        *LINE_KEYS, *keep, F.col("problem").alias("unreadable"), F.coalesce("value", F.lit("")).alias("value"))
    checked = records.checked_observation_lines(found)
    reason = F.coalesce("unreadable", "problem")
    text = F.when(F.col("problem").isNotNull() & F.col("unreadable").isNull(), F.col("value"))
    return checked.select(*OBSERVATION_COLUMNS, *LINE_KEYS, *keep, reason.alias("reason"), text.alias("text"))


def validate_archives(spark: SparkSession, base: str) -> DataFrame:
    """Every problem that keeps an archive or a line from loading."""
    return problems_from_scan(scan_of(spark, base, lone_cr=False))


# Jobs of this module that run on a folder of tables.
JOBS = [
    "zip_member_scan",
    "delimited_to_table",
    "clean_int_columns",
    "clean_double_columns",
    "parse_date_columns",
    "validate_archives",
]
