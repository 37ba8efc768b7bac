"""Stored tables: published tables and schema-checked scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stationlake.schemas import OBSERVATION_SCHEMA, STATION_SCHEMA
from stationlake.sinks.parquet import table_folders


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with another type."""


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``sinks`` (what its pointer names) or any plain Parquet path."""
    folders = table_folders(spark, path)
    if folders is None:
        return spark.read.parquet(path)
    return spark.read.parquet(*[f"{path}/{f}" for f in folders])


def check_schema(df: DataFrame, declared: T.StructType, table: str = "table") -> DataFrame:
    """Project ``df`` onto the declared columns, refusing missing or mistyped ones.

    Columns bind by name; the check runs on the plan, before any data is read. The
    projection lets the Parquet scan read only declared columns.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    for f in declared.fields:
        if f.name not in have:
            raise SchemaMismatch(f"{table}: column {f.name} is missing")
        if have[f.name] != f.dataType:
            raise SchemaMismatch(
                f"{table}: column {f.name} is {have[f.name].simpleString()}, "
                f"declared {f.dataType.simpleString()}"
            )
    return df.select(*[f.name for f in declared.fields])


def read_observations(spark: SparkSession, path: str) -> DataFrame:
    """The stored observation table, checked against the declared observation schema."""
    return check_schema(read_table(spark, path), OBSERVATION_SCHEMA, "observations")


def read_stations(spark: SparkSession, path: str) -> DataFrame:
    """The stored station table, checked against the declared station schema."""
    return check_schema(read_table(spark, path), STATION_SCHEMA, "stations")
