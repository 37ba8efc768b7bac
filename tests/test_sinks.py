"""Table replace and append through the pointer file, including a failed write."""

import pytest
from pyspark.sql import functions as F

from stationlake.sinks.parquet import append_table, replace_table
from stationlake.sources.tables import SchemaMismatch, check_schema, read_table
from stationlake.schemas import STATION_SCHEMA


def test_replace_then_failed_replace_keeps_previous(spark, scratch):
    target = f"{scratch}/t"
    first = spark.range(10).withColumnRenamed("id", "x")
    rep = replace_table(first, target)
    assert rep.rows_written == 10
    second = spark.range(3).withColumnRenamed("id", "x")
    replace_table(second, target)
    assert sorted(r.x for r in read_table(spark, target).collect()) == [0, 1, 2]
    failing = spark.range(100).select(
        F.when(F.col("id") == 50, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("x")
    )
    with pytest.raises(Exception):
        replace_table(failing, target)
    assert sorted(r.x for r in read_table(spark, target).collect()) == [0, 1, 2]


def test_append_keeps_rows_and_duplicates_and_replays_are_skipped(spark, scratch):
    target = f"{scratch}/a"
    df = spark.createDataFrame([(1, "a"), (1, "a")], "k int, v string")
    append_table(df, target, txn=("w", 0))
    append_table(df, target, txn=("w", 1))
    skipped = append_table(df, target, txn=("w", 1))
    assert skipped.rows_written == 0
    assert read_table(spark, target).count() == 4


def test_schema_check_names_the_column(spark):
    bad = spark.createDataFrame([(1, "x")], "sid long, wsname string")
    with pytest.raises(SchemaMismatch, match="sid"):
        check_schema(bad, STATION_SCHEMA, "stations")


def test_failed_write_leaves_no_data_folder(spark, scratch):
    import os

    target = f"{scratch}/f"
    replace_table(spark.range(2), target)
    failing = spark.range(10).select(F.when(F.col("id") == 5, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        replace_table(failing, target)
    data = [d for d in os.listdir(target) if d.startswith("_d")]
    assert len(data) == 1


def test_data_is_seen_only_once_published(spark, scratch):
    from stationlake.sinks.parquet import publish, table_folders, write_data

    one, two = f"{scratch}/one", f"{scratch}/two"
    replace_table(spark.range(1), one)
    assert table_folders(spark, two) is None
    written = [write_data(spark.range(5), one), write_data(spark.range(6), two)]
    assert read_table(spark, one).count() == 1 and table_folders(spark, two) is None
    for done in written:
        publish(spark, done.path, [done.folder])
    assert [read_table(spark, t).count() for t in (one, two)] == [5, 6]
