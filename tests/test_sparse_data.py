"""Jobs on sparse but valid data: constant stations, few training rows, late archives.

All rows and files here are made up for the tests.
"""

import os
import time

import pytest
from pyspark.sql import functions as F

from stationlake.operators.models import fit_tmk_from_extremes
from stationlake.operators.quality import range_violations
from stationlake.sinks import append_table, replace_table
from stationlake.sources import read_table
from stationlake.streaming import StreamPaths, archive_stream, delivery_counts, delivery_counts_stream


@pytest.mark.parametrize(("rows", "expected"), [
    ([(5.0, 9.0, 1.0)], (5.0, 0.0, 0.0)),
    ([(5.0, 9.0, 1.0), (7.0, 11.0, 3.0), (9.0, 13.0, 5.0)], (-4.0, 1.0, 0.0)),
    ([(5.0, 9.0, 1.0), (6.0, 9.0, 3.0)], (4.5, 0.0, 0.5)),
])
def test_the_model_falls_back_to_fewer_predictors(spark, rows, expected):
    m = fit_tmk_from_extremes(spark.createDataFrame(rows, "tmk double, txk double, tnk double")).first()
    assert (m.intercept, m.b_txk, m.b_tnk) == pytest.approx(expected)


def test_a_rule_with_a_null_operand_does_not_fire(spark):
    names = ["txk", "tnk", "tmk", "upm", "rsk", "sdk", "nm", "fx", "fm"]
    rows = [(1, None, 5.0, 1.0), (2, 5.0, None, 9.0), (3, 5.0, 2.0, 9.0)]
    obs = spark.createDataFrame(rows, "sid int, txk double, tnk double, tmk double").withColumn("date", F.lit("2020-01-01").cast("date"))
    obs = obs.withColumns({n: F.lit(None).cast("double") for n in names[3:]})
    assert [r.sid for r in range_violations(obs).collect()] == [3]


def test_appending_to_a_plain_table_keeps_its_rows(spark, scratch):
    target = f"{scratch}/t"
    spark.range(10).write.parquet(target)
    append_table(spark.range(10, 13), target)
    append_table(spark.range(13, 14), target)
    assert sorted(r.id for r in read_table(spark, target).collect()) == list(range(14))
    spark.range(3).write.parquet(f"{scratch}/plain")
    with pytest.raises(ValueError, match="plain Parquet"):
        replace_table(spark.range(1), f"{scratch}/plain")


def test_a_pointer_left_half_written_does_no_harm(spark, scratch):
    target = f"{scratch}/t"
    replace_table(spark.range(2), target)
    with open(f"{target}/_current.0123", "w") as torn:
        torn.write("_d-")
    append_table(spark.range(2, 4), target)
    assert read_table(spark, target).count() == 4


def test_archives_much_older_than_the_newest_still_count(spark, scratch):
    os.makedirs(f"{scratch}/in")
    paths = StreamPaths(f"{scratch}/chk", f"{scratch}/out", f"{scratch}/bad")
    for age in (0, 10, 400):
        name = f"{scratch}/in/{age}.zip"
        with open(name, "wb") as file:
            file.write(b"not an archive")
        then = time.time() - 86400 * age
        os.utime(name, (then, then))
        delivery_counts_stream(archive_stream(spark, f"{scratch}/in"), paths)
    assert delivery_counts(spark, paths).agg(F.sum("archives"), F.count("*")).first()[:] == (3, 3)
