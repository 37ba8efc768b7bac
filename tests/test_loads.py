"""Loading and cleaning jobs: what is set aside, counted and laid out. All input is made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stationlake.plans.archives import problems_from_scan
from stationlake.plans.jobs import clean_observations, latest_delivered, load_observations, refresh_store, revisions
from stationlake.schemas import MEASURE_COLUMNS, OBSERVATION_SCHEMA, STATION_SCHEMA
from stationlake.sources import read_table
from stationlake.sources.zip_members import zip_lines
from tests.test_zip_scan import make_zip

GOOD = "7;20200101;" + ";".join(["1"] * 16)


def test_the_quarantine_tells_why_and_where(spark, scratch):
    lines = [GOOD, "7;20200230;" + ";".join(["1"] * 16), "7;1", GOOD + "\rtail", ""]
    archives = spark.createDataFrame([
        ("a.zip", make_zip({"produkt_klima_tag_a.txt": "\n".join([*lines, ""]).encode()})),
        ("b.zip", b"not an archive"),
        ("c.zip", make_zip({"other.txt": b"x"})),
    ], "path string, content binary")
    report = load_observations(archives, f"{scratch}/obs", f"{scratch}/bad")
    assert report.rows_written == read_table(spark, f"{scratch}/obs").count() == 2
    bad = read_table(spark, f"{scratch}/bad").collect()
    assert sorted((r.path, r.line_no or 0, r.reason, r.text) for r in bad if r.path == "a.zip") == [
        ("a.zip", 2, "bad_date", lines[1]), ("a.zip", 3, "too_few_fields", "7;1"), ("a.zip", 5, "blank", "")]
    assert sorted((r.path, r.reason) for r in bad if r.path != "a.zip") == [("b.zip", "not_zip"), ("c.zip", "no_data_member")]
    # a scan that ends lines at a lone CR sees one more
    assert problems_from_scan(zip_lines(archives)).where("path = 'a.zip'").count() == 4


def test_cleaning_counts_rows_and_clusters_files_by_station(spark, scratch):
    rows = [(s, dt.date(2020, 1, 1) + dt.timedelta(days=d), *[-999] * 16) for s in range(40) for d in range(20)]
    obs = spark.createDataFrame([tuple(float(v) if f.dataType.typeName() == "double" else v
                                       for v, f in zip(r, OBSERVATION_SCHEMA)) for r in rows], OBSERVATION_SCHEMA)
    report = clean_observations(obs.unionAll(obs), f"{scratch}/clean", partitions=4)
    assert (report.rows_read, report.table.rows_written) == (1600, 800)
    files = read_table(spark, f"{scratch}/clean").groupBy(F.input_file_name()).agg(
        F.min("sid").alias("low"), F.max("sid").alias("high"), F.count("tmk").alias("values")).orderBy("low").collect()
    assert len(files) > 1 and all(f["values"] == 0 for f in files)
    assert all(a.high <= b.low for a, b in zip(files, files[1:]))


def observation(sid, day, **measures):
    given = {name: None for name in MEASURE_COLUMNS} | measures
    return (sid, day, *[given[c] for c in MEASURE_COLUMNS])


def test_what_deliveries_change(spark):
    day = [dt.date(2020, 1, d) for d in range(1, 7)]
    history = spark.createDataFrame(
        [observation(1, day[0], tmk=1.0, txk=-999.0)] * 50 + [observation(1, day[0], tmk=2.0)]
        + [observation(1, day[1], tmk=1.0, qn_3=5), observation(1, day[1], tmk=2.0, qn_3=3)]
        + [observation(1, day[2], tmk=1.0, txk=3.0)] * 2 + [observation(2, day[0], tmk=1.0)], OBSERVATION_SCHEMA)
    lines = [("b", 1, observation(1, day[0], tmk=1.0)), ("b", 1, observation(1, day[1], tmk=1.0, qn_3=3)),
             ("a", 1, observation(1, day[2], tmk=1.0, txk=3.0)), ("b", 1, observation(1, day[2], tmk=-0.0, upm=4.0)),
             ("a", 1, observation(3, day[0], tmk=1.0)), ("b", 0, observation(3, day[0], tmk=2.0))]
    parsed = spark.createDataFrame([(p, "m", 1, t, *r) for p, t, r in lines],
                                   "path string, member string, line_no int, modificationTime int, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in OBSERVATION_SCHEMA))
    got = {(r.sid, r.date): (r.change, r.measures, r.path) for r in revisions(history, parsed).collect()}
    assert got == {(1, day[0]): ("same", [], "b"), (1, day[1]): ("revised", [], "b"),
                   (1, day[2]): ("revised", ["tmk", "txk", "upm"], "b"), (3, day[0]): ("new", [], "a")}
    # equally late archives: the greatest path counts
    assert {r.path for r in latest_delivered(parsed).where("sid = 1").collect()} == {"b"}


def catalogue_line(sid, name):
    return f"{sid:05d} 20000101 20201231 {100:>14} {50.5:>11.4f} {8.5:>9.4f} {name:<40} Westerau"


def test_a_refresh_publishes_both_tables_or_none(spark, scratch):
    history = spark.createDataFrame([observation(7, dt.date(2020, 1, 1), tmk=5.0)] * 2 + [observation(7, dt.date(2019, 1, 1), tmk=-999.0)] * 2, OBSERVATION_SCHEMA)
    stored = spark.createDataFrame([(8, dt.date(2000, 1, 1), dt.date(2010, 1, 1), 1, 50.0, 8.0, "Altort", "Ostgau")], STATION_SCHEMA)
    text = spark.createDataFrame([(1, catalogue_line(7, "Neuort")), (2, "00009 2000")], "line_no int, value string")
    when = dt.datetime(2026, 1, 1)
    archives = spark.createDataFrame([("a.zip", when, make_zip({"produkt_klima_tag_a.txt": f"{GOOD}\n7;1\n".encode()})), ("b.zip", when, b"not an archive")],
                                     "path string, modificationTime timestamp, content binary")
    obs, stations, aside = f"{scratch}/obs", f"{scratch}/stations", f"{scratch}/aside"
    report = refresh_store(history, archives, stored, text, obs, stations, aside)
    first = sorted(map(str, read_table(spark, obs).collect()))
    assert report.observations.rows_written == len(first) == 3 and report.stations.rows_written == 2
    assert sorted(r.reason for r in read_table(spark, f"{aside}/observations").collect()) == ["not_zip", "too_few_fields"]
    assert [(r.line_no, r.reason) for r in read_table(spark, f"{aside}/stations").collect()] == [(2, "short_line")]
    # again, on its own output and into the same tables
    listed = sorted(map(str, read_table(spark, stations).collect()))
    refresh_store(read_table(spark, obs), archives, read_table(spark, stations), text, obs, stations, aside)
    assert sorted(map(str, read_table(spark, obs).collect())) == first
    assert sorted(map(str, read_table(spark, stations).collect())) == listed
    # the stations cannot be written: the observations stay as they were, too
    failing = stored.withColumn("height", F.raise_error(F.lit("boom")).cast("int"))
    with pytest.raises(Exception, match="boom"):
        refresh_store(history.limit(0), archives, failing, text, obs, stations, aside)
    assert sorted(map(str, read_table(spark, obs).collect())) == first


def test_a_failed_load_leaves_both_tables(spark, scratch):
    archives = spark.createDataFrame([("a.zip", make_zip({"produkt_klima_tag_a.txt": f"{GOOD}\n7;1\n".encode()}))], "path string, content binary")
    load_observations(archives, f"{scratch}/obs", f"{scratch}/bad")
    failing = archives.select("path", F.when(F.col("path") == "a.zip", F.raise_error(F.lit("boom")).cast("binary")).alias("content"))
    with pytest.raises(Exception, match="boom"):
        load_observations(failing, f"{scratch}/obs", f"{scratch}/bad")
    assert read_table(spark, f"{scratch}/obs").count() == read_table(spark, f"{scratch}/bad").count() == 1
