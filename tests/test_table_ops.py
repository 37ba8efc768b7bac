"""Generic table operators, JSON records and configuration settings.

Configuration documents here are made up for the tests.
"""

from pyspark.sql import functions as F

from stationlake.operators.tables import append_rows, keyed_lookup, remove_rows, row_mean
from stationlake.plans.config import resolved_settings
from stationlake.sources.json_records import json_array_elements


def test_midrange_after_removing_and_adding_days(spark):
    days = spark.createDataFrame([(7, 21.0, 9.0), (8, None, 4.0), (9, -2.0, -8.0)], "day int, txk double, tnk double")
    revised = append_rows(remove_rows(days, days.where("day = 9")), spark.createDataFrame([(9, -1.0, -8.0)], days.schema))
    assert {r.day: r.mid for r in row_mean(revised, "txk", "tnk", "mid").collect()} == {7: 15.0, 8: None, 9: -4.5}


def test_remove_rows_one_occurrence_per_match(spark):
    left = spark.createDataFrame([("a", None), ("a", None), ("a", None), ("b", 1)], "k string, v int")
    right = spark.createDataFrame([("a", None), ("c", 2)], "k string, v int")
    got = sorted((r.k, r.v) for r in remove_rows(left, right).collect())
    assert got == [("a", None), ("a", None), ("b", 1)]


DOCS = [
    ("/cfg/1.json", '[{"object": " Data ", "outPath": "", "pqFile": "o.parquet"},'
                    ' {"object": "Station", "inPath": "in/", "pqFile": "s.parquet"},'
                    ' {"object": "Subset", "wsStation": [11, 22]}]'),
    ("/cfg/2.json", '[{"object": "Data", "outPath": "/x/"}, {"object": "data", "note": "lower"}, {"inPath": "y"}]'),
    ("/cfg/3.json", "[]"),
]


def test_json_array_elements_union_of_fields(spark):
    docs = spark.createDataFrame(DOCS, "path string, text string")
    rows = json_array_elements(docs, order=["object"])
    assert rows.columns == ["path", "pos", "object", "inPath", "note", "outPath", "pqFile", "wsStation"]
    assert rows.count() == 6
    subset = rows.where("object = 'Subset'").first()
    assert subset.wsStation == [11, 22] and subset.inPath is None
    assert dict(rows.schema["wsStation"].jsonValue())["type"]["elementType"] == "long"


def test_keyed_lookup_returns_every_trimmed_match(spark):
    docs = spark.createDataFrame(DOCS, "path string, text string")
    rows = json_array_elements(docs)
    got = sorted((r.path, r.object, r.outPath, r.pqFile) for r in keyed_lookup(rows, "Data", ["outPath", "pqFile"]).collect())
    assert got == [("/cfg/1.json", " Data ", "", "o.parquet"), ("/cfg/2.json", "Data", "/x/", None)]
    assert keyed_lookup(rows, "Nothing", ["outPath"]).count() == 0


def test_resolved_settings_first_record_wins(spark):
    docs = spark.createDataFrame(DOCS, "path string, text string")
    got = {r.object: r for r in resolved_settings(docs).collect()}
    assert sorted(got) == ["Data", "Station", "Subset", "data"]
    assert got["Data"].outPath == "" and got["Data"].pqFile == "o.parquet"
    assert got["Subset"].wsStation == [11, 22]
    assert resolved_settings(docs).where(F.col("object").isNull()).count() == 0


def test_documents_that_are_not_arrays_add_nothing(spark):
    docs = spark.createDataFrame(DOCS + [("/cfg/bad.json", "{not json"), ("/cfg/obj.json", '{"object": "X"}')],
                                 "path string, text string")
    assert json_array_elements(docs).count() == 6


def test_remove_rows_with_a_key_matches_the_plain_difference(spark):
    left = spark.createDataFrame([(1, "a", None), (1, "a", None), (1, "b", 2.0), (2, "a", None), (3, "c", 1.0)],
                                 "k int, d string, v double")
    right = spark.createDataFrame([(1, "a", None), (1, "b", 3.0), (9, "z", None)], "k int, d string, v double")
    plain = sorted(tuple(r) for r in remove_rows(left, right).collect())
    keyed = sorted(tuple(r) for r in remove_rows(left, right, key=["k", "d"]).collect())
    assert plain == keyed == [(1, "a", None), (1, "b", 2.0), (2, "a", None), (3, "c", 1.0)]
