"""Delimited and fixed-width parsing, cleaning functions and marker filtering.

All input lines here are made up for the tests.
"""

import datetime as dt

from pyspark.sql import functions as F

from stationlake.functions.cleaning import clean_double_text, clean_int_text, parse_date
from stationlake.operators import records
from stationlake.schemas import ALL_HEADER_MARKERS

HEADER = "STATIONS_ID;DATE;QN_3;FX;FM;QN_4;RSK;RSKF;SDK;SHK_TAG;NM;VPM;PM;TMK;UPM;TXK;TNK;TGK;eor"
GOOD = "   11;20200227;  10; 12.5; 4.1;   3; 0.2; 6; 1.5; 0; 7.1; 6.4; 1001.3;   1.0; 88.0; 3.5; -1.5; -2.5;x"
MARKERS = "   11;20200228;-999;-999;-999;   3; 0.0; 0; 2.5; 0; 6.0; 6.1; 1002.0;   2.0; 80.0; 4.5; -0.5; -1.0;x"
JUNK = "   11;20200229; 1.5; abc;;   3; 0.0; 0; 3.5; 0; 5.0; 6.2; 1003.0;   3.0; 75.0; 5.5; 0.5; 0.0;x"
EXACT18 = "   11;20200301;  10; 9.0; 3.0;   3; 1.1; 6; 0.0; 0; 8.0; 7.0; 998.0;   4.0; 90.0; 6.5; 1.5; 1.0"
PADDED = "   11;20200303;  10; 7.0; 1.0;   3; 0.0; 0; 8.0; 0; 2.0; 8.1; 1011.0;  -999.0; 61.0; 14.0; 3.0; 1.0;x"
TRAILING_EMPTY = "   11;20200304;  10; 7.0; 1.0;   3; 0.0; 0; 8.0; 0; 2.0; 8.1; 1011.0;  5.0; 61.0; 14.0; 3.0;"
SEVENTEEN = "   11;20200305;  10; 7.0; 1.0;   3; 0.0; 0; 8.0; 0; 2.0; 8.1; 1011.0;  5.0; 61.0; 14.0; 3.0"
BAD_SID = "    x;20200306;  10; 7.0; 1.0;   3; 0.0; 0; 8.0; 0; 2.0; 8.1; 1011.0;  5.0; 61.0; 14.0; 3.0; 1.0;x"
BAD_DATE = "   11;20210229;  10; 7.0; 1.0;   3; 0.0; 0; 8.0; 0; 2.0; 8.1; 1011.0;  5.0; 61.0; 14.0; 3.0; 1.0;x"


def _lines(spark, values):
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_no int, value string")


def test_delimited_lines_typed_and_bad_lines_set_aside(spark):
    lines = _lines(spark, [HEADER, GOOD, MARKERS, JUNK, EXACT18, PADDED, TRAILING_EMPTY, "",
                           SEVENTEEN, BAD_SID, BAD_DATE])
    rows = {r.line_no: r for r in records.delimited_to_table(lines, keep=("line_no",)).collect()}
    assert sorted(rows) == [2, 3, 4, 5, 6, 7]
    good = rows[2]
    assert (good.sid, good.date, good.qn_3, good.fx, good.tmk, good.tgk) == (
        11, dt.date(2020, 2, 27), 10, 12.5, 1.0, -2.5)
    assert rows[3].qn_3 is None and rows[3].fx is None and rows[3].fm is None
    assert rows[4].qn_3 is None and rows[4].fx is None and rows[4].fm is None
    assert rows[5].tgk == 1.0
    assert rows[6].tmk is None  # padded marker written with a decimal point
    assert rows[7].tgk is None  # trailing empty field counts as a field
    problems = {
        r.line_no: r.problem
        for r in records.checked_observation_lines(lines).where(F.col("problem").isNotNull()).collect()
    }
    assert problems == {8: "blank", 9: "too_few_fields", 10: "bad_sid", 11: "bad_date"}


def test_cleaning_functions(spark):
    df = spark.createDataFrame(
        [(t,) for t in ["-999", " -999 ", "-999.0", "1.5", "1,5", "abc", "", "+07", "2147483648", "\t42\x01"]],
        "t string",
    )
    out = df.select("t", clean_int_text("t").alias("i"), clean_double_text("t").alias("d")).collect()
    got = {r.t: (r.i, r.d) for r in out}
    assert got["-999"] == (None, None)
    assert got[" -999 "] == (None, None)
    assert got["-999.0"] == (None, None)
    assert got["1.5"] == (None, 1.5)
    assert got["1,5"] == (None, None)
    assert got["abc"] == (None, None)
    assert got[""] == (None, None)
    assert got["+07"] == (7, 7.0)
    assert got["2147483648"] == (None, 2147483648.0)
    assert got["\t42\x01"] == (42, 42.0)
    dates = spark.createDataFrame([(t,) for t in ["20210229", "20200230", "20200229", " 20200101 ", "2020011"]], "t string")
    parsed = {r.t: r.d for r in dates.select("t", parse_date("t").alias("d")).collect()}
    assert parsed == {"20210229": None, "20200230": None, "20200229": dt.date(2020, 2, 29),
                      " 20200101 ": dt.date(2020, 1, 1), "2020011": None}


def _catalog_line(sid, von, bis, height, lat, lon, name, state, pad=True):
    line = f"{sid:05d} {von} {bis} {height:14d} {lat:11.4f} {lon:9.4f} {name:<40} {state:<98}"
    return line if pad else line.rstrip()


def test_fixed_width_catalogue_with_umlauts_and_markers(spark):
    # made-up catalogue text in ISO-8859-1, with a header block repeated mid-file
    text = [
        "Stations_id von_datum bis_datum Stationshoehe geoBreite geoLaenge Stationsname Bundesland",
        "----------- --------- --------- ------------- --------- --------- ------------ ----------",
        _catalog_line(11, "19370101", "20201231", 478, 47.8413, 8.8493, "Zeltheim", "Südland"),
        _catalog_line(22, "18810101", "19860630", -2, 53.71, 7.15, "Bad Küste, Nord", "Nordland", pad=False),
        "Stations_id von_datum bis_datum Stationshoehe geoBreite geoLaenge Stationsname Bundesland",
        _catalog_line(33, "20000101", "20201231", 1214, 50.4283, 12.9535, "Ödberg/Groß", "Südland"),
        _catalog_line(44, "20000101", "20201231", 1, 50.0, 12.0, "Kurz", "X")[:100],
        _catalog_line(55, "20000101", "20210229", 1, 50.0, 12.0, "Schaltjahr", "Y"),
        "",
    ]
    raw = spark.createDataFrame(
        [(i + 1, t.encode("iso-8859-1")) for i, t in enumerate(text)], "line_no int, raw binary"
    )
    from stationlake.sources.text_lines import decode_lines

    lines = decode_lines(raw)
    assert records.drop_marker_lines(lines, ALL_HEADER_MARKERS).count() == 6
    rows = records.fixed_width_to_table(lines).orderBy("sid").collect()
    assert [r.sid for r in rows] == [11, 22, 33]
    assert rows[1].wsname == "Bad Küste, Nord" and rows[1].height == -2
    assert rows[2].wsname == "Ödberg/Groß" and rows[0].state == "Südland"
    assert rows[0].von == dt.date(1937, 1, 1) and rows[0].lat == 47.8413
    problems = {r.line_no: r.problem for r in records.checked_catalog_lines(lines)
                .where(F.col("problem").isNotNull()).collect()}
    assert problems == {7: "short_line", 8: "bad_bis", 9: "blank"}


def test_catalogue_parsing_can_fail_on_bad_lines(spark):
    import pytest

    lines = _lines(spark, [_catalog_line(11, "19370101", "20201231", 1, 47.0, 8.0, "A", "B"),
                           _catalog_line(12, "19370101", "2020123x", 1, 47.0, 8.0, "A", "B")])
    assert records.fixed_width_to_table(lines).count() == 1
    with pytest.raises(Exception, match="bad_bis"):
        records.fixed_width_to_table(lines, on_error="raise").collect()
