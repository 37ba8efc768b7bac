"""Readers of files on storage: legacy-charset text, whole JSON documents, ZIP files.

File contents are made up for the tests.
"""

import os

from stationlake.operators import records
from stationlake.sources.json_records import json_array_elements, read_json_documents
from stationlake.sources.text_lines import read_text_lines
from stationlake.sources.zip_members import member_lines, read_archive_files, zip_lines
from tests.test_zip_scan import HEADER, day, make_zip, text


def test_text_lines_keep_umlauts(spark, scratch):
    path = os.path.join(scratch, "catalog.txt")
    with open(path, "wb") as f:
        f.write("Ödberg;Südland\nGroß Küste\n".encode("iso-8859-1"))
    got = sorted(r.value for r in read_text_lines(spark, path).collect())
    assert got == ["Groß Küste", "Ödberg;Südland"]


def test_json_documents_from_files(spark, scratch):
    for name, body in [("a.json", '[\n {"object": "Data",\n  "pqFile": "x.parquet"}\n]\n'),
                       ("b.json", '[{"object": "Station", "wsStation": [1, 2]}]')]:
        with open(os.path.join(scratch, name), "w") as f:
            f.write(body)
    docs = read_json_documents(spark, scratch)
    rows = {r.object: r for r in json_array_elements(docs).collect()}
    assert rows["Data"].pqFile == "x.parquet" and rows["Station"].wsStation == [1, 2]
    assert rows["Data"].path.endswith("a.json")


def test_archive_files_from_storage(spark, scratch):
    folder = os.path.join(scratch, "landing", "recent")
    os.makedirs(folder)
    body = text([HEADER, day(7, "20200101", "1.5"), day(7, "20200102", "2.5")], "\r\n")
    with open(os.path.join(folder, "obs_7.zip"), "wb") as f:
        f.write(make_zip({"produkt_klima_tag_7.txt": body}))
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not an archive")
    files = read_archive_files(spark, os.path.join(scratch, "landing"))
    assert files.count() == 1
    rows = records.delimited_to_table(member_lines(zip_lines(files))).collect()
    assert sorted(r.tmk for r in rows) == [1.5, 2.5]


def test_numbered_lines_and_catalogue_ingest_from_files(spark, scratch):
    from stationlake.plans.jobs import ingest_archive_files, ingest_catalog_files
    from stationlake.sources.tables import read_table
    from stationlake.sources.text_lines import read_numbered_lines
    from tests.test_parsing import _catalog_line

    # a made-up catalogue file with a header, a bad date and CRLF line ends
    lines = ["Stations_id von bis", "----------- --- ---",
             _catalog_line(11, "19370101", "20201231", 478, 47.8413, 8.8493, "Zeltheim", "Südland"),
             _catalog_line(12, "19370101", "20210229", 1, 47.0, 8.0, "Schalt", "Nord")]
    folder = os.path.join(scratch, "cat")
    os.makedirs(folder)
    with open(os.path.join(folder, "stations.txt"), "wb") as f:
        f.write(("\r\n".join(lines) + "\r\n").encode("iso-8859-1"))
    numbered = sorted((r.line_no, r.value) for r in read_numbered_lines(spark, folder).collect())
    assert [n for n, _ in numbered] == [1, 2, 3, 4] and numbered[2][1] == lines[2]
    report = ingest_catalog_files(spark, folder, f"{scratch}/stations", f"{scratch}/bad")
    assert report.rows_written == 1
    assert read_table(spark, f"{scratch}/stations").first().state == "Südland"
    assert [(r.line_no, r.reason) for r in read_table(spark, f"{scratch}/bad").collect()] == [(4, "bad_bis")]
    zips = os.path.join(scratch, "zips")
    os.makedirs(zips)
    with open(os.path.join(zips, "a.zip"), "wb") as f:
        f.write(make_zip({"produkt_klima_tag_1.txt": text([HEADER, day(1, "20200101", "3.0")])}))
    assert ingest_archive_files(spark, zips, f"{scratch}/obs", f"{scratch}/obs_bad").rows_written == 1


def test_table_level_cleaning_operators(spark):
    import datetime as dt

    import pytest

    from stationlake.operators.cleaning import clean_double_columns, clean_int_columns, parse_date_columns

    df = spark.createDataFrame([("-999", " 1.5", "20200229", "x"), ("7", "1,5", "20210229", "y")],
                               "a string, b string, c string, d string")
    out = parse_date_columns(clean_double_columns(clean_int_columns(df, ["a"]), ["b"]), ["c"]).collect()
    assert [tuple(r) for r in out] == [(None, 1.5, dt.date(2020, 2, 29), "x"), (7, None, None, "y")]
    with pytest.raises(ValueError):
        clean_int_columns(df, ["zz"])
