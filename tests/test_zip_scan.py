"""ZIP member scanning, archive problems and archive validation on archives built here.

Archive contents are made up for the tests.
"""

import io
import zipfile

from pyspark.sql import functions as F

from stationlake.operators import records
from stationlake.plans.archives import problems_from_scan
from stationlake.sources.zip_members import archive_status, member_lines, zip_lines

HEADER = "STATIONS_ID;DATE;QN_3;FX;FM;QN_4;RSK;RSKF;SDK;SHK_TAG;NM;VPM;PM;TMK;UPM;TXK;TNK;TGK;eor"


def day(sid, date, tmk):
    return f"{sid:>7};{date};  10; 1.0; 1.0;   3; 0.0; 0; 1.0; 0; 1.0; 1.0; 1000.0; {tmk:>6}; 50.0; 2.0; 0.5; 0.1;eor"


def make_zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            z.writestr(name, data)
    return buf.getvalue()


def text(lines, end="\n"):
    return (end.join(lines) + end).encode("iso-8859-1")


def archives(spark):
    body = [HEADER, day(11, "20200101", "1.0"), day(11, "20200102", "2.0")]
    good = make_zip({"meta.txt": b"x", "produkt_klima_tag_11.txt": text(body)})
    rows = [
        ("a/normal.zip", good),
        ("a/crlf.zip", make_zip({"produkt_klima_tag_11.txt": text(body, "\r\n")})),
        ("a/cr.zip", make_zip({"produkt_klima_tag_11.txt": text(body, "\r")})),
        ("a/copy.zip", good),
        ("a/two.zip", make_zip({"produkt_klima_tag_a.txt": text(body[:2]),
                                "produkt_klima_tag_b.txt": text([HEADER, day(12, "20200101", "5.0")])})),
        ("a/none.zip", make_zip({"meta.txt": b"x"})),
        ("a/folder.zip", make_zip({"sub/produkt_klima_tag_11.txt": text(body)})),
        ("a/junk.zip", b"this is not a zip archive"),
        ("a/truncated.zip", good[: len(good) // 2]),
        ("a/bad_lines.zip", make_zip({"produkt_klima_tag_13.txt": text(
            [HEADER, day(13, "20200101", "1.0"), "", day(13, "20200102", "1.0")[:-4].rsplit(";", 1)[0],
             day(13, "20210229", "1.0"), day(13, "20200103", "1,5")])})),
    ]
    return spark.createDataFrame(rows, "path string, content binary")


def test_member_lines_and_line_endings(spark):
    scan = zip_lines(archives(spark))
    lines = member_lines(scan)
    per = {r.path: r.n for r in lines.groupBy("path").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per["a/normal.zip"] == 3 and per["a/crlf.zip"] == 3 and per["a/cr.zip"] == 3
    assert per["a/copy.zip"] == 3
    assert per["a/two.zip"] == 4
    assert "a/folder.zip" not in per and "a/junk.zip" not in per and "a/truncated.zip" not in per
    crlf = [r.value for r in lines.where("path = 'a/crlf.zip'").orderBy("line_no").collect()]
    assert all("\r" not in v for v in crlf) and crlf[0] == HEADER
    status = {r.path: r.problem for r in archive_status(scan).collect()}
    assert status["a/none.zip"] == "no_data_member"
    assert status["a/folder.zip"] == "no_data_member"
    assert status["a/junk.zip"] == "not_zip"
    assert status["a/truncated.zip"] == "not_zip"
    assert status["a/normal.zip"] is None


def test_parsed_rows_and_problems(spark):
    scan = zip_lines(archives(spark))
    rows = records.delimited_to_table(member_lines(scan))
    per = {r.path: r.n for r in rows.groupBy("path").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert per["a/normal.zip"] == 2 and per["a/copy.zip"] == 2 and per["a/two.zip"] == 2
    assert per["a/bad_lines.zip"] == 2
    junk = rows.where("path = 'a/bad_lines.zip' AND date = DATE'2020-01-03'").first()
    assert junk.tmk is None
    problems = {(r.path, r.line_no): r.reason for r in problems_from_scan(scan).collect()}
    assert problems[("a/bad_lines.zip", 3)] == "blank"
    assert problems[("a/bad_lines.zip", 4)] == "too_few_fields"
    assert problems[("a/bad_lines.zip", 5)] == "bad_date"
    assert problems[("a/junk.zip", None)] == "not_zip"
    assert problems[("a/none.zip", None)] == "no_data_member"
    assert len(problems) == 7


def test_last_member_only_and_failing_on_bad_lines(spark):
    import pytest

    scan = zip_lines(archives(spark), members="last")
    two = member_lines(scan).where("path = 'a/two.zip'").select("member").distinct().collect()
    assert [r.member for r in two] == ["produkt_klima_tag_b.txt"]
    bad = member_lines(zip_lines(archives(spark))).where("path = 'a/bad_lines.zip'")
    with pytest.raises(Exception, match="bad line"):
        records.delimited_to_table(bad, on_error="raise").collect()


def test_exact_sentinel_keeps_padded_marker(spark):
    lines = spark.createDataFrame([(1, day(11, "20200101", "-999.0")), (2, day(11, "20200102", "-999"))],
                                  "line_no int, value string")
    default = {r.line_no: r.tmk for r in records.delimited_to_table(lines, keep=("line_no",)).collect()}
    exact = {r.line_no: r.tmk for r in records.delimited_to_table(lines, keep=("line_no",), exact_sentinel=True).collect()}
    assert default == {1: None, 2: None}
    assert exact == {1: -999.0, 2: -999.0}


def test_failing_on_unreadable_archives(spark):
    import pytest

    with pytest.raises(Exception, match="not_zip|no_data_member"):
        zip_lines(archives(spark), on_error="raise").collect()


def test_header_only_and_blank_only_members(spark):
    from pyspark.sql import functions as F

    rows = [
        ("h.zip", make_zip({"produkt_klima_tag_h.txt": text([HEADER])})),
        ("b.zip", make_zip({"produkt_klima_tag_b.txt": b"\r\n\n"})),
        ("e.zip", make_zip({"produkt_klima_tag_e.txt": b""})),
    ]
    scan = zip_lines(spark.createDataFrame(rows, "path string, content binary"))
    assert {r.path: r.problem for r in archive_status(scan).collect()} == {"h.zip": None, "b.zip": None, "e.zip": None}
    assert records.delimited_to_table(member_lines(scan)).count() == 0
    problems = problems_from_scan(scan).groupBy("path", "reason").agg(F.count(F.lit(1)).alias("n")).collect()
    assert sorted((r.path, r.reason, r.n) for r in problems) == [("b.zip", "blank", 2)]


def test_lines_do_not_depend_on_how_a_member_is_read():
    import pyarrow as pa

    from stationlake.sources.zip_members import _scanner

    body = "a;ü\r\nb\n\rc\r\r\n\nlast".encode("iso-8859-1")
    batch = pa.record_batch({"path": ["x.zip"], "content": [make_zip({"produkt_klima_tag_1.txt": body, "produkt_klima_tag_2.txt": b"z\n"})]})
    for lone_cr, want in [(True, ["a;ü", "b", "", "c", "", "", "last"]), (False, ["a;ü", "b", "\rc\r", "", "last"])]:
        for held, piece in [(1 << 20, 1 << 20), (0, 1), (0, 3), (len(body), 2)]:
            scan = _scanner("produkt_klima_tag_", "ISO-8859-1", 2, [], "all", lone_cr, held, piece)
            rows = [r for b in scan([batch]) for r in b.to_pylist() if r["kind"] == "line"]
            assert [r["value"] for r in rows if r["member"].endswith("1.txt")] == want
            assert [r["line_no"] for r in rows] == [*range(1, len(want) + 1), 1]


def test_a_large_member_is_read_in_bounded_memory():
    import tracemalloc

    import pyarrow as pa

    from stationlake.sources.zip_members import _scanner

    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as z, z.open("produkt_klima_tag_1.txt", "w") as member:
        for _ in range(200):
            member.write(b"0123456789012345678901234567890\n" * (1 << 15))
    content = packed.getvalue()
    for data, lines in [(content, 200 << 15), (content[:-5000] + b"x" * 5000, 0)]:
        batch, seen = pa.record_batch({"path": ["x.zip"], "content": [data]}), 0
        tracemalloc.start()
        for rows in _scanner("produkt_klima_tag_", "ISO-8859-1", 65536, [], "all", True, 1 << 20, 1 << 20)([batch]):
            seen += rows.column("value").drop_null().__len__()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert seen == lines and peak < 40 << 20  # of 200 MB
