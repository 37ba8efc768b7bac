"""Streaming jobs over a landing folder of archives built here, across a restart.

Archive contents are made up for the tests.
"""

import os

from stationlake.operators import records
from stationlake.operators.statistics import all_station_statistics
from stationlake.sources.tables import read_table
from stationlake.sources.zip_members import member_lines, zip_lines
from stationlake.streaming import archives as S
from tests.test_zip_scan import HEADER, day, make_zip, text

DAY = 86400
T0 = 1_780_000_000  # an arrival time in 2026


def land(folder, name, content, when):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(content)
    os.utime(path, (when, when))


def deliveries():
    out = []
    for i in range(8):
        sid = 100 + i % 3
        lines = [HEADER] + [day(sid, f"2026{(i % 9) + 1:02d}{d:02d}", f"{i + d / 10:.1f}") for d in range(1, 11)]
        out.append((f"recent/obs_{i}.zip", make_zip({f"produkt_klima_tag_{i}.txt": text(lines)}), T0 + i * DAY // 2))
    out.append(("recent/broken.zip", b"not a zip", T0 + 5 * DAY))
    out.append(("historical/old.zip", make_zip({"produkt_klima_tag_x.txt": text(
        [HEADER, day(100, "19500101", "3.0"), day(100, "19500102", "")])}), T0 + 5 * DAY + 10))
    return out


def run_in_two_parts(spark, scratch, job):
    landing = f"{scratch}/landing"
    paths = S.StreamPaths(f"{scratch}/ckpt", f"{scratch}/table", f"{scratch}/quarantine")
    items = deliveries()
    for name, content, when in items[:4]:
        land(landing, name, content, when)
    job(S.archive_stream(spark, landing, files_per_batch=2, relative_to=landing), paths)
    for name, content, when in items[4:]:
        land(landing, name, content, when)
    # restart: the same checkpoint, new files only
    job(S.archive_stream(spark, landing, files_per_batch=2, relative_to=landing), paths)
    return paths, items


def batch_rows(spark, items):
    df = spark.createDataFrame([("/" + n, c) for n, c, _ in items], "path string, content binary")
    return records.delimited_to_table(member_lines(zip_lines(df)))


def test_ingest_stream_exactly_once(spark, scratch):
    paths, items = run_in_two_parts(spark, scratch, S.ingest_archive_stream)
    got = read_table(spark, paths.table)
    want = batch_rows(spark, items).select(*[c for c in got.columns])
    assert got.count() == 82
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert read_table(spark, paths.quarantine).where("reason = 'not_zip'").count() == 1


def test_statistics_stream_equals_batch(spark, scratch):
    paths, items = run_in_two_parts(spark, scratch, S.station_statistics_stream)
    got = {r.sid: r for r in read_table(spark, paths.table).collect()}
    want = {r.sid: r for r in all_station_statistics(batch_rows(spark, items), marker=None).collect()}
    assert sorted(got) == sorted(want)
    for sid in want:
        assert got[sid].tcount == want[sid].tcount
        assert abs(got[sid].tavg - want[sid].tavg) < 1e-9


def test_delivery_counts_and_late_lines(spark, scratch):
    paths, items = run_in_two_parts(spark, f"{scratch}/d", S.delivery_counts_stream)
    counts = S.delivery_counts(spark, paths)
    total = counts.agg({"archives": "sum", "bad_archives": "sum", "lines": "sum"}).first()
    assert tuple(total) == (10, 1, 82)
    assert counts.count() == counts.select("delivery_day").distinct().count()
    assert sorted(read_table(spark, paths.table).collect()) == sorted(counts.collect())
    paths, _ = run_in_two_parts(spark, f"{scratch}/l", S.late_observations_stream)
    late = {r.path: r for r in read_table(spark, paths.table).collect()}
    assert len(late) == 9 and "/recent/broken.zip" not in late
    old = late["/historical/old.zip"]
    assert (old.late_lines, old.timely_lines) == (2, 0)


def test_a_delivery_day_is_published_once_it_has_passed(spark, scratch, monkeypatch):
    """Made-up archives, one a batch; the fourth belongs to the first day but lands last."""
    published, replace = [], S.replace_table

    def noted(df, target):
        report = replace(df, target)
        if target == f"{scratch}/table":
            published.append(sorted((r.delivery_day.day, r.archives) for r in read_table(spark, target).collect()))
        return report

    monkeypatch.setattr(S, "replace_table", noted)
    paths, archive = S.StreamPaths(f"{scratch}/ckpt", f"{scratch}/table"), deliveries()[0][1]
    noon = 1_780_315_200  # 1 June 2026, 12:00 UTC
    for name, when in (("a", 0), ("b", 1), ("c", 2)):
        land(f"{scratch}/landing", f"{name}.zip", archive, noon + when * DAY)
    run = lambda: S.delivery_counts_stream(S.archive_stream(spark, f"{scratch}/landing", files_per_batch=1), paths)
    run()
    assert published == [[], [(1, 1)], [(1, 1), (2, 1)], [(1, 1), (2, 1), (3, 1)]]
    land(f"{scratch}/landing", "late.zip", archive, noon + 60)
    run()
    assert published[4] == published[5] == [(1, 2), (2, 1), (3, 1)]


def test_command_line_ingest_once(spark, scratch):
    from stationlake.streaming.__main__ import main

    landing = f"{scratch}/cli_landing"
    for name, content, when in deliveries():
        land(landing, name, content, when)
    assert main(["ingest", landing, f"{scratch}/cli_table", "--checkpoint", f"{scratch}/cli_ckpt",
                 "--quarantine", f"{scratch}/cli_bad", "--once"]) == 0
    assert read_table(spark, f"{scratch}/cli_table").count() == 82
