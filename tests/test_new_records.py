"""Broken station records, against a plain loop over the archives in order, across restarts.

Archive contents are made up for the test.
"""

import datetime as dt

import pytest

from stationlake.streaming import archives as S
from tests.test_streaming import T0, land
from tests.test_zip_scan import HEADER, make_zip, text

FIELDS = [f.strip().upper() for f in HEADER.split(";")]


def line(sid, date, txk, tnk):
    values = {"STATIONS_ID": sid, "DATE": date, "TXK": txk, "TNK": tnk, "EOR": "eor"}
    return ";".join(str(values.get(f, -999)) for f in FIELDS)


ARCHIVES = [  # name, seconds after the first, rows
    ("b.zip", 0, [(1, "20260101", 31.0, -5.0), (1, "20260102", 31.0, -21.0), (9, "20260101", 10.0, 1.0)]),
    ("a.zip", 60, [(1, "20260103", 31.0, -21.0), (9, "20260102", 10.5, -999)]),
    ("c.zip", 60, [(1, "19500101", 33.0, -999), (2, "20260101", -999, -999)]),
    ("d.zip", 120, [(1, "20260105", 32.0, -22.0), (1, "20260104", 12.0, -22.0), (2, "20260102", 5.0, 4.0)]),
    ("e.zip", 180, [(2, "20260103", 6.0, 3.0), (9, "20260103", 10.5, 0.5)]),
]
HISTORY = [(1, dt.date(2000, 1, 1), 30.0, -20.0), (1, dt.date(2000, 1, 2), float("nan"), -999.0), (3, dt.date(2000, 1, 1), 1.0, None)]


def expected():
    standing, out = {}, set()
    for sid, _, txk, tnk in HISTORY[:1]:
        standing[sid, "high"], standing[sid, "low"] = txk, tnk
    for name, _, rows in sorted(ARCHIVES, key=lambda a: (a[1], a[0])):
        best = {}
        for sid, date, txk, tnk in rows:
            for kind, v, sign in (("high", txk, 1), ("low", tnk, -1)):
                if v != -999:
                    best[sid, kind] = min(best.get((sid, kind), (9e9,)), (-sign * v, date, v))
        for (sid, kind), (_, date, v) in best.items():
            old = standing.get((sid, kind))
            if old is not None and (v > old if kind == "high" else v < old):
                out.add((f"/{name}", sid, kind, dt.datetime.strptime(date, "%Y%m%d").date(), v, old))
            standing[sid, kind] = v if old is None else max(old, v) if kind == "high" else min(old, v)
    return out


@pytest.mark.parametrize("first", [1, 4])
def test_records_do_not_depend_on_how_archives_are_batched(spark, scratch, first):
    history = spark.createDataFrame(HISTORY, "sid int, date date, txk double, tnk double")
    paths = S.StreamPaths(f"{scratch}/ckpt", f"{scratch}/table")
    for part in (ARCHIVES[:first], ARCHIVES[first:]):
        for name, after, rows in part:
            land(f"{scratch}/landing", name, make_zip({"produkt_klima_tag_1.txt": text([HEADER, *[line(*r) for r in rows]])}), T0 + after)
        S.new_records_stream(S.archive_stream(spark, f"{scratch}/landing", relative_to=f"{scratch}/landing"), paths, history)
    got = [tuple(r) for r in S.new_records(spark, paths).collect()]
    assert len(got) == len(set(got)) and set(got) == expected() and len(got) >= 7
