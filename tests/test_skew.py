"""Jobs on made-up observations where one station holds a third of all rows and one
of its days is stored hundreds of times; results are compared with pandas."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from stationlake.operators import observations, quality, runs, statistics
from stationlake.plans import jobs
from stationlake.plans.jobs import merge_recent
from stationlake.schemas import OBSERVATION_COLUMNS, OBSERVATION_SCHEMA
from tests.frames import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = np.random.default_rng(11)
    rows = []
    base = dt.date(2000, 1, 1)
    for sid in range(2, 42):  # forty ordinary stations, 100 days each
        for d in range(100):
            rows.append((sid, base + dt.timedelta(days=d), float(np.round(rnd.normal(9, 5), 1))))
    hot = len(rows) // 2  # station 1: a third of all rows in the end
    for i in range(hot):
        day = base + dt.timedelta(days=i % 50) if i >= 600 else base  # day 0 stored 600+ times
        rows.append((1, day, -999.0 if i % 97 == 0 else float(np.round(rnd.normal(12, 4), 1))))
    pdf = pd.DataFrame(rows, columns=["sid", "date", "tmk"])
    full = [tuple([r.sid, r.date] + [None] * 11 + [r.tmk] + [None] * 4) for r in pdf.itertuples()]
    return spark.createDataFrame(full, OBSERVATION_SCHEMA), pdf


def test_hot_station_statistics(skewed):
    df, pdf = skewed
    got = statistics.all_station_statistics(df).toPandas()
    x = pdf.assign(tmk=pdf.tmk.where(pdf.tmk != -999.0))
    g = x.groupby("sid").tmk
    want = pd.DataFrame({
        "sid": g.mean().index, "tavg": g.mean().values, "tvar": g.var(ddof=1).values,
        "tskewness": g.apply(lambda s: (np.sqrt(s.count()) * ((s - s.mean()) ** 3).sum()
                                        / (((s - s.mean()) ** 2).sum() ** 1.5))).values,
        "tkurtosis": g.apply(lambda s: (s.count() * ((s - s.mean()) ** 4).sum()
                                        / (((s - s.mean()) ** 2).sum() ** 2) - 3)).values,
        "tcount": g.count().values,
    })
    assert_same_rows(got, want)


def test_hot_day_duplicates_and_coverage(skewed):
    df, pdf = skewed
    dup = {(r.sid, r.date): r.rows for r in quality.duplicate_keys(df).collect()}
    counts = pdf.groupby(["sid", "date"]).size()
    assert dup == {k: v for k, v in counts.items() if v > 1}
    cov = {r.sid: (r.days, r.repeat_rows) for r in runs.coverage(df.select("sid", "date")).collect()}
    assert cov[1] == (50, len(pdf[pdf.sid == 1]) - 50)
    days = observations.station_days(df).where("sid = 1").count()
    assert days == 50


def test_merge_replaces_every_copy_of_a_hot_day(spark, skewed):
    df, pdf = skewed
    line = [(dt.datetime(2026, 1, 1), "a.zip", "m", 1, 1, dt.date(2000, 1, 1)) + (None,) * 11 + (20.0,) + (None,) * 4]
    parsed = spark.createDataFrame(line, "modificationTime timestamp, path string, member string, line_no int, "
                                   + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in OBSERVATION_SCHEMA))
    merged = merge_recent(df, parsed)
    day0 = merged.where("sid = 1 AND date = DATE'2000-01-01'").select(*OBSERVATION_COLUMNS).collect()
    assert len(day0) == 1 and day0[0].tmk == 20.0
    assert merged.count() == len(pdf) - int(((pdf.sid == 1) & (pdf.date == dt.date(2000, 1, 1))).sum()) + 1


def test_repeated_days_are_compared_without_moving_whole_rows(spark, capsys):
    """Made-up copies: equal ones, ones with the same value in another column, and zeros of
    either sign, which are equal."""
    day = [dt.date(2000, 1, d) for d in range(1, 5)]
    none = (None,) * 11
    rows = [(1, day[0], *none, 5.0, *none[:4])] * 3 + [(1, day[1], *none, 5.0, *none[:4]), (1, day[1], *none, None, 5.0, *none[:3])]
    rows += [(1, day[2], *none, -0.0, *none[:4]), (1, day[2], *none, 0.0, *none[:4]), (1, day[3], *none, 5.0, *none[:4])]
    report = quality.duplicate_keys(spark.createDataFrame(rows, OBSERVATION_SCHEMA))
    assert {r.date: (r.rows, r.distinct_rows, r.conflicting, r.tmk_max) for r in report.collect()} == {
        day[0]: (3, 1, False, 5.0), day[1]: (2, 2, True, 5.0), day[2]: (2, 1, False, 0.0)}
    assert [str(r.tmk_min) for r in report.where("date = '2000-01-03'").collect()] == ["0.0"]
    report.explain()
    plan = capsys.readouterr().out
    assert "Exchange" in plan and "Join" not in plan


def test_many_delivered_days_are_broadcast_as_bits(spark, capsys, monkeypatch):
    """200 made-up delivered days around 1970 are few rows to broadcast: the history stays where it lies."""
    day = [dt.date(1969, 10, 1) + dt.timedelta(d) for d in range(200)]
    row = lambda sid, d, tmk: (sid, d, *(None,) * 11, tmk, *(None,) * 4)
    history = spark.createDataFrame([row(s, d, 1.0) for s in (1, 2) for d in day] * 2, OBSERVATION_SCHEMA)
    latest = spark.createDataFrame([row(1, d, 2.0) for d in day[::2]], OBSERVATION_SCHEMA)
    monkeypatch.setattr(jobs, "MAX_DELIVERED_KEYS", 10)
    marked = jobs.with_delivered(history, latest)
    assert {(r.sid, r.date) for r in marked.where("delivered").collect()} == {(1, d) for d in day[::2]}
    assert marked.count() == 800
    marked.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
