"""The five statistics against a brute-force computation, including edge cases."""

import math

import pytest

from stationlake.operators.statistics import all_station_statistics, station_statistics

CASES = {
    1: [1.0, 2.0, 3.0, 4.0, 10.0, None],
    2: [5.0],
    3: [1.0, 3.0],
    4: [1.0, 2.0, 6.0],
    5: [2.0, 2.0, 2.0, 2.0],
    6: [None],
    7: [1.0, -999.0, 3.0],
}


def brute(values):
    x = [v for v in values if v is not None and v != -999.0]
    n = len(x)
    if n == 0:
        return None, None, None, None, 0
    m = sum(x) / n
    m2 = sum((v - m) ** 2 for v in x)
    m3 = sum((v - m) ** 3 for v in x)
    m4 = sum((v - m) ** 4 for v in x)
    var = m2 / (n - 1) if n > 1 else None
    skew = math.sqrt(n) * m3 / m2 ** 1.5 if m2 > 0 else None
    kurt = n * m4 / m2 ** 2 - 3 if m2 > 0 else None
    return m, var, skew, kurt, n


def approx(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


@pytest.fixture
def obs(spark):
    rows = [(sid, v) for sid, vals in CASES.items() for v in vals]
    return spark.createDataFrame(rows, "sid int, tmk double")


def test_all_station_statistics(obs):
    got = {r.sid: (r.tavg, r.tvar, r.tskewness, r.tkurtosis, r.tcount) for r in all_station_statistics(obs).collect()}
    assert sorted(got) == sorted(CASES)
    for sid, vals in CASES.items():
        assert all(approx(a, b) for a, b in zip(got[sid], brute(vals))), sid


def test_station_statistics_always_one_row(obs):
    one = station_statistics(obs, 4).collect()
    assert len(one) == 1 and all(approx(a, b) for a, b in zip(one[0], brute(CASES[4])))
    none = station_statistics(obs, 99).collect()
    assert len(none) == 1 and tuple(none[0]) == (None, None, None, None, 0)


def test_station_statistics_reads_two_columns_with_pushed_filter(spark, scratch):
    spark.createDataFrame([(1, 2.0, 3.0)], "sid int, tmk double, txk double").write.parquet(f"{scratch}/o")
    df = station_statistics(spark.read.parquet(f"{scratch}/o"), 1)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(sid), EqualTo(sid,1)]" in plan
    assert "ReadSchema: struct<sid:int,tmk:double>" in plan
