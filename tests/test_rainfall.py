"""The drought index against plain Python, and its distribution functions. The numbers are
made up for the tests."""

import datetime as dt
import math
from collections import defaultdict
from statistics import NormalDist

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stationlake.functions.distributions import gamma_cdf, normal_quantile
from stationlake.operators.rainfall import monthly_rain, precipitation_index
from stationlake.plans import analysis
from tests.conftest import data_root

NORMAL = NormalDist()


def gamma_below(x, a, steps=4000):
    """The gamma distribution function by numerical integration."""
    if x <= 0:
        return 0.0
    if a <= 1:  # the density has no bound at 0: integrate over u = t**a
        width = x ** a / steps
        return sum(math.exp(-(((i + 0.5) * width) ** (1 / a))) for i in range(steps)) * width / math.gamma(a + 1)
    low = max(0.0, a - 12 * math.sqrt(a))
    width = (min(x, a + 12 * math.sqrt(a) + 60) - low) / steps
    density = lambda t: math.exp((a - 1) * math.log(t) - t - math.lgamma(a))
    return sum(density(low + (i + 0.5) * width) for i in range(steps)) * width if width > 0 else 0.0


def test_distribution_functions(spark):
    cases = [(x * a, a) for a in (0.3, 1.0, 2.5, 20.0) for x in (0.0, 0.05, 0.5, 1.0, 1.7, 4.0)]
    got = spark.createDataFrame(cases, "x double, a double").select(gamma_cdf(F.col("x"), F.col("a"))).collect()
    assert [r[0] for r in got] == pytest.approx([gamma_below(*c) for c in cases], abs=2e-5)
    # either side of the shape at which another formula takes over
    z = [-2.9, -1.0, 0.0, 1.0, 2.9]
    sides = spark.createDataFrame([(a + v * math.sqrt(a), a) for a in (999.9, 1000.1) for v in z], "x double, a double")
    low = [r[0] for r in sides.select(normal_quantile(gamma_cdf(F.col("x"), F.col("a")))).collect()]
    assert low[:5] == pytest.approx(low[5:], abs=3e-4)
    p = [1e-6, 0.01, 0.02425, 0.3, 0.5, 0.97, 0.99, 1 - 1e-6]
    got = spark.createDataFrame([(v,) for v in p], "p double").select(normal_quantile(F.col("p"))).collect()
    assert [r[0] for r in got] == pytest.approx([NORMAL.inv_cdf(v) for v in p], abs=1e-7)


def expected_index(rows):
    days = defaultdict(list)
    for sid, date, rsk in rows:
        if rsk is not None and rsk >= 0 and not math.isnan(rsk):
            days[sid, date].append(rsk)
    months = defaultdict(list)
    for (sid, date), values in days.items():
        months[sid, date.year * 12 + date.month - 1].append(sum(values) / len(values))
    rain = {}
    for (sid, m), values in months.items():
        if len(values) >= 25:
            first = dt.date(m // 12, m % 12 + 1, 1)
            length = ((first + dt.timedelta(days=32)).replace(day=1) - first).days
            rain[sid, m] = sum(values) / len(values) * length
    sums = {(s, m): rain[s, m - 2] + rain[s, m - 1] + v for (s, m), v in rain.items() if (s, m - 1) in rain and (s, m - 2) in rain}
    alike = defaultdict(list)
    for (s, m), v in sums.items():
        alike[s, m % 12].append(v)
    out = {}
    for (s, m), v in sums.items():
        group = alike[s, m % 12]
        wet = [x for x in group if x > 0]
        spi = None
        if wet and max(wet) - min(wet) > 1e-9 * max(wet):
            mean = sum(wet) / len(wet)
            a = math.log(mean) - sum(map(math.log, wet)) / len(wet)
            shape = (1 + math.sqrt(1 + 4 * a / 3)) / (4 * a)
            q = 1 - len(wet) / len(group)
            p = q + (1 - q) * gamma_below(v * shape / mean, shape)
            spi = -3.0 if p <= 0 else 3.0 if p >= 1 else max(-3.0, min(3.0, NORMAL.inv_cdf(p)))
        out[s, m // 12, m % 12 + 1] = (v, spi)
    return out


@pytest.mark.parametrize("factor", [1.0, 7.0])
def test_index_of_a_made_up_station(spark, factor):
    rows = []
    for i in range(9 * 365):
        day = dt.date(2001, 1, 1) + dt.timedelta(days=i)
        dry = day.month in (6, 7, 8) and day.year % 3 == 0
        rows.append((1, day, 0.0 if dry else factor * (1 + (day.year * 7 + day.month * 5) % 11 + i % 4)))
        rows.append((2, day, factor))
    rows += [(1, dt.date(2001, 5, 1), v) for v in (-999.0, math.nan, None, -3.0, factor * 3)]
    obs = spark.createDataFrame(rows, "sid int, date date, rsk double")
    got = {(r.sid, r.year, r.month): (r.rsk_3m, r.spi) for r in precipitation_index(monthly_rain(obs)).collect()}
    want = expected_index(rows)
    assert got.keys() == want.keys() and len(want) == 2 * (9 * 12 - 2)
    for key, (total, spi) in want.items():
        assert got[key][0] == pytest.approx(total)
        assert got[key][1] == (None if spi is None else pytest.approx(spi, abs=1e-3)), key
    # a station with the same rain every day has leap years alone to tell its Februaries apart
    assert all(spi is None for (s, _, m), (_, spi) in got.items() if s == 2 and m in (1, 5, 6, 7, 8, 9, 10, 11, 12))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_index_on_the_tables(spark, folder):
    base = f"{data_root()}/{folder}"
    rows = pq.read_table(f"{base}/obs_history.parquet", columns=["sid", "date", "rsk"]).to_pylist()
    want = expected_index([(r["sid"], r["date"], r["rsk"]) for r in rows])
    got = {(r.sid, r.year, r.month): (r.rsk_3m, r.spi) for r in analysis.drought_index(spark, base).collect()}
    assert want.keys() <= got.keys()
    for key, (total, spi) in want.items():
        assert got[key][0] == pytest.approx(total)
        assert got[key][1] == (None if spi is None else pytest.approx(spi, abs=1e-3)), key
