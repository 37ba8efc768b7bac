"""Approximate aggregates within their stated error; the regression against numpy."""

import random

import numpy as np

from stationlake.operators.approx import approx_days, approx_deciles
from stationlake.operators.models import fill_tmk, fit_tmk_from_extremes


def test_approx_days_and_deciles(spark):
    rnd = random.Random(3)
    rows = []
    for sid, n in [(1, 40), (2, 3000), (3, 20000)]:
        for d in range(n):
            for _ in range(1 + (d % 3 == 0)):
                rows.append((sid, d, rnd.gauss(8, 6) if d % 11 else -999.0))
    df = spark.createDataFrame(rows, "sid int, d int, tmk double").selectExpr(
        "sid", "date_add(DATE'1900-01-01', d) AS date", "tmk")
    est = {r.sid: (r.days_est, r.rows) for r in approx_days(df).collect()}
    hll = {r.sid: r.days_est for r in approx_days(df, method="hll").collect()}
    for sid, n in [(1, 40), (2, 3000), (3, 20000)]:
        assert est[sid][0] == n
        assert est[sid][1] == n + (n + 2) // 3
        assert abs(hll[sid] - n) <= 0.05 * n
    q = {r.sid: r for r in approx_deciles(df).collect()}
    for sid in (1, 2, 3):
        vals = sorted(v for s, _, v in rows if s == sid and v != -999.0)
        n = len(vals)
        assert q[sid].n == n
        for p, got in [(0.1, q[sid].q10), (0.5, q[sid].q50), (0.9, q[sid].q90)]:
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(r - p * n) for r in ranks) <= max(0.01 * n, 1)


def test_regression_matches_numpy_and_fill(spark):
    rnd = np.random.default_rng(1)
    txk = rnd.normal(15, 8, 500)
    tnk = txk - rnd.uniform(3, 12, 500)
    tmk = 0.3 + 0.48 * txk + 0.5 * tnk + rnd.normal(0, 0.5, 500)
    rows = [(1, float(a), float(b), float(c)) for a, b, c in zip(tmk, txk, tnk)]
    rows += [(1, None, 20.0, 10.0), (1, -999.0, 22.0, 12.0), (1, None, -999.0, 1.0)]
    df = spark.createDataFrame(rows, "sid int, tmk double, txk double, tnk double").selectExpr(
        "sid", "DATE'2000-01-01' AS date", "tmk", "txk", "tnk")
    fit = fit_tmk_from_extremes(df).first().asDict()
    x = np.column_stack([np.ones(500), txk, tnk])
    beta, *_ = np.linalg.lstsq(x, tmk, rcond=None)
    resid = tmk - x @ beta
    r2 = 1 - (resid @ resid) / ((tmk - tmk.mean()) @ (tmk - tmk.mean()))
    assert np.allclose([fit["intercept"], fit["b_txk"], fit["b_tnk"], fit["r2"]], [*beta, r2], rtol=1e-9)
    assert fit["rows"] == 500
    # a marked extreme is no value to estimate from
    assert sorted(r.txk for r in fill_tmk(df, fit).collect()) == [20.0, 22.0]
