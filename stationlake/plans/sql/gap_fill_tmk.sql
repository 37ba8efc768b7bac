WITH t AS (SELECT CAST(CASE WHEN tmk <> -999 THEN tmk END AS DOUBLE) AS y, CAST(CASE WHEN txk <> -999 THEN txk END AS DOUBLE) AS x1, CAST(CASE WHEN tnk <> -999 THEN tnk END AS DOUBLE) AS x2 FROM obs_history),
t2 AS (SELECT * FROM t WHERE y IS NOT NULL AND x1 IS NOT NULL AND x2 IS NOT NULL),
m AS (SELECT count(*) AS rows, avg(y) AS my, avg(x1) AS m1, avg(x2) AS m2, var_pop(x1) AS v1, var_pop(x2) AS v2, var_pop(y) AS vy,
  covar_pop(x1, x2) AS c12, covar_pop(x1, y) AS c1y, covar_pop(x2, y) AS c2y FROM t2),
b AS (SELECT *, (c1y * v2 - c2y * c12) / (v1 * v2 - c12 * c12) AS b_txk, (c2y * v1 - c1y * c12) / (v1 * v2 - c12 * c12) AS b_tnk FROM m),
f AS (SELECT my - b_txk * m1 - b_tnk * m2 AS intercept, b_txk, b_tnk, (b_txk * c1y + b_tnk * c2y) / vy AS r2, rows FROM b)
SELECT o.sid, o.date, o.txk, o.tnk, f.intercept + f.b_txk * o.txk + f.b_tnk * o.tnk AS tmk_filled
FROM obs_history o, f WHERE (o.tmk IS NULL OR o.tmk = -999) AND o.txk <> -999 AND o.tnk <> -999
