WITH d AS (SELECT sid, date, avg(tmk) AS tmk FROM obs_history WHERE tmk <> -999 AND NOT isnan(tmk) GROUP BY ALL),
m AS (SELECT sid, date_trunc('month', date) AS month, avg(tmk) AS mean FROM d GROUP BY ALL),
cur AS (SELECT sid, lat, lon FROM (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY bis DESC, von DESC, lat ASC) AS rn FROM station_catalog) WHERE rn = 1),
near AS (SELECT a.sid, b.sid AS other FROM cur a JOIN cur b ON a.sid <> b.sid WHERE 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) <= 100),
shared AS (SELECT near.sid, other, count(*) AS n FROM near JOIN m a ON a.sid = near.sid JOIN m b ON b.sid = other AND b.month = a.month GROUP BY ALL),
partner AS (SELECT sid, other FROM (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY n DESC, other) AS rn FROM shared) WHERE rn = 1),
gap AS (SELECT p.sid, p.other, a.month, a.mean - b.mean AS gap FROM partner p JOIN m a ON a.sid = p.sid JOIN m b ON b.sid = p.other AND b.month = a.month),
q AS (SELECT sid, other, month, gap - avg(gap) OVER (PARTITION BY sid, month(month)) AS q FROM gap),
s AS (SELECT *, row_number() OVER w AS k, count(*) OVER (PARTITION BY sid) AS n, stddev_samp(q) OVER (PARTITION BY sid) AS sd, max(abs(q)) OVER (PARTITION BY sid) AS most,
  avg(q) OVER (PARTITION BY sid ORDER BY month ROWS UNBOUNDED PRECEDING) AS before,
  avg(q) OVER (PARTITION BY sid ORDER BY month ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS after, lead(month) OVER w AS next FROM q WINDOW w AS (PARTITION BY sid ORDER BY month)),
t AS (SELECT *, k * pow(before / sd, 2) + (n - k) * pow(after / sd, 2) AS statistic FROM s WHERE n >= 24 AND most >= 1e-9 AND k < n)
SELECT sid, other AS partner_sid, n AS months, CAST(next AS DATE) AS break_month, statistic, after - before AS shift
FROM (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY statistic DESC, k) AS rn FROM t) WHERE rn = 1
