WITH d AS (SELECT sid, date, avg(tmk) AS tmk FROM obs_history WHERE tmk <> -999 AND NOT isnan(tmk) GROUP BY ALL),
m AS (SELECT sid, year(date) AS year, month(date) AS month, avg(tmk) AS mean FROM d GROUP BY ALL),
p AS (SELECT sid, floor(lat) AS south, floor(lon) AS west FROM (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY bis DESC, von DESC, lat) AS rn FROM station_catalog) WHERE rn = 1),
c AS (SELECT a.sid, a.year, a.month, a.mean - b.mean AS change, south, west FROM m a JOIN m b ON a.sid = b.sid AND a.month = b.month AND a.year = b.year + 1 JOIN p ON p.sid = a.sid),
g AS (SELECT year, month, south, avg(change) AS change, cos(radians(south + 0.5)) AS w FROM c GROUP BY year, month, south, west),
n AS (SELECT year, month, sum(change * w) / sum(w) AS change FROM g GROUP BY ALL),
y AS (SELECT year, avg(change) AS change, count(*) AS months FROM n GROUP BY year)
SELECT CAST(year AS INTEGER) AS year, change, sum(change) OVER (ORDER BY year) AS level, months, (SELECT count(DISTINCT sid) FROM c WHERE c.year = y.year) AS stations FROM y
