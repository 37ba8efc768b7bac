WITH d AS (SELECT sid, date, avg(rsk) AS rsk FROM obs_history WHERE rsk <> -999 AND NOT isnan(rsk) GROUP BY ALL),
y AS (SELECT sid, year(date) AS year, max(rsk) AS peak FROM d GROUP BY ALL HAVING count(*) >= 300),
m AS (SELECT sid, count(*) AS years, max(peak) AS max_rsk, avg(peak) AS m, stddev_samp(peak) * sqrt(6) / pi() AS b FROM y GROUP BY sid HAVING count(*) >= 2)
SELECT sid, years, max_rsk, m - 0.5772156649 * b - b * ln(-ln(1 - 1 / 10.0)) AS level_10,
  m - 0.5772156649 * b - b * ln(-ln(1 - 1 / 50.0)) AS level_50, m - 0.5772156649 * b - b * ln(-ln(1 - 1 / 100.0)) AS level_100 FROM m
