WITH p AS (SELECT sid, date, count(*) AS n FROM obs_history GROUP BY ALL),
g AS (SELECT *, date_diff('day', lag(date) OVER (PARTITION BY sid ORDER BY date), date) - 1 AS gap FROM p)
SELECT sid, min(date) AS first_date, max(date) AS last_date, count(*) AS days,
  date_diff('day', min(date), max(date)) + 1 AS span_days, date_diff('day', min(date), max(date)) + 1 - count(*) AS missing_days,
  CAST(sum(n) - count(*) AS BIGINT) AS repeat_rows, CAST(coalesce(max(gap), 0) AS BIGINT) AS longest_gap FROM g GROUP BY sid
