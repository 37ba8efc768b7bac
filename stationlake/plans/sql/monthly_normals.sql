WITH sd AS (SELECT sid, date, avg(CAST(CASE WHEN tmk <> -999 THEN tmk END AS DOUBLE)) AS tmk, avg(CAST(CASE WHEN rsk <> -999 THEN rsk END AS DOUBLE)) AS rsk FROM obs_history GROUP BY sid, date)
SELECT sid, CAST(month(date) AS INTEGER) AS month, avg(tmk) AS tmk_normal, count(tmk) AS tmk_days,
  avg(rsk) * avg(CASE WHEN rsk IS NOT NULL THEN day(last_day(date)) END) AS rsk_normal, count(DISTINCT year(date)) AS years
FROM sd WHERE year(date) BETWEEN 1991 AND 2020 AND (tmk IS NOT NULL OR rsk IS NOT NULL)
GROUP BY sid, month(date)
