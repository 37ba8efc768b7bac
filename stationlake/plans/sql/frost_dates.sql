WITH sd AS (SELECT sid, date, avg(CAST(CASE WHEN tmk <> -999 THEN tmk END AS DOUBLE)) AS tmk, avg(CAST(CASE WHEN tnk <> -999 THEN tnk END AS DOUBLE)) AS tnk, avg(CAST(CASE WHEN rsk <> -999 THEN rsk END AS DOUBLE)) AS rsk FROM obs_history GROUP BY sid, date),
f AS (SELECT sid, CAST(year(date) AS INTEGER) AS year,
        max(CASE WHEN tnk < 0 AND month(date) <= 6 THEN date END) AS last_spring_frost,
        min(CASE WHEN tnk < 0 AND month(date) >= 7 THEN date END) AS first_autumn_frost
      FROM sd WHERE tnk IS NOT NULL GROUP BY ALL)
SELECT sid, year, last_spring_frost, first_autumn_frost,
  CAST(date_diff('day', last_spring_frost, first_autumn_frost) - 1 AS INTEGER) AS frost_free_days FROM f
