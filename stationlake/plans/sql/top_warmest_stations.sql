WITH s AS (SELECT sid, avg(CASE WHEN tmk <> -999 THEN tmk END) AS tmk_mean, count(CASE WHEN tmk <> -999 THEN tmk END) AS n FROM obs_history GROUP BY sid HAVING count(CASE WHEN tmk <> -999 THEN tmk END) >= 365)
SELECT CAST(row_number() OVER (ORDER BY tmk_mean DESC, sid) AS INTEGER) AS rank, sid, tmk_mean, n FROM s ORDER BY tmk_mean DESC, sid LIMIT 10
