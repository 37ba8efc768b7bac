SELECT sid, count(*) AS rows, min(date) AS first_date, max(date) AS last_date FROM obs_history
WHERE sid NOT IN (SELECT sid FROM station_catalog) GROUP BY sid
