SELECT sid, count(DISTINCT date) AS days_est, count(*) AS rows FROM obs_history GROUP BY sid
