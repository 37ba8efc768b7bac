SELECT sid, wsname, state FROM (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY bis DESC, von DESC, wsname) AS rn FROM station_catalog)
WHERE rn = 1 AND sid NOT IN (SELECT sid FROM obs_history)
