WITH o AS (SELECT sid, CASE WHEN tmk <> -999 THEN tmk END AS x FROM obs_history),
d AS (SELECT sid, x, x - avg(x) OVER (PARTITION BY sid) AS dev FROM o)
SELECT sid, avg(x) AS tavg, var_samp(x) AS tvar,
  CASE WHEN count(x) = 0 OR min(x) = max(x) THEN NULL
       ELSE sqrt(count(x)) * sum(dev * dev * dev) / pow(sum(dev * dev), 1.5) END AS tskewness,
  CASE WHEN count(x) = 0 OR min(x) = max(x) THEN NULL
       ELSE count(x) * sum(dev * dev * dev * dev) / pow(sum(dev * dev), 2) - 3 END AS tkurtosis,
  count(x) AS tcount
FROM d GROUP BY sid
