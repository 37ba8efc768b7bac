WITH st AS (SELECT sid, state FROM (SELECT sid, regexp_replace(state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS state, row_number() OVER (PARTITION BY sid ORDER BY bis DESC, von DESC, regexp_replace(state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS rn FROM station_catalog) WHERE rn = 1),
o AS (SELECT st.state, CASE WHEN o.tmk <> -999 THEN o.tmk END AS x FROM obs_history o JOIN st ON o.sid = st.sid),
d AS (SELECT state, x, x - avg(x) OVER (PARTITION BY state) AS dev FROM o)
SELECT state, avg(x) AS tavg, var_samp(x) AS tvar,
  CASE WHEN count(x) = 0 OR min(x) = max(x) THEN NULL
       ELSE sqrt(count(x)) * sum(dev * dev * dev) / pow(sum(dev * dev), 1.5) END AS tskewness,
  CASE WHEN count(x) = 0 OR min(x) = max(x) THEN NULL
       ELSE count(x) * sum(dev * dev * dev * dev) / pow(sum(dev * dev), 2) - 3 END AS tkurtosis,
  count(x) AS tcount
FROM d GROUP BY state
