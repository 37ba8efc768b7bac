WITH r AS (SELECT sid, date, qn_3, fx, fm, qn_4, rsk, rskf, sdk, shk_tag, nm, vpm, pm, tmk, upm, txk, tnk, tgk, count(*) AS n FROM obs_history GROUP BY ALL)
SELECT sid, date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, count(*) > 1 AS conflicting,
  min(CASE WHEN tmk <> -999 THEN tmk END) AS tmk_min, max(CASE WHEN tmk <> -999 THEN tmk END) AS tmk_max
FROM r GROUP BY sid, date HAVING sum(n) > 1
