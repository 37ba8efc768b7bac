WITH sd AS (SELECT sid, date, avg(CAST(CASE WHEN qn_3 <> -999 THEN qn_3 END AS DOUBLE)) AS qn_3, avg(CAST(CASE WHEN fx <> -999 THEN fx END AS DOUBLE)) AS fx, avg(CAST(CASE WHEN fm <> -999 THEN fm END AS DOUBLE)) AS fm, avg(CAST(CASE WHEN qn_4 <> -999 THEN qn_4 END AS DOUBLE)) AS qn_4, avg(CAST(CASE WHEN rsk <> -999 THEN rsk END AS DOUBLE)) AS rsk, avg(CAST(CASE WHEN rskf <> -999 THEN rskf END AS DOUBLE)) AS rskf, avg(CAST(CASE WHEN sdk <> -999 THEN sdk END AS DOUBLE)) AS sdk, avg(CAST(CASE WHEN shk_tag <> -999 THEN shk_tag END AS DOUBLE)) AS shk_tag, avg(CAST(CASE WHEN nm <> -999 THEN nm END AS DOUBLE)) AS nm, avg(CAST(CASE WHEN vpm <> -999 THEN vpm END AS DOUBLE)) AS vpm, avg(CAST(CASE WHEN pm <> -999 THEN pm END AS DOUBLE)) AS pm, avg(CAST(CASE WHEN tmk <> -999 THEN tmk END AS DOUBLE)) AS tmk, avg(CAST(CASE WHEN upm <> -999 THEN upm END AS DOUBLE)) AS upm, avg(CAST(CASE WHEN txk <> -999 THEN txk END AS DOUBLE)) AS txk, avg(CAST(CASE WHEN tnk <> -999 THEN tnk END AS DOUBLE)) AS tnk, avg(CAST(CASE WHEN tgk <> -999 THEN tgk END AS DOUBLE)) AS tgk, count(*) AS rows FROM obs_history GROUP BY sid, date)
SELECT sid, year, tmk_mean, rsk_sum, snow_days, days,
  days / dayofyear(make_date(year, 12, 31)) AS completeness FROM (
  SELECT sid, CAST(year(date) AS INTEGER) AS year, avg(tmk) AS tmk_mean, sum(rsk) AS rsk_sum,
    count(*) FILTER (WHERE shk_tag > 0) AS snow_days, count(*) AS days FROM sd GROUP BY ALL)
