WITH cur AS (SELECT sid, lat, lon FROM (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY bis DESC, von DESC, lat ASC) AS rn FROM station_catalog) WHERE rn = 1),
p AS (SELECT a.sid, b.sid AS neighbour_sid, 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS distance_km FROM cur a JOIN cur b ON a.sid <> b.sid),
nb AS (SELECT sid, neighbour_sid FROM p WHERE distance_km <= 50.0),
sd AS (SELECT sid, date, avg(CAST(CASE WHEN qn_3 <> -999 THEN qn_3 END AS DOUBLE)) AS qn_3, avg(CAST(CASE WHEN fx <> -999 THEN fx END AS DOUBLE)) AS fx, avg(CAST(CASE WHEN fm <> -999 THEN fm END AS DOUBLE)) AS fm, avg(CAST(CASE WHEN qn_4 <> -999 THEN qn_4 END AS DOUBLE)) AS qn_4, avg(CAST(CASE WHEN rsk <> -999 THEN rsk END AS DOUBLE)) AS rsk, avg(CAST(CASE WHEN rskf <> -999 THEN rskf END AS DOUBLE)) AS rskf, avg(CAST(CASE WHEN sdk <> -999 THEN sdk END AS DOUBLE)) AS sdk, avg(CAST(CASE WHEN shk_tag <> -999 THEN shk_tag END AS DOUBLE)) AS shk_tag, avg(CAST(CASE WHEN nm <> -999 THEN nm END AS DOUBLE)) AS nm, avg(CAST(CASE WHEN vpm <> -999 THEN vpm END AS DOUBLE)) AS vpm, avg(CAST(CASE WHEN pm <> -999 THEN pm END AS DOUBLE)) AS pm, avg(CAST(CASE WHEN tmk <> -999 THEN tmk END AS DOUBLE)) AS tmk, avg(CAST(CASE WHEN upm <> -999 THEN upm END AS DOUBLE)) AS upm, avg(CAST(CASE WHEN txk <> -999 THEN txk END AS DOUBLE)) AS txk, avg(CAST(CASE WHEN tnk <> -999 THEN tnk END AS DOUBLE)) AS tnk, avg(CAST(CASE WHEN tgk <> -999 THEN tgk END AS DOUBLE)) AS tgk, count(*) AS rows FROM obs_history GROUP BY sid, date),
t AS (SELECT sid, date, tmk FROM sd WHERE tmk IS NOT NULL),
g AS (SELECT a.sid, a.date, a.tmk, median(b.tmk) AS neighbour_median, CAST(count(*) AS INTEGER) AS neighbours FROM t a
  JOIN nb ON nb.sid = a.sid JOIN t b ON b.sid = nb.neighbour_sid AND b.date = a.date GROUP BY a.sid, a.date, a.tmk)
SELECT * FROM g WHERE neighbours >= 3 AND abs(tmk - neighbour_median) > 8
