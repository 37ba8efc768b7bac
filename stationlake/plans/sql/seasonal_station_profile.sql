WITH d AS (SELECT path, from_json(text, '[{"object":"VARCHAR","outPath":"VARCHAR","pqFile":"VARCHAR","inPath":"VARCHAR","inFile":"VARCHAR","catalogFile":"VARCHAR","wsStation":["BIGINT"],"note":"VARCHAR"}]') AS arr FROM job_config),
e AS (SELECT path, i AS pos, arr[i + 1] AS r FROM d, range(len(arr)) t(i)),
f AS (SELECT path, pos, trim(r.object) AS object, r.outPath AS outPath, r.pqFile AS pqFile, r.inPath AS inPath,
  r.inFile AS inFile, r.catalogFile AS catalogFile, r.wsStation AS wsStation FROM e WHERE r.object IS NOT NULL),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY object ORDER BY path, pos) AS rn FROM f) WHERE rn = 1),
w AS (SELECT DISTINCT CAST(unnest(wsStation) AS INTEGER) AS sid FROM s WHERE object = 'Season'),
sd AS (SELECT sid, date, avg(CAST(CASE WHEN tmk <> -999 THEN tmk END AS DOUBLE)) AS tmk, avg(CAST(CASE WHEN txk <> -999 THEN txk END AS DOUBLE)) AS txk, avg(CAST(CASE WHEN tnk <> -999 THEN tnk END AS DOUBLE)) AS tnk, avg(CAST(CASE WHEN rsk <> -999 THEN rsk END AS DOUBLE)) AS rsk, avg(CAST(CASE WHEN sdk <> -999 THEN sdk END AS DOUBLE)) AS sdk FROM obs_history GROUP BY sid, date)
SELECT sid, CASE WHEN month(date) IN (12, 1, 2) THEN 'DJF' WHEN month(date) IN (3, 4, 5) THEN 'MAM'
                 WHEN month(date) IN (6, 7, 8) THEN 'JJA' ELSE 'SON' END AS season,
  count(*) AS days, count(tmk) AS tmk_days, avg(tmk) AS tmk_mean, avg(txk) AS txk_mean, avg(tnk) AS tnk_mean,
  avg(rsk) AS rsk_daily_mean, avg(sdk) AS sdk_daily_mean
FROM sd WHERE sid IN (SELECT sid FROM w) GROUP BY ALL
