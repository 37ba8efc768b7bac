WITH d AS (SELECT path, from_json(text, '[{"object":"VARCHAR","outPath":"VARCHAR","pqFile":"VARCHAR","inPath":"VARCHAR","inFile":"VARCHAR","catalogFile":"VARCHAR","wsStation":["BIGINT"],"note":"VARCHAR"}]') AS arr FROM job_config),
e AS (SELECT path, i AS pos, arr[i + 1] AS r FROM d, range(len(arr)) t(i)),
f AS (SELECT path, pos, trim(r.object) AS object, r.outPath AS outPath, r.pqFile AS pqFile, r.inPath AS inPath,
  r.inFile AS inFile, r.catalogFile AS catalogFile, r.wsStation AS wsStation FROM e WHERE r.object IS NOT NULL),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY object ORDER BY path, pos) AS rn FROM f) WHERE rn = 1)
SELECT object, outPath, pqFile, inPath, inFile, catalogFile, wsStation FROM s
