WITH d AS (SELECT path, from_json(text, '[{"object":"VARCHAR","outPath":"VARCHAR","pqFile":"VARCHAR","inPath":"VARCHAR","inFile":"VARCHAR","catalogFile":"VARCHAR","wsStation":["BIGINT"],"note":"VARCHAR"}]') AS arr FROM job_config),
e AS (SELECT path, i AS pos, arr[i + 1] AS r FROM d, range(len(arr)) t(i))
SELECT path, r.object AS object, r.outPath AS outPath, r.pqFile AS pqFile FROM e WHERE trim(r.object) = 'Data'
