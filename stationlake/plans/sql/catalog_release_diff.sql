WITH t AS (SELECT line_no, array_to_string(list_transform(range(octet_length(raw)), lambda i: chr(('0x' || substr(hex(raw), 2 * i + 1, 2))::INTEGER)), '') AS value FROM station_lines),
l AS (SELECT line_no, value FROM t WHERE NOT contains(value, 'Stations_id') AND NOT contains(value, '-----------')
      AND NOT regexp_full_match(value, '[\x00-\x20]*') AND length(value) >= 103),
p AS (SELECT line_no,
    CASE WHEN regexp_full_match(regexp_replace(substr(value, 1, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(value, 1, 5), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS sid,
    CASE WHEN regexp_full_match(regexp_replace(substr(value, 7, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]{8}') THEN CAST(try_strptime(regexp_replace(substr(value, 7, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y%m%d') AS DATE) END AS von,
    CASE WHEN regexp_full_match(regexp_replace(substr(value, 16, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[0-9]{8}') THEN CAST(try_strptime(regexp_replace(substr(value, 16, 8), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '%Y%m%d') AS DATE) END AS bis,
    CASE WHEN regexp_full_match(regexp_replace(substr(value, 25, 14), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(substr(value, 25, 14), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS INTEGER) END AS height,
    CASE WHEN regexp_full_match(regexp_replace(substr(value, 40, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(substr(value, 40, 11), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(regexp_replace(substr(value, 52, 9), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(substr(value, 52, 9), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS lon,
    regexp_replace(substr(value, 62, 40), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS wsname,
    regexp_replace(substr(value, 103, 98), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS state
  FROM l),
r AS (SELECT * FROM p WHERE sid IS NOT NULL AND von IS NOT NULL AND bis IS NOT NULL AND height IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND wsname IS NOT NULL AND state IS NOT NULL),
old AS (SELECT DISTINCT sid, von, bis, height, lat, lon, wsname, state FROM station_catalog),
new AS (SELECT DISTINCT sid, von, bis, height, lat, lon, wsname, state FROM r),
keys AS (SELECT sid FROM old UNION SELECT sid FROM new),
rowdiff AS (SELECT sid FROM (SELECT * FROM old EXCEPT SELECT * FROM new) UNION SELECT sid FROM (SELECT * FROM new EXCEPT SELECT * FROM old)),
coldiff AS (SELECT sid, 'von' AS c FROM ((SELECT sid, von FROM old EXCEPT SELECT sid, von FROM new) UNION (SELECT sid, von FROM new EXCEPT SELECT sid, von FROM old))
  UNION ALL SELECT sid, 'bis' AS c FROM ((SELECT sid, bis FROM old EXCEPT SELECT sid, bis FROM new) UNION (SELECT sid, bis FROM new EXCEPT SELECT sid, bis FROM old))
  UNION ALL SELECT sid, 'height' AS c FROM ((SELECT sid, height FROM old EXCEPT SELECT sid, height FROM new) UNION (SELECT sid, height FROM new EXCEPT SELECT sid, height FROM old))
  UNION ALL SELECT sid, 'lat' AS c FROM ((SELECT sid, lat FROM old EXCEPT SELECT sid, lat FROM new) UNION (SELECT sid, lat FROM new EXCEPT SELECT sid, lat FROM old))
  UNION ALL SELECT sid, 'lon' AS c FROM ((SELECT sid, lon FROM old EXCEPT SELECT sid, lon FROM new) UNION (SELECT sid, lon FROM new EXCEPT SELECT sid, lon FROM old))
  UNION ALL SELECT sid, 'wsname' AS c FROM ((SELECT sid, wsname FROM old EXCEPT SELECT sid, wsname FROM new) UNION (SELECT sid, wsname FROM new EXCEPT SELECT sid, wsname FROM old))
  UNION ALL SELECT sid, 'state' AS c FROM ((SELECT sid, state FROM old EXCEPT SELECT sid, state FROM new) UNION (SELECT sid, state FROM new EXCEPT SELECT sid, state FROM old))),
ch AS (SELECT sid,
  CASE WHEN sid NOT IN (SELECT sid FROM old) THEN 'added'
       WHEN sid NOT IN (SELECT sid FROM new) THEN 'withdrawn'
       WHEN sid IN (SELECT sid FROM rowdiff) THEN 'changed' ELSE 'same' END AS change FROM keys)
SELECT ch.sid, ch.change,
  CASE WHEN ch.change = 'changed'
       THEN coalesce((SELECT list_sort(list(DISTINCT d.c)) FROM coldiff d WHERE d.sid = ch.sid), []::VARCHAR[])
       ELSE []::VARCHAR[] END AS fields
FROM ch
