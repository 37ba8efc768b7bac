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
a AS (SELECT sid, von, bis, height, lat, lon, wsname, state FROM (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY bis DESC, von DESC, wsname) AS k
      FROM station_catalog) WHERE k = 1),
b AS (SELECT sid, von, bis, height, lat, lon, wsname, state FROM (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY bis DESC, von DESC, wsname) AS k
      FROM r) WHERE k = 1),
j AS (SELECT coalesce(a.sid, b.sid) AS sid, a.sid IS NOT NULL AS in_a, b.sid IS NOT NULL AS in_b,
        (a.sid IS NOT NULL AND b.sid IS NOT NULL AND a.von IS NOT DISTINCT FROM b.von AND a.bis IS NOT DISTINCT FROM b.bis AND a.height IS NOT DISTINCT FROM b.height AND a.lat IS NOT DISTINCT FROM b.lat AND a.lon IS NOT DISTINCT FROM b.lon AND a.wsname IS NOT DISTINCT FROM b.wsname AND a.state IS NOT DISTINCT FROM b.state) AS same,
        a.von AS a_von, a.bis AS a_bis, a.height AS a_height, a.lat AS a_lat, a.lon AS a_lon, a.wsname AS a_wsname, a.state AS a_state, b.von AS b_von, b.bis AS b_bis, b.height AS b_height, b.lat AS b_lat, b.lon AS b_lon, b.wsname AS b_wsname, b.state AS b_state
      FROM a FULL OUTER JOIN b ON a.sid = b.sid)
SELECT sid, DATE '2025-12-31' AS valid_from, a_von AS von, a_bis AS bis, a_height AS height, a_lat AS lat, a_lon AS lon, a_wsname AS wsname, a_state AS state,
  CASE WHEN same THEN NULL ELSE DATE '2026-12-31' END AS valid_to, same AS is_current
FROM j WHERE in_a
UNION ALL
SELECT sid, DATE '2026-12-31' AS valid_from, b_von AS von, b_bis AS bis, b_height AS height, b_lat AS lat, b_lon AS lon, b_wsname AS wsname, b_state AS state,
  CAST(NULL AS DATE) AS valid_to, true AS is_current
FROM j WHERE in_b AND NOT same
