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
r AS (SELECT * FROM p WHERE sid IS NOT NULL AND von IS NOT NULL AND bis IS NOT NULL AND height IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND wsname IS NOT NULL AND state IS NOT NULL)
SELECT sid, von, bis, height, lat, lon, wsname, state FROM station_catalog
UNION ALL SELECT sid, von, bis, height, lat, lon, wsname, state FROM r
