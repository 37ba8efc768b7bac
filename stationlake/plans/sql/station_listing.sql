WITH c AS (SELECT regexp_replace(state, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS state, regexp_replace(wsname, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ws, von, bis, CAST(height AS DOUBLE) AS height, lat, lon, sid FROM station_catalog)
SELECT row_number() OVER (ORDER BY state COLLATE de, ws COLLATE de, sid, von, bis, height, lat, lon, state, ws) AS pos,
  state, ws, von, bis, height, lat, lon, sid FROM c
