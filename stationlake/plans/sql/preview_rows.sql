SELECT CAST(row_number() OVER (ORDER BY sid NULLS FIRST, von NULLS FIRST, bis NULLS FIRST, height NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, wsname NULLS FIRST, state NULLS FIRST) AS INTEGER) AS pos,
  sid, von, bis, height, lat, lon, wsname, state FROM station_catalog
ORDER BY sid NULLS FIRST, von NULLS FIRST, bis NULLS FIRST, height NULLS FIRST, lat NULLS FIRST, lon NULLS FIRST, wsname NULLS FIRST, state NULLS FIRST LIMIT 20
