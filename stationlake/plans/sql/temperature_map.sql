WITH place AS (
  SELECT sid, lat, lon, height FROM station_catalog
  QUALIFY row_number() OVER (PARTITION BY sid ORDER BY bis DESC, von DESC, lat, lon, height) = 1
), day AS (
  SELECT sid, date, avg(tmk) AS tmk FROM obs_history
  WHERE tmk IS NOT NULL AND NOT isnan(tmk) AND tmk <> -999 GROUP BY ALL
), value AS (
  SELECT sid, year(date)::INT AS year, month(date)::INT AS month, avg(tmk) + 0.0065 * any_value(height) AS m0
  FROM day JOIN place USING (sid) GROUP BY ALL HAVING count(*) >= 20
), grid AS (
  SELECT a / 2.0 AS glat, o / 2.0 AS glon
  FROM (SELECT unnest(range(-180, 181)) AS a), (SELECT unnest(range(-360, 360)) AS o)
), reach AS (
  SELECT sid, glat, glon, 2 * 6371.0 * asin(sqrt(pow(sin(radians(glat - lat) / 2), 2)
    + cos(radians(lat)) * cos(radians(glat)) * pow(sin(radians(glon - lon) / 2), 2))) AS km
  FROM place JOIN grid ON abs(glat - lat) < 1
)
SELECT year, month, glat::DOUBLE AS lat, glon::DOUBLE AS lon, sum(m0 / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS tmk_sea_level,
  count(*) AS stations, min(km) AS nearest_km
FROM value JOIN reach USING (sid) WHERE km <= 100 GROUP BY ALL
