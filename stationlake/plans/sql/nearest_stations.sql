WITH cur AS (SELECT sid, lat, lon FROM (SELECT *, row_number() OVER (PARTITION BY sid ORDER BY bis DESC, von DESC, lat ASC) AS rn FROM station_catalog) WHERE rn = 1),
p AS (SELECT a.sid, b.sid AS neighbour_sid, 2 * 6371.0 * asin(least(1.0, sqrt(pow(sin((radians(b.lat) - radians(a.lat)) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin((radians(b.lon) - radians(a.lon)) / 2), 2)))) AS distance_km FROM cur a JOIN cur b ON a.sid <> b.sid)
SELECT sid, CAST(rank AS INTEGER) AS rank, neighbour_sid, distance_km FROM
(SELECT *, row_number() OVER (PARTITION BY sid ORDER BY distance_km, neighbour_sid) AS rank FROM p) WHERE rank <= 3
