WITH o AS (SELECT sid, date, row_number() OVER () AS rid FROM obs_history WHERE sid IN (SELECT sid FROM station_catalog)),
j AS (SELECT o.rid, o.sid, o.date, bool_or(o.date BETWEEN s.von AND s.bis) AS inside,
  min(CASE WHEN o.date < s.von THEN date_diff('day', o.date, s.von) ELSE date_diff('day', s.bis, o.date) END) AS d
  FROM o JOIN station_catalog s ON o.sid = s.sid GROUP BY o.rid, o.sid, o.date)
SELECT sid, date, CAST(d AS INTEGER) AS days_outside FROM j WHERE NOT inside
