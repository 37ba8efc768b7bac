WITH o AS (SELECT sid, date, CASE WHEN txk <> -999 THEN txk END AS txk, CASE WHEN tnk <> -999 THEN tnk END AS tnk FROM obs_history),
m AS (SELECT sid, max(txk) AS txk_record, min(tnk) AS tnk_record FROM o GROUP BY sid HAVING count(txk) + count(tnk) > 0)
SELECT m.sid, m.txk_record, (SELECT min(date) FROM o WHERE o.sid = m.sid AND o.txk = m.txk_record) AS txk_date,
  m.tnk_record, (SELECT min(date) FROM o WHERE o.sid = m.sid AND o.tnk = m.tnk_record) AS tnk_date FROM m
