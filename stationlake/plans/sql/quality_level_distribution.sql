SELECT sid, 'qn_3' AS code_group, CASE WHEN qn_3 <> -999 THEN qn_3 END AS level, count(*) AS rows FROM obs_history GROUP BY ALL
UNION ALL SELECT sid, 'qn_4', CASE WHEN qn_4 <> -999 THEN qn_4 END, count(*) FROM obs_history GROUP BY ALL
