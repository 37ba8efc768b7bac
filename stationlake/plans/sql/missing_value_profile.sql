SELECT sid, 'qn_3' AS column_name, count(*) AS rows, count(*) FILTER (WHERE qn_3 IS NULL OR qn_3 = -999) AS missing, count(*) FILTER (WHERE qn_3 IS NULL OR qn_3 = -999) / count(*) AS missing_share FROM obs_history GROUP BY sid
UNION ALL SELECT sid, 'fx' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fx IS NULL OR fx = -999) AS missing, count(*) FILTER (WHERE fx IS NULL OR fx = -999) / count(*) AS missing_share FROM obs_history GROUP BY sid
UNION ALL SELECT sid, 'fm' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fm IS NULL OR fm = -999) AS missing, count(*) FILTER (WHERE fm IS NULL OR fm = -999) / count(*) AS missing_share FROM obs_history GROUP BY sid
UNION ALL SELECT sid, 'qn_4' AS column_name, count(*) AS rows, count(*) FILTER (WHERE qn_4 IS NULL OR qn_4 = -999) AS missing, count(*) FILTER (WHERE qn_4 IS NULL OR qn_4 = -999) / count(*) AS missing_share FROM obs_history GROUP BY sid
UNION ALL SELECT sid, 'rsk' AS column_name, count(*) AS rows, count(*) FILTER (WHERE rsk IS NULL OR rsk = -999) AS missing, count(*) FILTER (WHERE rsk IS NULL OR rsk = -999) / count(*) AS missing_share FROM obs_history GROUP BY sid
UNION ALL SELECT sid, 'rskf' AS column_name, count(*) AS rows, count(*) FILTER (WHERE rskf IS NULL OR rskf = -999) AS missing, count(*) FILTER (WHERE rskf IS NULL OR rskf = -999) / count(*) AS missing_share FROM obs_history GROUP BY sid
UNION ALL SELECT sid, 'sdk' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sdk IS NULL OR sdk = -999) AS missing, count(*) FILTER (WHERE sdk IS NULL OR sdk = -999) / count(*) AS missing_share FROM obs_history GROUP BY sid
UNION ALL SELECT sid, 'shk_tag' AS column_name, count(*) AS rows, count(*) FILTER (WHERE shk_tag IS NULL OR shk_tag = -999) AS missing, count(*) FILTER (WHERE shk_tag IS NULL OR shk_tag = -999) / count(*) AS missing_share FROM obs_history GROUP BY sid
UNION ALL SELECT sid, 'nm' AS column_name, count(*) AS rows, count(*) FILTER (WHERE nm IS NULL OR nm = -999) AS missing, count(*) FILTER (WHERE nm IS NULL OR nm = -999) / count(*) AS missing_share FROM obs_history GROUP BY sid
UNION ALL SELECT sid, 'vpm' AS column_name, count(*) AS rows, count(*) FILTER (WHERE vpm IS NULL OR vpm = -999) AS missing, count(*) FILTER (WHERE vpm IS NULL OR vpm = -999) / count(*) AS missing_share FROM obs_history GROUP BY sid
UNION ALL SELECT sid, 'pm' AS column_name, count(*) AS rows, count(*) FILTER (WHERE pm IS NULL OR pm = -999) AS missing, count(*) FILTER (WHERE pm IS NULL OR pm = -999) / count(*) AS missing_share FROM obs_history GROUP BY sid
UNION ALL SELECT sid, 'tmk' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tmk IS NULL OR tmk = -999) AS missing, count(*) FILTER (WHERE tmk IS NULL OR tmk = -999) / count(*) AS missing_share FROM obs_history GROUP BY sid
UNION ALL SELECT sid, 'upm' AS column_name, count(*) AS rows, count(*) FILTER (WHERE upm IS NULL OR upm = -999) AS missing, count(*) FILTER (WHERE upm IS NULL OR upm = -999) / count(*) AS missing_share FROM obs_history GROUP BY sid
UNION ALL SELECT sid, 'txk' AS column_name, count(*) AS rows, count(*) FILTER (WHERE txk IS NULL OR txk = -999) AS missing, count(*) FILTER (WHERE txk IS NULL OR txk = -999) / count(*) AS missing_share FROM obs_history GROUP BY sid
UNION ALL SELECT sid, 'tnk' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tnk IS NULL OR tnk = -999) AS missing, count(*) FILTER (WHERE tnk IS NULL OR tnk = -999) / count(*) AS missing_share FROM obs_history GROUP BY sid
UNION ALL SELECT sid, 'tgk' AS column_name, count(*) AS rows, count(*) FILTER (WHERE tgk IS NULL OR tgk = -999) AS missing, count(*) FILTER (WHERE tgk IS NULL OR tgk = -999) / count(*) AS missing_share FROM obs_history GROUP BY sid
