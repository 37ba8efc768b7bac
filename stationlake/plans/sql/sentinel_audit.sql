SELECT 'qn_3' AS column_name, count(*) FILTER (WHERE qn_3 = -999) AS sentinel_rows, count(*) FILTER (WHERE qn_3 IS NULL) AS null_rows, count(*) AS total_rows FROM obs_history
UNION ALL SELECT 'fx' AS column_name, count(*) FILTER (WHERE fx = -999) AS sentinel_rows, count(*) FILTER (WHERE fx IS NULL) AS null_rows, count(*) AS total_rows FROM obs_history
UNION ALL SELECT 'fm' AS column_name, count(*) FILTER (WHERE fm = -999) AS sentinel_rows, count(*) FILTER (WHERE fm IS NULL) AS null_rows, count(*) AS total_rows FROM obs_history
UNION ALL SELECT 'qn_4' AS column_name, count(*) FILTER (WHERE qn_4 = -999) AS sentinel_rows, count(*) FILTER (WHERE qn_4 IS NULL) AS null_rows, count(*) AS total_rows FROM obs_history
UNION ALL SELECT 'rsk' AS column_name, count(*) FILTER (WHERE rsk = -999) AS sentinel_rows, count(*) FILTER (WHERE rsk IS NULL) AS null_rows, count(*) AS total_rows FROM obs_history
UNION ALL SELECT 'rskf' AS column_name, count(*) FILTER (WHERE rskf = -999) AS sentinel_rows, count(*) FILTER (WHERE rskf IS NULL) AS null_rows, count(*) AS total_rows FROM obs_history
UNION ALL SELECT 'sdk' AS column_name, count(*) FILTER (WHERE sdk = -999) AS sentinel_rows, count(*) FILTER (WHERE sdk IS NULL) AS null_rows, count(*) AS total_rows FROM obs_history
UNION ALL SELECT 'shk_tag' AS column_name, count(*) FILTER (WHERE shk_tag = -999) AS sentinel_rows, count(*) FILTER (WHERE shk_tag IS NULL) AS null_rows, count(*) AS total_rows FROM obs_history
UNION ALL SELECT 'nm' AS column_name, count(*) FILTER (WHERE nm = -999) AS sentinel_rows, count(*) FILTER (WHERE nm IS NULL) AS null_rows, count(*) AS total_rows FROM obs_history
UNION ALL SELECT 'vpm' AS column_name, count(*) FILTER (WHERE vpm = -999) AS sentinel_rows, count(*) FILTER (WHERE vpm IS NULL) AS null_rows, count(*) AS total_rows FROM obs_history
UNION ALL SELECT 'pm' AS column_name, count(*) FILTER (WHERE pm = -999) AS sentinel_rows, count(*) FILTER (WHERE pm IS NULL) AS null_rows, count(*) AS total_rows FROM obs_history
UNION ALL SELECT 'tmk' AS column_name, count(*) FILTER (WHERE tmk = -999) AS sentinel_rows, count(*) FILTER (WHERE tmk IS NULL) AS null_rows, count(*) AS total_rows FROM obs_history
UNION ALL SELECT 'upm' AS column_name, count(*) FILTER (WHERE upm = -999) AS sentinel_rows, count(*) FILTER (WHERE upm IS NULL) AS null_rows, count(*) AS total_rows FROM obs_history
UNION ALL SELECT 'txk' AS column_name, count(*) FILTER (WHERE txk = -999) AS sentinel_rows, count(*) FILTER (WHERE txk IS NULL) AS null_rows, count(*) AS total_rows FROM obs_history
UNION ALL SELECT 'tnk' AS column_name, count(*) FILTER (WHERE tnk = -999) AS sentinel_rows, count(*) FILTER (WHERE tnk IS NULL) AS null_rows, count(*) AS total_rows FROM obs_history
UNION ALL SELECT 'tgk' AS column_name, count(*) FILTER (WHERE tgk = -999) AS sentinel_rows, count(*) FILTER (WHERE tgk IS NULL) AS null_rows, count(*) AS total_rows FROM obs_history
