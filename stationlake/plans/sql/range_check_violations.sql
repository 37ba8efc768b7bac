SELECT sid, date, 'max_below_min' AS rule, CAST(CASE WHEN txk <> -999 THEN txk END AS DOUBLE) AS value_a, CAST(CASE WHEN tnk <> -999 THEN tnk END AS DOUBLE) AS value_b FROM obs_history WHERE coalesce(CAST(CASE WHEN txk <> -999 THEN txk END AS DOUBLE) < CAST(CASE WHEN tnk <> -999 THEN tnk END AS DOUBLE), false)
UNION ALL SELECT sid, date, 'mean_outside_range' AS rule, CAST(CASE WHEN tmk <> -999 THEN tmk END AS DOUBLE) AS value_a, CAST(CASE WHEN tnk <> -999 THEN tnk END AS DOUBLE) AS value_b FROM obs_history WHERE coalesce((CAST(CASE WHEN tmk <> -999 THEN tmk END AS DOUBLE) < CAST(CASE WHEN tnk <> -999 THEN tnk END AS DOUBLE) OR CAST(CASE WHEN tmk <> -999 THEN tmk END AS DOUBLE) > CAST(CASE WHEN txk <> -999 THEN txk END AS DOUBLE)), false) AND CASE WHEN txk <> -999 THEN txk END IS NOT NULL AND CASE WHEN tnk <> -999 THEN tnk END IS NOT NULL
UNION ALL SELECT sid, date, 'humidity_range' AS rule, CAST(CASE WHEN upm <> -999 THEN upm END AS DOUBLE) AS value_a, CAST(NULL AS DOUBLE) AS value_b FROM obs_history WHERE coalesce((CAST(CASE WHEN upm <> -999 THEN upm END AS DOUBLE) < 0 OR CAST(CASE WHEN upm <> -999 THEN upm END AS DOUBLE) > 100), false)
UNION ALL SELECT sid, date, 'negative_precipitation' AS rule, CAST(CASE WHEN rsk <> -999 THEN rsk END AS DOUBLE) AS value_a, CAST(NULL AS DOUBLE) AS value_b FROM obs_history WHERE coalesce(CAST(CASE WHEN rsk <> -999 THEN rsk END AS DOUBLE) < 0, false)
UNION ALL SELECT sid, date, 'negative_sunshine' AS rule, CAST(CASE WHEN sdk <> -999 THEN sdk END AS DOUBLE) AS value_a, CAST(NULL AS DOUBLE) AS value_b FROM obs_history WHERE coalesce((CAST(CASE WHEN sdk <> -999 THEN sdk END AS DOUBLE) < 0 OR CAST(CASE WHEN sdk <> -999 THEN sdk END AS DOUBLE) > 24), false)
UNION ALL SELECT sid, date, 'cloud_range' AS rule, CAST(CASE WHEN nm <> -999 THEN nm END AS DOUBLE) AS value_a, CAST(NULL AS DOUBLE) AS value_b FROM obs_history WHERE coalesce((CAST(CASE WHEN nm <> -999 THEN nm END AS DOUBLE) < 0 OR CAST(CASE WHEN nm <> -999 THEN nm END AS DOUBLE) > 8), false)
UNION ALL SELECT sid, date, 'gust_below_mean' AS rule, CAST(CASE WHEN fx <> -999 THEN fx END AS DOUBLE) AS value_a, CAST(CASE WHEN fm <> -999 THEN fm END AS DOUBLE) AS value_b FROM obs_history WHERE coalesce(CAST(CASE WHEN fx <> -999 THEN fx END AS DOUBLE) < CAST(CASE WHEN fm <> -999 THEN fm END AS DOUBLE), false)
