SELECT sid, date, txk, tnk, (CAST(CASE WHEN txk <> -999 THEN txk END AS DOUBLE) + CASE WHEN tnk <> -999 THEN tnk END) / 2.0 AS tmid FROM obs_history
