SELECT DISTINCT sid, date, CASE WHEN qn_3 <> -999 THEN qn_3 END AS qn_3, CASE WHEN fx <> -999 THEN fx END AS fx, CASE WHEN fm <> -999 THEN fm END AS fm, CASE WHEN qn_4 <> -999 THEN qn_4 END AS qn_4, CASE WHEN rsk <> -999 THEN rsk END AS rsk, CASE WHEN rskf <> -999 THEN rskf END AS rskf, CASE WHEN sdk <> -999 THEN sdk END AS sdk, CASE WHEN shk_tag <> -999 THEN shk_tag END AS shk_tag, CASE WHEN nm <> -999 THEN nm END AS nm, CASE WHEN vpm <> -999 THEN vpm END AS vpm, CASE WHEN pm <> -999 THEN pm END AS pm, CASE WHEN tmk <> -999 THEN tmk END AS tmk, CASE WHEN upm <> -999 THEN upm END AS upm, CASE WHEN txk <> -999 THEN txk END AS txk, CASE WHEN tnk <> -999 THEN tnk END AS tnk, CASE WHEN tgk <> -999 THEN tgk END AS tgk FROM obs_history
