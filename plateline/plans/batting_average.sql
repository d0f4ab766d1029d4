SELECT season, matchup, CASE WHEN coalesce(ab, 0) > 0 THEN CAST(coalesce(h1b, 0) + coalesce(h2b, 0) + coalesce(h3b, 0) + coalesce(hr, 0) AS DOUBLE) / ab END AS avg,
       CASE WHEN coalesce(ab, 0) > 0 THEN printf('%.15g', CASE WHEN coalesce(ab, 0) > 0 THEN CAST(coalesce(h1b, 0) + coalesce(h2b, 0) + coalesce(h3b, 0) + coalesce(hr, 0) AS DOUBLE) / ab END) ELSE '-' END AS avg_text
FROM season_stats
