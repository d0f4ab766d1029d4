SELECT season, matchup, CAST(coalesce(walk, 0) + coalesce(iw, 0) AS BIGINT) AS bb
FROM season_stats
