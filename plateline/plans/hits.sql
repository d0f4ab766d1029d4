SELECT season, matchup, CAST(coalesce(h1b, 0) + coalesce(h2b, 0) + coalesce(h3b, 0) + coalesce(hr, 0) AS BIGINT) AS hits
FROM season_stats
