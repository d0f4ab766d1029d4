SELECT season, batter_name, pitcher_name, matchup, pa, ab, k, walk, iw, hbp, h1b, h2b, h3b, hr
FROM season_stats
WHERE matchup = (SELECT batter || pitcher FROM (SELECT batter, pitcher FROM stat_requests WHERE batter IS NOT NULL AND pitcher IS NOT NULL ORDER BY request_id LIMIT 1) AS f)
