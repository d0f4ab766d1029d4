SELECT season, batter_name, pitcher_name, matchup, CAST(coalesce(pa, 0) AS BIGINT) AS pa, CAST(coalesce(ab, 0) AS BIGINT) AS ab, CAST(coalesce(k, 0) AS BIGINT) AS k, CAST(coalesce(walk, 0) AS BIGINT) AS walk, CAST(coalesce(iw, 0) AS BIGINT) AS iw, CAST(coalesce(hbp, 0) AS BIGINT) AS hbp, CAST(coalesce(h1b, 0) AS BIGINT) AS h1b, CAST(coalesce(h2b, 0) AS BIGINT) AS h2b, CAST(coalesce(h3b, 0) AS BIGINT) AS h3b, CAST(coalesce(hr, 0) AS BIGINT) AS hr
FROM season_stats
