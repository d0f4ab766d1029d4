SELECT season, matchup, count(*) AS name_pairs
FROM (SELECT DISTINCT season, matchup, batter_name, pitcher_name
      FROM season_stats WHERE batter_name IS NOT NULL AND pitcher_name IS NOT NULL) AS d
GROUP BY season, matchup
HAVING count(*) >= 2
