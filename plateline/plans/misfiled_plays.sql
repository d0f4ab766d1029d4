SELECT season, substr(game_id, 4, 4) AS game_year, count(*) AS rows
FROM plays
WHERE game_id IS NOT NULL AND length(game_id) >= 7 AND substr(game_id, 4, 4) <> CAST(season AS VARCHAR)
GROUP BY season, substr(game_id, 4, 4)
