WITH names AS (
    SELECT DISTINCT first_name || ' ' || last_name AS name
    FROM players
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL
),
keys AS (
    SELECT DISTINCT matchup FROM season_stats WHERE batter_name IS NULL OR pitcher_name IS NULL
),
found AS (
    SELECT k.matchup, b.name AS batter_name, p.name AS pitcher_name
    FROM keys AS k
    JOIN names AS b ON starts_with(k.matchup, b.name)
    JOIN names AS p ON k.matchup = b.name || p.name
)
SELECT k.matchup, count(f.batter_name) AS candidates,
       CASE WHEN count(f.batter_name) = 1 THEN min(f.batter_name) END AS batter_name,
       CASE WHEN count(f.batter_name) = 1 THEN min(f.pitcher_name) END AS pitcher_name
FROM keys AS k
LEFT JOIN found AS f ON k.matchup = f.matchup
GROUP BY k.matchup
