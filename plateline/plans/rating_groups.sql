WITH RECURSIVE pairs AS (
    SELECT batter_name, pitcher_name, sum(coalesce(ab, 0)) AS ab,
           sum(coalesce(h1b, 0) + coalesce(h2b, 0) + coalesce(h3b, 0) + coalesce(hr, 0)) AS hits
    FROM season_stats
    WHERE batter_name IS NOT NULL AND pitcher_name IS NOT NULL
    GROUP BY ALL
),
links AS (
    SELECT 'batter' AS role, batter_name AS name, 'pitcher' AS other_role, pitcher_name AS other
    FROM pairs WHERE ab > 0 AND hits BETWEEN 0 AND ab
    UNION ALL
    SELECT 'pitcher', pitcher_name, 'batter', batter_name
    FROM pairs WHERE ab > 0 AND hits BETWEEN 0 AND ab
),
-- Every batter's name travels along the links; the first one to reach a player names the group.
reached AS (
    SELECT role, name, name AS from_batter FROM links WHERE role = 'batter'
    UNION
    SELECT other_role, other, from_batter FROM reached JOIN links USING (role, name)
),
named AS (
    SELECT role, name, min(from_batter) AS group_name FROM reached GROUP BY ALL
)
SELECT role, name, group_name, count(*) OVER (PARTITION BY group_name) AS players
FROM named
