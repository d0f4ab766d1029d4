WITH used AS (
    SELECT 'batter' AS role, batter AS player_id FROM plays WHERE batter_event_flag = 'T'
    UNION ALL
    SELECT 'pitcher', pitcher FROM plays WHERE batter_event_flag = 'T'
)
SELECT role, player_id, count(*) AS plate_appearances
FROM used AS u
WHERE player_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM players AS r WHERE r.player_id = u.player_id)
GROUP BY role, player_id
