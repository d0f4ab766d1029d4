WITH ids AS (
    SELECT player_id, bool_or(first_name IS NOT NULL AND last_name IS NOT NULL) AS named
    FROM players GROUP BY player_id
),
tagged AS (
    SELECT p.season,
           CASE WHEN p.batter_event_flag IS DISTINCT FROM 'T' THEN 'not_plate_appearance'
                WHEN b.named IS NULL THEN 'unknown_batter'
                WHEN q.named IS NULL THEN 'unknown_pitcher'
                WHEN NOT b.named OR NOT q.named THEN 'null_name'
           END AS reason
    FROM plays AS p
    LEFT JOIN ids AS b ON p.batter = b.player_id
    LEFT JOIN ids AS q ON p.pitcher = q.player_id
)
SELECT season, reason, count(*) AS rows FROM tagged WHERE reason IS NOT NULL GROUP BY season, reason
