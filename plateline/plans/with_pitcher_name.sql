SELECT p.season,
       b.first_name || ' ' || b.last_name AS batter_name,
       q.first_name || ' ' || q.last_name AS pitcher_name,
       p.event_type, p.ab_flag
FROM plays AS p
JOIN players AS b ON p.batter = b.player_id
JOIN players AS q ON p.pitcher = q.player_id
WHERE p.batter_event_flag = 'T'
