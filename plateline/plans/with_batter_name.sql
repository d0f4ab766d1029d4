SELECT p.season, p.batter, p.pitcher, p.event_type, p.ab_flag,
       r.first_name || ' ' || r.last_name AS batter_name
FROM plays AS p
JOIN players AS r ON p.batter = r.player_id
WHERE p.batter_event_flag = 'T'
