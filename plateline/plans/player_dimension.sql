SELECT player_id AS batter, first_name || ' ' || last_name AS batter_name
FROM players
