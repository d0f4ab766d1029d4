SELECT last_name, first_name, player_id
FROM players
