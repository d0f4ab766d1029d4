SELECT first_name || ' ' || last_name AS full_name, count(DISTINCT player_id) AS ids
FROM players
WHERE first_name IS NOT NULL AND last_name IS NOT NULL
GROUP BY 1
HAVING count(DISTINCT player_id) >= 2
