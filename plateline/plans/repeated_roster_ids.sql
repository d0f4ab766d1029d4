SELECT player_id, count(*) AS lines,
       count(DISTINCT first_name || ' ' || last_name)
         + max(CASE WHEN first_name IS NULL OR last_name IS NULL THEN 1 ELSE 0 END) AS names
FROM players
GROUP BY player_id
HAVING count(*) >= 2
