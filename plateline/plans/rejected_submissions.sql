SELECT post_id,
       CASE WHEN batter IS NULL OR batter IN ('', '0') THEN 'batter' ELSE 'pitcher' END AS reason
FROM form_posts
WHERE NOT (batter IS NOT NULL AND pitcher IS NOT NULL AND batter NOT IN ('', '0') AND pitcher NOT IN ('', '0'))
