SELECT post_id, '<current_observation><matchup>' || batter || pitcher || '</matchup><stats>' || CASE WHEN (pa IS NOT NULL AND pa NOT IN ('', '0')) THEN 'PA ' ELSE '' END || CASE WHEN (ab IS NOT NULL AND ab NOT IN ('', '0')) THEN 'AB ' ELSE '' END || CASE WHEN (k IS NOT NULL AND k NOT IN ('', '0')) THEN 'K ' ELSE '' END || CASE WHEN (walk IS NOT NULL AND walk NOT IN ('', '0')) THEN 'walk ' ELSE '' END || CASE WHEN (iw IS NOT NULL AND iw NOT IN ('', '0')) THEN 'IW ' ELSE '' END || CASE WHEN (hbp IS NOT NULL AND hbp NOT IN ('', '0')) THEN 'HBP ' ELSE '' END || CASE WHEN (h1b IS NOT NULL AND h1b NOT IN ('', '0')) THEN 'h1B ' ELSE '' END || CASE WHEN (h2b IS NOT NULL AND h2b NOT IN ('', '0')) THEN 'h2B ' ELSE '' END || CASE WHEN (h3b IS NOT NULL AND h3b NOT IN ('', '0')) THEN 'h3B ' ELSE '' END || CASE WHEN (hr IS NOT NULL AND hr NOT IN ('', '0')) THEN 'HR ' ELSE '' END || '</stats></current_observation>' AS value
FROM form_posts
WHERE batter IS NOT NULL AND pitcher IS NOT NULL AND batter NOT IN ('', '0') AND pitcher NOT IN ('', '0')
