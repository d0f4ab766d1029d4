SELECT post_id, batter, pitcher, CASE WHEN (pa IS NOT NULL AND pa NOT IN ('', '0')) THEN 1 ELSE 0 END AS pa, CASE WHEN (ab IS NOT NULL AND ab NOT IN ('', '0')) THEN 1 ELSE 0 END AS ab, CASE WHEN (k IS NOT NULL AND k NOT IN ('', '0')) THEN 1 ELSE 0 END AS k, CASE WHEN (walk IS NOT NULL AND walk NOT IN ('', '0')) THEN 1 ELSE 0 END AS walk, CASE WHEN (iw IS NOT NULL AND iw NOT IN ('', '0')) THEN 1 ELSE 0 END AS iw, CASE WHEN (hbp IS NOT NULL AND hbp NOT IN ('', '0')) THEN 1 ELSE 0 END AS hbp, CASE WHEN (h1b IS NOT NULL AND h1b NOT IN ('', '0')) THEN 1 ELSE 0 END AS h1b, CASE WHEN (h2b IS NOT NULL AND h2b NOT IN ('', '0')) THEN 1 ELSE 0 END AS h2b, CASE WHEN (h3b IS NOT NULL AND h3b NOT IN ('', '0')) THEN 1 ELSE 0 END AS h3b, CASE WHEN (hr IS NOT NULL AND hr NOT IN ('', '0')) THEN 1 ELSE 0 END AS hr
FROM form_posts
WHERE batter IS NOT NULL AND pitcher IS NOT NULL AND batter NOT IN ('', '0') AND pitcher NOT IN ('', '0')
