SELECT post_id, posted_at, batter, pitcher, pa, ab, k, walk, iw, hbp, h1b, h2b, h3b, hr
FROM form_posts
WHERE batter IS NOT NULL AND pitcher IS NOT NULL AND batter NOT IN ('', '0') AND pitcher NOT IN ('', '0')
