SELECT 2015 AS season, batter || pitcher AS matchup, CAST(count(*) FILTER (WHERE (pa IS NOT NULL AND pa NOT IN ('', '0'))) AS BIGINT) AS pa, CAST(count(*) FILTER (WHERE (ab IS NOT NULL AND ab NOT IN ('', '0'))) AS BIGINT) AS ab, CAST(count(*) FILTER (WHERE (k IS NOT NULL AND k NOT IN ('', '0'))) AS BIGINT) AS k, CAST(count(*) FILTER (WHERE (walk IS NOT NULL AND walk NOT IN ('', '0'))) AS BIGINT) AS walk, CAST(count(*) FILTER (WHERE (iw IS NOT NULL AND iw NOT IN ('', '0'))) AS BIGINT) AS iw, CAST(count(*) FILTER (WHERE (hbp IS NOT NULL AND hbp NOT IN ('', '0'))) AS BIGINT) AS hbp, CAST(count(*) FILTER (WHERE (h1b IS NOT NULL AND h1b NOT IN ('', '0'))) AS BIGINT) AS h1b, CAST(count(*) FILTER (WHERE (h2b IS NOT NULL AND h2b NOT IN ('', '0'))) AS BIGINT) AS h2b, CAST(count(*) FILTER (WHERE (h3b IS NOT NULL AND h3b NOT IN ('', '0'))) AS BIGINT) AS h3b, CAST(count(*) FILTER (WHERE (hr IS NOT NULL AND hr NOT IN ('', '0'))) AS BIGINT) AS hr
FROM form_posts
WHERE batter IS NOT NULL AND pitcher IS NOT NULL AND batter NOT IN ('', '0') AND pitcher NOT IN ('', '0') AND NOT contains(batter, '<') AND NOT contains(pitcher, '<') AND ((pa IS NOT NULL AND pa NOT IN ('', '0')) OR (ab IS NOT NULL AND ab NOT IN ('', '0')) OR (k IS NOT NULL AND k NOT IN ('', '0')) OR (walk IS NOT NULL AND walk NOT IN ('', '0')) OR (iw IS NOT NULL AND iw NOT IN ('', '0')) OR (hbp IS NOT NULL AND hbp NOT IN ('', '0')) OR (h1b IS NOT NULL AND h1b NOT IN ('', '0')) OR (h2b IS NOT NULL AND h2b NOT IN ('', '0')) OR (h3b IS NOT NULL AND h3b NOT IN ('', '0')) OR (hr IS NOT NULL AND hr NOT IN ('', '0')))
GROUP BY batter || pitcher
