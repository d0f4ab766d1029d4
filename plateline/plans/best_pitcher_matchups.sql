WITH pairs AS (
    SELECT batter_name, pitcher_name,
           CAST(sum(coalesce(ab, 0)) AS BIGINT) AS ab,
           CAST(sum(coalesce(h1b, 0) + coalesce(h2b, 0) + coalesce(h3b, 0) + coalesce(hr, 0)) AS BIGINT) AS hits
    FROM season_stats
    WHERE season IN (2013, 2014, 2015) AND batter_name IS NOT NULL AND pitcher_name IS NOT NULL
    GROUP BY batter_name, pitcher_name
    HAVING sum(coalesce(ab, 0)) >= 10
),
ranked AS (
    SELECT *, CAST(hits AS DOUBLE) / ab AS avg,
           row_number() OVER (PARTITION BY batter_name
                              ORDER BY CAST(hits AS DOUBLE) / ab DESC, pitcher_name) AS rn
    FROM pairs
)
SELECT batter_name, pitcher_name, ab, hits, avg, printf('%.15g', avg) AS avg_text
FROM ranked
WHERE rn = 1
