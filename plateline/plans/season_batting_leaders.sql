WITH totals AS (
    SELECT season, batter_name,
           CAST(sum(coalesce(ab, 0)) AS BIGINT) AS ab,
           CAST(sum(coalesce(h1b, 0) + coalesce(h2b, 0) + coalesce(h3b, 0) + coalesce(hr, 0)) AS BIGINT) AS hits
    FROM season_stats
    WHERE season IN (2013, 2014, 2015) AND batter_name IS NOT NULL
    GROUP BY season, batter_name
    HAVING sum(coalesce(ab, 0)) >= 50
),
ranked AS (
    SELECT *, CAST(hits AS DOUBLE) / ab AS avg,
           row_number() OVER (PARTITION BY season ORDER BY CAST(hits AS DOUBLE) / ab DESC, batter_name) AS rank
    FROM totals
)
SELECT season, CAST(rank AS INTEGER) AS rank, batter_name, ab, hits, avg, printf('%.15g', avg) AS avg_text
FROM ranked
WHERE rank <= 10
