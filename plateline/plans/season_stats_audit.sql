WITH copies AS (
    SELECT season, batter_name, pitcher_name, matchup, pa, ab, k, walk, iw, hbp, h1b, h2b, h3b, hr, count(*) AS n
    FROM season_stats
    GROUP BY ALL
)
SELECT season,
       CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(n - 1) AS BIGINT) AS repeated_rows,
       CAST(coalesce(sum(n) FILTER (WHERE batter_name IS NULL OR pitcher_name IS NULL), 0) AS BIGINT) AS nameless_rows,
       CAST(coalesce(sum(n) FILTER (WHERE pa IS NULL OR ab IS NULL OR k IS NULL OR walk IS NULL OR iw IS NULL OR hbp IS NULL OR h1b IS NULL OR h2b IS NULL OR h3b IS NULL OR hr IS NULL), 0) AS BIGINT) AS rows_with_null_cell,
       CAST(coalesce(sum(n) FILTER (WHERE batter_name IS NOT NULL AND pitcher_name IS NOT NULL
                            AND matchup <> batter_name || pitcher_name), 0) AS BIGINT) AS key_mismatch
FROM copies
GROUP BY season
