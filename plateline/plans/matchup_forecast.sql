WITH lines AS (
    SELECT matchup, batter_name, pitcher_name, coalesce(ab, 0) AS ab,
       coalesce(h1b, 0) + coalesce(h2b, 0) + coalesce(h3b, 0) + coalesce(hr, 0) AS hits
    FROM season_stats
), own AS (SELECT matchup, sum(ab) AS ab, sum(hits) AS hits FROM lines GROUP BY matchup
), b AS (SELECT batter_name, sum(hits)::DOUBLE / nullif(sum(ab), 0) AS b FROM lines GROUP BY batter_name
), p AS (SELECT pitcher_name, sum(hits)::DOUBLE / nullif(sum(ab), 0) AS p FROM lines GROUP BY pitcher_name
), l AS (SELECT sum(hits)::DOUBLE / nullif(sum(ab), 0) AS l FROM lines
), pairs AS (
    SELECT DISTINCT batter, pitcher FROM stat_requests WHERE batter IS NOT NULL AND pitcher IS NOT NULL
), odds AS (
    SELECT batter, pitcher, coalesce(ab, 0) AS ab, coalesce(hits, 0) AS hits,
       b * p / nullif(l, 0) AS x, (1 - b) * (1 - p) / nullif(1 - l, 0) AS y
    FROM pairs CROSS JOIN l
    LEFT JOIN own ON matchup = batter || pitcher
    LEFT JOIN b ON batter_name = batter
    LEFT JOIN p ON pitcher_name = pitcher
)
SELECT batter, pitcher, CAST(ab AS BIGINT) AS ab, CAST(hits AS BIGINT) AS hits,
       hits::DOUBLE / nullif(ab, 0) AS avg, x / nullif(x + y, 0) AS expected_avg
FROM odds
