WITH t AS (
    SELECT season, batter_name,
       CAST(sum(coalesce(pa, 0)) AS BIGINT) AS pa,
       CAST(sum(coalesce(ab, 0)) AS BIGINT) AS ab,
       CAST(sum(coalesce(k, 0)) AS BIGINT) AS k,
       CAST(sum(coalesce(walk, 0)) AS BIGINT) AS walk,
       CAST(sum(coalesce(iw, 0)) AS BIGINT) AS iw,
       CAST(sum(coalesce(hbp, 0)) AS BIGINT) AS hbp,
       CAST(sum(coalesce(h1b, 0)) AS BIGINT) AS h1b,
       CAST(sum(coalesce(h2b, 0)) AS BIGINT) AS h2b,
       CAST(sum(coalesce(h3b, 0)) AS BIGINT) AS h3b,
       CAST(sum(coalesce(hr, 0)) AS BIGINT) AS hr
    FROM season_stats
    WHERE batter_name IS NOT NULL
    GROUP BY season, batter_name
)
SELECT season, batter_name, pa, ab, k, walk + iw AS bb, hbp, h1b, h2b, h3b, hr,
       CASE WHEN ab > 0 THEN CAST(h1b + h2b + h3b + hr AS DOUBLE) / ab END AS avg
FROM t
