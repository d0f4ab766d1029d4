WITH lines AS (
    SELECT matchup, count(DISTINCT season) AS seasons,
           sum(coalesce(pa, 0)) AS pa, sum(coalesce(ab, 0)) AS ab, sum(coalesce(k, 0)) AS k,
           sum(coalesce(walk, 0)) AS walk, sum(coalesce(iw, 0)) AS iw, sum(coalesce(hbp, 0)) AS hbp,
           sum(coalesce(h1b, 0)) AS h1b, sum(coalesce(h2b, 0)) AS h2b, sum(coalesce(h3b, 0)) AS h3b,
           sum(coalesce(hr, 0)) AS hr
    FROM season_stats
    GROUP BY matchup
)
SELECT matchup, seasons,
       CAST(pa AS BIGINT) AS pa, CAST(ab AS BIGINT) AS ab, CAST(k AS BIGINT) AS k,
       CAST(walk + iw AS BIGINT) AS bb, CAST(hbp AS BIGINT) AS hbp, CAST(h1b AS BIGINT) AS h1b,
       CAST(h2b AS BIGINT) AS h2b, CAST(h3b AS BIGINT) AS h3b, CAST(hr AS BIGINT) AS hr,
       CASE WHEN ab > 0 THEN CAST(h1b + h2b + h3b + hr AS DOUBLE) / ab END AS avg,
       CASE WHEN ab > 0 THEN printf('%.15g', CAST(h1b + h2b + h3b + hr AS DOUBLE) / ab) ELSE '-' END AS avg_text
FROM lines
