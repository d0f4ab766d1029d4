WITH pairs AS (
    SELECT request_id, batter, pitcher, batter || pitcher AS matchup FROM stat_requests WHERE batter IS NOT NULL AND pitcher IS NOT NULL
),
seasons AS (
    SELECT * FROM (VALUES (2013), (2014), (2015)) AS s(season)
),
by_key AS (
    SELECT season, matchup,
           sum(coalesce(pa, 0)) AS pa,
           sum(coalesce(ab, 0)) AS ab,
           sum(coalesce(k, 0)) AS k,
           sum(coalesce(walk, 0)) AS walk,
           sum(coalesce(iw, 0)) AS iw,
           sum(coalesce(hbp, 0)) AS hbp,
           sum(coalesce(h1b, 0)) AS h1b,
           sum(coalesce(h2b, 0)) AS h2b,
           sum(coalesce(h3b, 0)) AS h3b,
           sum(coalesce(hr, 0)) AS hr
    FROM season_stats
    GROUP BY season, matchup
),
grid AS (
    SELECT g.*, s.season, coalesce(st.pa, 0) AS pa, coalesce(st.ab, 0) AS ab, coalesce(st.k, 0) AS k, coalesce(st.walk, 0) AS walk, coalesce(st.iw, 0) AS iw, coalesce(st.hbp, 0) AS hbp, coalesce(st.h1b, 0) AS h1b, coalesce(st.h2b, 0) AS h2b, coalesce(st.h3b, 0) AS h3b, coalesce(st.hr, 0) AS hr
    FROM pairs AS g
    CROSS JOIN seasons AS s
    LEFT JOIN by_key AS st ON st.matchup = g.matchup AND st.season = s.season
),
lines AS (
    SELECT request_id, batter, pitcher, CAST(season AS VARCHAR) AS year, pa, ab, k, walk, iw, hbp, h1b, h2b, h3b, hr FROM grid
    UNION ALL
    SELECT request_id, batter, pitcher, 'Total', sum(pa), sum(ab), sum(k), sum(walk), sum(iw), sum(hbp), sum(h1b), sum(h2b), sum(h3b), sum(hr) FROM grid GROUP BY request_id, batter, pitcher
)
SELECT request_id, batter, pitcher, year,
       CAST(pa AS BIGINT) AS pa,
       CAST(ab AS BIGINT) AS ab,
       CAST(k AS BIGINT) AS k,
       CAST(walk + iw AS BIGINT) AS bb,
       CAST(hbp AS BIGINT) AS hbp,
       CAST(h1b AS BIGINT) AS h1b,
       CAST(h2b AS BIGINT) AS h2b,
       CAST(h3b AS BIGINT) AS h3b,
       CAST(hr AS BIGINT) AS hr,
       CASE WHEN ab > 0 THEN CAST(h1b + h2b + h3b + hr AS DOUBLE) / ab END AS avg,
       CASE WHEN ab > 0 THEN printf('%.15g', CASE WHEN ab > 0 THEN CAST(h1b + h2b + h3b + hr AS DOUBLE) / ab END) ELSE '-' END AS avg_text
FROM lines
