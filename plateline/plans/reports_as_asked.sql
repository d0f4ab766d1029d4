WITH records AS (
    SELECT DISTINCT ON (topic, topic_partition, msg_offset) received_at,
           regexp_extract(value, '<matchup>([^<]*)</matchup>', 1) AS matchup,
           regexp_extract(value, '<stats>([^<]*)</stats>', 1) AS stats
    FROM matchup_messages
    WHERE regexp_matches(value, '<matchup>[^<]+</matchup>') AND regexp_matches(value, '<stats>[^<]*</stats>')
),
asked AS (
    SELECT request_id, requested_at, batter, pitcher, batter || pitcher AS matchup
    FROM stat_requests
    WHERE batter IS NOT NULL AND pitcher IS NOT NULL
),
live AS (
    SELECT a.request_id,
           CAST(count(*) FILTER (WHERE contains(stats, 'PA')) AS BIGINT) AS pa,
           CAST(count(*) FILTER (WHERE contains(stats, 'AB')) AS BIGINT) AS ab,
           CAST(count(*) FILTER (WHERE contains(stats, 'K')) AS BIGINT) AS k,
           CAST(count(*) FILTER (WHERE contains(stats, 'walk')) AS BIGINT) AS walk,
           CAST(count(*) FILTER (WHERE contains(stats, 'IW')) AS BIGINT) AS iw,
           CAST(count(*) FILTER (WHERE contains(stats, 'HBP')) AS BIGINT) AS hbp,
           CAST(count(*) FILTER (WHERE contains(stats, 'h1B')) AS BIGINT) AS h1b,
           CAST(count(*) FILTER (WHERE contains(stats, 'h2B')) AS BIGINT) AS h2b,
           CAST(count(*) FILTER (WHERE contains(stats, 'h3B')) AS BIGINT) AS h3b,
           CAST(count(*) FILTER (WHERE contains(stats, 'HR')) AS BIGINT) AS hr
    FROM asked AS a
    LEFT JOIN records AS r ON r.matchup = a.matchup AND r.received_at <= a.requested_at
    GROUP BY a.request_id
),
stored AS (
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
    SELECT a.request_id, a.batter, a.pitcher, y.season,
           coalesce(s.pa, 0) + CASE WHEN y.season = 2015 THEN l.pa ELSE 0 END AS pa,
           coalesce(s.ab, 0) + CASE WHEN y.season = 2015 THEN l.ab ELSE 0 END AS ab,
           coalesce(s.k, 0) + CASE WHEN y.season = 2015 THEN l.k ELSE 0 END AS k,
           coalesce(s.walk, 0) + CASE WHEN y.season = 2015 THEN l.walk ELSE 0 END AS walk,
           coalesce(s.iw, 0) + CASE WHEN y.season = 2015 THEN l.iw ELSE 0 END AS iw,
           coalesce(s.hbp, 0) + CASE WHEN y.season = 2015 THEN l.hbp ELSE 0 END AS hbp,
           coalesce(s.h1b, 0) + CASE WHEN y.season = 2015 THEN l.h1b ELSE 0 END AS h1b,
           coalesce(s.h2b, 0) + CASE WHEN y.season = 2015 THEN l.h2b ELSE 0 END AS h2b,
           coalesce(s.h3b, 0) + CASE WHEN y.season = 2015 THEN l.h3b ELSE 0 END AS h3b,
           coalesce(s.hr, 0) + CASE WHEN y.season = 2015 THEN l.hr ELSE 0 END AS hr
    FROM asked AS a
    CROSS JOIN (VALUES (2013), (2014), (2015)) AS y(season)
    JOIN live AS l ON l.request_id = a.request_id
    LEFT JOIN stored AS s ON s.matchup = a.matchup AND s.season = y.season
),
lines AS (
    SELECT request_id, batter, pitcher, CAST(season AS VARCHAR) AS year, pa, ab, k, walk, iw, hbp, h1b, h2b, h3b, hr FROM grid
    UNION ALL
    SELECT request_id, batter, pitcher, 'Total', sum(pa), sum(ab), sum(k), sum(walk), sum(iw), sum(hbp), sum(h1b), sum(h2b), sum(h3b), sum(hr) FROM grid GROUP BY request_id, batter, pitcher
)
SELECT request_id, batter, pitcher, year, CAST(pa AS BIGINT) AS pa, CAST(ab AS BIGINT) AS ab, CAST(k AS BIGINT) AS k,
       CAST(walk + iw AS BIGINT) AS bb, CAST(hbp AS BIGINT) AS hbp, CAST(h1b AS BIGINT) AS h1b,
       CAST(h2b AS BIGINT) AS h2b, CAST(h3b AS BIGINT) AS h3b, CAST(hr AS BIGINT) AS hr,
       CASE WHEN ab > 0 THEN CAST(h1b + h2b + h3b + hr AS DOUBLE) / ab END AS avg
FROM lines
