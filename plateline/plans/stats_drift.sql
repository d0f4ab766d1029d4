WITH built AS (
    SELECT season, batter_name, pitcher_name, batter_name || pitcher_name AS matchup,
           CAST(count(*) AS BIGINT) AS pa,
           CAST(count(*) FILTER (WHERE ab_flag = 'T') AS BIGINT) AS ab,
           CAST(count(*) FILTER (WHERE event_type = '3') AS BIGINT) AS k,
           CAST(count(*) FILTER (WHERE event_type = '14') AS BIGINT) AS walk,
           CAST(count(*) FILTER (WHERE event_type = '15') AS BIGINT) AS iw,
           CAST(count(*) FILTER (WHERE event_type = '16') AS BIGINT) AS hbp,
           CAST(count(*) FILTER (WHERE event_type = '20') AS BIGINT) AS h1b,
           CAST(count(*) FILTER (WHERE event_type = '21') AS BIGINT) AS h2b,
           CAST(count(*) FILTER (WHERE event_type = '22') AS BIGINT) AS h3b,
           CAST(count(*) FILTER (WHERE event_type = '23') AS BIGINT) AS hr
    FROM (
        SELECT p.season, p.event_type, p.ab_flag,
               b.first_name || ' ' || b.last_name AS batter_name,
               q.first_name || ' ' || q.last_name AS pitcher_name
        FROM plays AS p
        JOIN players AS b ON p.batter = b.player_id
        JOIN players AS q ON p.pitcher = q.player_id
        WHERE p.batter_event_flag = 'T'
    ) AS named
    WHERE batter_name IS NOT NULL AND pitcher_name IS NOT NULL
    GROUP BY season, batter_name, pitcher_name
),
built_keys AS (
    SELECT season, matchup,
           sum(pa) AS pa,
           sum(ab) AS ab,
           sum(k) AS k,
           sum(walk) AS walk,
           sum(iw) AS iw,
           sum(hbp) AS hbp,
           sum(h1b) AS h1b,
           sum(h2b) AS h2b,
           sum(h3b) AS h3b,
           sum(hr) AS hr
    FROM built
    GROUP BY season, matchup
),
stored AS (
    SELECT season, matchup,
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
    GROUP BY season, matchup
)
SELECT coalesce(b.season, s.season) AS season, coalesce(b.matchup, s.matchup) AS matchup,
       CAST(coalesce(b.pa, 0) - coalesce(s.pa, 0) AS BIGINT) AS d_pa,
       CAST(coalesce(b.ab, 0) - coalesce(s.ab, 0) AS BIGINT) AS d_ab,
       CAST(coalesce(b.k, 0) - coalesce(s.k, 0) AS BIGINT) AS d_k,
       CAST(coalesce(b.walk, 0) - coalesce(s.walk, 0) AS BIGINT) AS d_walk,
       CAST(coalesce(b.iw, 0) - coalesce(s.iw, 0) AS BIGINT) AS d_iw,
       CAST(coalesce(b.hbp, 0) - coalesce(s.hbp, 0) AS BIGINT) AS d_hbp,
       CAST(coalesce(b.h1b, 0) - coalesce(s.h1b, 0) AS BIGINT) AS d_h1b,
       CAST(coalesce(b.h2b, 0) - coalesce(s.h2b, 0) AS BIGINT) AS d_h2b,
       CAST(coalesce(b.h3b, 0) - coalesce(s.h3b, 0) AS BIGINT) AS d_h3b,
       CAST(coalesce(b.hr, 0) - coalesce(s.hr, 0) AS BIGINT) AS d_hr
FROM built_keys AS b
FULL OUTER JOIN stored AS s ON b.season = s.season AND b.matchup = s.matchup
WHERE coalesce(b.pa, 0) <> coalesce(s.pa, 0) OR coalesce(b.ab, 0) <> coalesce(s.ab, 0) OR coalesce(b.k, 0) <> coalesce(s.k, 0) OR coalesce(b.walk, 0) <> coalesce(s.walk, 0) OR coalesce(b.iw, 0) <> coalesce(s.iw, 0) OR coalesce(b.hbp, 0) <> coalesce(s.hbp, 0) OR coalesce(b.h1b, 0) <> coalesce(s.h1b, 0) OR coalesce(b.h2b, 0) <> coalesce(s.h2b, 0) OR coalesce(b.h3b, 0) <> coalesce(s.h3b, 0) OR coalesce(b.hr, 0) <> coalesce(s.hr, 0)
