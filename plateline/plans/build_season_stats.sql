WITH named AS (
    SELECT p.season,
           b.first_name || ' ' || b.last_name AS batter_name,
           q.first_name || ' ' || q.last_name AS pitcher_name,
           p.event_type, p.ab_flag
    FROM plays AS p
    JOIN players AS b ON p.batter = b.player_id
    JOIN players AS q ON p.pitcher = q.player_id
    WHERE p.batter_event_flag = 'T'
)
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
FROM named
WHERE batter_name IS NOT NULL AND pitcher_name IS NOT NULL AND season IN (2013, 2014, 2015)
GROUP BY season, batter_name, pitcher_name
