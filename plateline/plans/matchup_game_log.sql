WITH pairs AS (
    SELECT DISTINCT batter, pitcher FROM stat_requests WHERE batter IS NOT NULL AND pitcher IS NOT NULL
), named AS (
    SELECT p.season, p.game_id, p.ab_flag, p.event_type,
       b.first_name || ' ' || b.last_name || q.first_name || ' ' || q.last_name AS matchup
    FROM plays p JOIN players b ON p.batter = b.player_id JOIN players q ON p.pitcher = q.player_id
    WHERE p.batter_event_flag = 'T'
), games AS (
    SELECT batter, pitcher, season, game_id,
       count(*) AS pa,
       count(*) FILTER (ab_flag = 'T') AS ab,
       count(*) FILTER (event_type = '3') AS k,
       count(*) FILTER (event_type IN ('14', '15')) AS bb,
       count(*) FILTER (event_type = '16') AS hbp,
       count(*) FILTER (event_type = '20') AS h1b,
       count(*) FILTER (event_type = '21') AS h2b,
       count(*) FILTER (event_type = '22') AS h3b,
       count(*) FILTER (event_type = '23') AS hr
    FROM named JOIN pairs ON matchup = batter || pitcher
    GROUP BY batter, pitcher, season, game_id
)
SELECT *, CASE WHEN sum(ab) OVER w > 0 THEN CAST(sum(h1b + h2b + h3b + hr) OVER w AS DOUBLE) / sum(ab) OVER w END AS avg_to_date
FROM games
WINDOW w AS (
    PARTITION BY batter, pitcher
    ORDER BY season, game_id IS NOT NULL, substr(game_id, 4, 9), game_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW
)
