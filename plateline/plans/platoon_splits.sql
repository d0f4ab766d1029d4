WITH sides AS (
    SELECT season, 'batter' AS role, batter AS id, pitcher_hand AS hand, ab_flag, event_type
    FROM plays WHERE batter_event_flag = 'T'
    UNION ALL
    SELECT season, 'pitcher', pitcher, batter_hand, ab_flag, event_type
    FROM plays WHERE batter_event_flag = 'T'
), lines AS (
    SELECT season, role, first_name || ' ' || last_name AS name,
       CASE WHEN hand IN ('L', 'R', 'B') THEN hand ELSE '?' END AS side,
       count(*) AS pa,
       count(*) FILTER (ab_flag = 'T') AS ab,
       count(*) FILTER (event_type = '3') AS k,
       count(*) FILTER (event_type IN ('14', '15')) AS bb,
       count(*) FILTER (event_type = '16') AS hbp,
       count(*) FILTER (event_type = '20') AS h1b,
       count(*) FILTER (event_type = '21') AS h2b,
       count(*) FILTER (event_type = '22') AS h3b,
       count(*) FILTER (event_type = '23') AS hr
    FROM sides JOIN players ON id = player_id
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL
    GROUP BY ALL
)
SELECT season, role, name, side AS hand, pa, ab, k, bb, hbp, h1b, h2b, h3b, hr,
       CASE WHEN ab > 0 THEN CAST(h1b + h2b + h3b + hr AS DOUBLE) / ab END AS avg
FROM lines
