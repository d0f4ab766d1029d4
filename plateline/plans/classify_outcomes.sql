SELECT season, batter, pitcher,
       1 AS pa,
       CASE WHEN ab_flag = 'T' THEN 1 ELSE 0 END AS ab,
       CASE WHEN event_type = '3' THEN 1 ELSE 0 END AS k,
       CASE WHEN event_type = '14' THEN 1 ELSE 0 END AS walk,
       CASE WHEN event_type = '15' THEN 1 ELSE 0 END AS iw,
       CASE WHEN event_type = '16' THEN 1 ELSE 0 END AS hbp,
       CASE WHEN event_type = '20' THEN 1 ELSE 0 END AS h1b,
       CASE WHEN event_type = '21' THEN 1 ELSE 0 END AS h2b,
       CASE WHEN event_type = '22' THEN 1 ELSE 0 END AS h3b,
       CASE WHEN event_type = '23' THEN 1 ELSE 0 END AS hr
FROM plays
WHERE batter_event_flag = 'T'
