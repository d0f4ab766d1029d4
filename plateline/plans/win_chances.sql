WITH RECURSIVE known AS (
    SELECT DISTINCT * EXCLUDE (season)
    FROM plays
    WHERE game_id IS NOT NULL AND batting_team IN ('0', '1') AND outs IN ('0', '1', '2')
      AND regexp_full_match(inning, '[0-9]{1,9}') AND regexp_full_match(event_num, '[0-9]{1,9}')
      AND regexp_full_match(vis_score, '[0-9]{1,9}') AND regexp_full_match(home_score, '[0-9]{1,9}')
),
scored AS (
    SELECT game_id, CAST(inning AS INTEGER) AS inning, batting_team, CAST(event_num AS INTEGER) AS place,
           CAST(home_score AS INTEGER) - CAST(vis_score AS INTEGER) AS lead, CAST(outs AS INTEGER) AS outs,
           coalesce(first_runner, '') <> '' AS on_first,
           coalesce(second_runner, '') <> '' AS on_second,
           coalesce(third_runner, '') <> '' AS on_third,
           len(list_filter([batter_dest, runner1_dest, runner2_dest, runner3_dest], lambda d: d IN ('4', '5', '6'))) AS runs
    FROM known
),
ahead AS (
    SELECT *, CAST(sum(runs) OVER (PARTITION BY game_id, inning, batting_team ORDER BY place DESC
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS to_come
    FROM scored
),
shares AS (
    SELECT outs, on_first, on_second, on_third, to_come,
           count(*) / sum(count(*)) OVER (PARTITION BY outs, on_first, on_second, on_third) AS share
    FROM ahead
    GROUP BY outs, on_first, on_second, on_third, to_come
),
fresh AS (
    SELECT to_come, share FROM shares WHERE outs = 0 AND NOT on_first AND NOT on_second AND NOT on_third
),
-- How much the home team gains over the last half-innings of a game, the very last one being its own.
gains AS (
    SELECT 0 AS halves, 0 AS gain, CAST(1 AS DOUBLE) AS share
    UNION ALL
    SELECT halves + 1, gain + CASE WHEN halves % 2 = 0 THEN to_come ELSE -to_come END, sum(gains.share * fresh.share)
    FROM gains, fresh
    WHERE halves < 19
    GROUP BY ALL
),
situations AS (
    SELECT DISTINCT inning, batting_team, lead, outs, on_first, on_second, on_third,
           2 * (9 - least(inning, 9)) + CASE batting_team WHEN '0' THEN 1 ELSE 0 END AS halves
    FROM ahead
),
outcomes AS (
    SELECT s.*, r.share * g.share AS share,
           s.lead + CASE batting_team WHEN '0' THEN -to_come ELSE to_come END + gain AS final_lead
    FROM situations s
    JOIN shares r USING (outs, on_first, on_second, on_third)
    JOIN gains g USING (halves)
)
SELECT inning, batting_team, lead, outs, on_first, on_second, on_third,
       round(sum(share * CASE WHEN final_lead > 0 THEN 1 WHEN final_lead = 0 THEN 0.5 ELSE 0 END), 6) AS home_win_chance
FROM outcomes
GROUP BY ALL
