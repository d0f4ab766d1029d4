WITH known AS (
    SELECT DISTINCT * EXCLUDE (season)
    FROM plays
    WHERE game_id IS NOT NULL AND inning IS NOT NULL AND batting_team IS NOT NULL
      AND regexp_full_match(event_num, '[0-9]{1,9}')
),
scored AS (
    SELECT game_id, inning, batting_team, outs, CAST(event_num AS INTEGER) AS place,
           coalesce(first_runner, '') <> '' AS on_first,
           coalesce(second_runner, '') <> '' AS on_second,
           coalesce(third_runner, '') <> '' AS on_third,
           len(list_filter([batter_dest, runner1_dest, runner2_dest, runner3_dest], lambda d: d IN ('4', '5', '6'))) AS runs
    FROM known
),
ahead AS (
    SELECT *, sum(runs) OVER (PARTITION BY game_id, inning, batting_team ORDER BY place DESC
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS to_come
    FROM scored
)
SELECT CAST(outs AS INTEGER) AS outs, on_first, on_second, on_third, count(*) AS plays,
       avg(to_come) AS expected_runs, avg(CAST(to_come > 0 AS INTEGER)) AS scoring_chance
FROM ahead
WHERE outs IN ('0', '1', '2')
GROUP BY ALL
