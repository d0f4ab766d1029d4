WITH accepted AS (
    SELECT * FROM form_posts
    WHERE batter IS NOT NULL AND pitcher IS NOT NULL AND batter NOT IN ('', '0') AND pitcher NOT IN ('', '0')
),
paired AS (
    SELECT post_id, posted_at,
           lag(post_id) OVER w AS previous_post_id,
           lag(posted_at) OVER w AS previous_at
    FROM accepted
    WINDOW w AS (PARTITION BY batter, pitcher, pa, ab, k, walk, iw, hbp, h1b, h2b, h3b, hr
                 ORDER BY posted_at, post_id)
)
SELECT post_id, previous_post_id, (epoch_us(posted_at) - epoch_us(previous_at)) / 1000000.0 AS seconds_after
FROM paired
WHERE previous_post_id IS NOT NULL AND (epoch_us(posted_at) - epoch_us(previous_at)) / 1000000.0 <= 60
