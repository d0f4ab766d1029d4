WITH records AS (
    SELECT DISTINCT ON (topic, topic_partition, msg_offset) topic, topic_partition, msg_offset, received_at
    FROM matchup_messages
),
latest AS (
    SELECT *, max(received_at) OVER (PARTITION BY topic, topic_partition ORDER BY msg_offset
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_before
    FROM records
)
SELECT topic, topic_partition, msg_offset, received_at, latest_before,
       (epoch_us(latest_before) - epoch_us(received_at)) / 1000000.0 AS seconds_late
FROM latest
WHERE (epoch_us(latest_before) - epoch_us(received_at)) / 1000000.0 > 60
