WITH records AS (
    SELECT DISTINCT ON (topic, topic_partition, msg_offset) topic, topic_partition, msg_offset, value
    FROM matchup_messages
),
parsed AS (
    SELECT regexp_extract(value, '<matchup>([^<]*)</matchup>', 1) AS matchup,
           regexp_extract(value, '<stats>([^<]*)</stats>', 1) AS stats
    FROM records
    WHERE regexp_matches(value, '<matchup>[^<]*</matchup>') AND regexp_matches(value, '<stats>[^<]*</stats>')
),
live AS (
    SELECT DISTINCT matchup
    FROM parsed
    WHERE matchup <> ''
      AND (contains(stats, 'PA') OR contains(stats, 'AB') OR contains(stats, 'K') OR contains(stats, 'walk')
           OR contains(stats, 'IW') OR contains(stats, 'HBP') OR contains(stats, 'h1B') OR contains(stats, 'h2B')
           OR contains(stats, 'h3B') OR contains(stats, 'HR'))
)
-- The topic dump is one file, so each stream reads it in a single micro-batch (id 0).
SELECT 'first' AS stream_id, CAST(1 AS BIGINT) AS batches, (SELECT count(*) FROM live) AS delta_rows,
       CAST(0 AS BIGINT) AS last_batch, CAST(0 AS BIGINT) AS folded_through,
       CAST(0 AS BIGINT) AS pending_batches, true AS excluded
UNION ALL
SELECT 'second', 1, (SELECT count(*) FROM live), 0, NULL, 1, false
