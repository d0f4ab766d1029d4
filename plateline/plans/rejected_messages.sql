WITH records AS (
    SELECT DISTINCT ON (topic, topic_partition, msg_offset) msg_offset, value FROM matchup_messages
),
reasons AS (
    SELECT msg_offset, value,
           CASE WHEN NOT (regexp_matches(value, '<matchup>[^<]*</matchup>')
                          AND regexp_matches(value, '<stats>[^<]*</stats>')) THEN 'malformed'
                WHEN regexp_extract(value, '<matchup>([^<]*)</matchup>', 1) = '' THEN 'empty_matchup'
                WHEN NOT (contains(regexp_extract(value, '<stats>([^<]*)</stats>', 1), 'PA') OR contains(regexp_extract(value, '<stats>([^<]*)</stats>', 1), 'AB') OR contains(regexp_extract(value, '<stats>([^<]*)</stats>', 1), 'K') OR contains(regexp_extract(value, '<stats>([^<]*)</stats>', 1), 'walk') OR contains(regexp_extract(value, '<stats>([^<]*)</stats>', 1), 'IW') OR contains(regexp_extract(value, '<stats>([^<]*)</stats>', 1), 'HBP') OR contains(regexp_extract(value, '<stats>([^<]*)</stats>', 1), 'h1B') OR contains(regexp_extract(value, '<stats>([^<]*)</stats>', 1), 'h2B') OR contains(regexp_extract(value, '<stats>([^<]*)</stats>', 1), 'h3B') OR contains(regexp_extract(value, '<stats>([^<]*)</stats>', 1), 'HR')) THEN 'no_flags'
           END AS reason
    FROM records
)
SELECT msg_offset, reason, value FROM reasons WHERE reason IS NOT NULL
