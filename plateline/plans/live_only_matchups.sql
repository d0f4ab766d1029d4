WITH records AS (
    SELECT DISTINCT ON (topic, topic_partition, msg_offset) topic, topic_partition, msg_offset, value
    FROM matchup_messages
),
parsed AS (
    SELECT msg_offset,
           regexp_extract(value, '<matchup>([^<]*)</matchup>', 1) AS matchup,
           regexp_extract(value, '<stats>([^<]*)</stats>', 1) AS stats
    FROM records
    WHERE regexp_matches(value, '<matchup>[^<]*</matchup>') AND regexp_matches(value, '<stats>[^<]*</stats>')
),
events AS (
    SELECT msg_offset, matchup,
           contains(stats, 'PA') AS pa,
           contains(stats, 'AB') AS ab,
           contains(stats, 'K') AS k,
           contains(stats, 'walk') AS walk,
           contains(stats, 'IW') AS iw,
           contains(stats, 'HBP') AS hbp,
           contains(stats, 'h1B') AS h1b,
           contains(stats, 'h2B') AS h2b,
           contains(stats, 'h3B') AS h3b,
           contains(stats, 'HR') AS hr
    FROM parsed
),
live AS (
    SELECT 2015 AS season, matchup,
           CAST(count(*) FILTER (WHERE pa) AS BIGINT) AS pa,
           CAST(count(*) FILTER (WHERE ab) AS BIGINT) AS ab,
           CAST(count(*) FILTER (WHERE k) AS BIGINT) AS k,
           CAST(count(*) FILTER (WHERE walk) AS BIGINT) AS walk,
           CAST(count(*) FILTER (WHERE iw) AS BIGINT) AS iw,
           CAST(count(*) FILTER (WHERE hbp) AS BIGINT) AS hbp,
           CAST(count(*) FILTER (WHERE h1b) AS BIGINT) AS h1b,
           CAST(count(*) FILTER (WHERE h2b) AS BIGINT) AS h2b,
           CAST(count(*) FILTER (WHERE h3b) AS BIGINT) AS h3b,
           CAST(count(*) FILTER (WHERE hr) AS BIGINT) AS hr
    FROM events
    WHERE matchup <> '' AND (pa OR ab OR k OR walk OR iw OR hbp OR h1b OR h2b OR h3b OR hr)
    GROUP BY matchup
)
SELECT e.matchup, count(*) AS messages, CAST(count(*) FILTER (WHERE e.pa) AS BIGINT) AS pa
FROM events AS e
WHERE e.matchup <> '' AND (e.pa OR e.ab OR e.k OR e.walk OR e.iw OR e.hbp OR e.h1b OR e.h2b OR e.h3b OR e.hr)
  AND NOT EXISTS (SELECT 1 FROM season_stats AS s WHERE s.season = 2015 AND s.matchup = e.matchup)
GROUP BY e.matchup
