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
),
merged AS (
    SELECT season, batter_name, pitcher_name, matchup, pa, ab, k, walk, iw, hbp, h1b, h2b, h3b, hr FROM season_stats
    UNION ALL
    SELECT season, NULL, NULL, matchup, pa, ab, k, walk, iw, hbp, h1b, h2b, h3b, hr FROM live
),
current_rows AS (
    SELECT season,
           max(CASE WHEN batter_name IS NOT NULL AND pitcher_name IS NOT NULL
                    THEN struct_pack(b := batter_name, p := pitcher_name) END) AS names,
           matchup,
           CAST(sum(coalesce(pa, 0)) AS BIGINT) AS pa,
           CAST(sum(coalesce(ab, 0)) AS BIGINT) AS ab,
           CAST(sum(coalesce(k, 0)) AS BIGINT) AS k,
           CAST(sum(coalesce(walk, 0)) AS BIGINT) AS walk,
           CAST(sum(coalesce(iw, 0)) AS BIGINT) AS iw,
           CAST(sum(coalesce(hbp, 0)) AS BIGINT) AS hbp,
           CAST(sum(coalesce(h1b, 0)) AS BIGINT) AS h1b,
           CAST(sum(coalesce(h2b, 0)) AS BIGINT) AS h2b,
           CAST(sum(coalesce(h3b, 0)) AS BIGINT) AS h3b,
           CAST(sum(coalesce(hr, 0)) AS BIGINT) AS hr
    FROM merged
    GROUP BY season, matchup
),
current_stats AS (
    SELECT season, names.b AS batter_name, names.p AS pitcher_name, matchup, pa, ab, k, walk, iw, hbp, h1b, h2b, h3b, hr
    FROM current_rows
)
SELECT season, batter_name, pitcher_name, matchup, pa, ab, k, walk, iw, hbp, h1b, h2b, h3b, hr FROM current_stats
