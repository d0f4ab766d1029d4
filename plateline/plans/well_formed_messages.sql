SELECT msg_offset, value
FROM (SELECT DISTINCT ON (topic, topic_partition, msg_offset) msg_offset, value FROM matchup_messages) AS r
WHERE regexp_matches(value, '<matchup>[^<]*</matchup>') AND regexp_matches(value, '<stats>[^<]*</stats>')
