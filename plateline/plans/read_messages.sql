SELECT DISTINCT ON (topic, topic_partition, msg_offset) msg_offset, value
FROM matchup_messages
