SELECT topic, topic_partition, msg_offset, count(*) AS deliveries
FROM matchup_messages
GROUP BY topic, topic_partition, msg_offset
HAVING count(*) >= 2
