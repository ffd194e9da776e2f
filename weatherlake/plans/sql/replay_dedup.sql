-- One record per log position.
SELECT DISTINCT key, value, topic, partition, "offset", timestamp, timestampType FROM topic_messages
