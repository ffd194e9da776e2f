-- Every distinct source position of the observation topic, with key and value unchanged.
SELECT DISTINCT partition AS source_partition, "offset" AS source_offset, key, value
FROM topic_messages WHERE topic = 'weather.current'
