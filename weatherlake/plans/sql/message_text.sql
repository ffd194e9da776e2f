-- Message values as text beside the broker timestamp.
SELECT decode(value) AS value, timestamp FROM topic_messages
