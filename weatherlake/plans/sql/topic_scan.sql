-- Every record of the observation topic.
SELECT * FROM topic_messages WHERE topic = 'weather.current'
