-- Stretches of three hours or more without a town's message, up to the latest record of the topic.
WITH seen AS (
    SELECT DISTINCT p.topic, p.partition, p."offset", p.f_city_id AS city_id, t."timestamp" AS seen_at
    FROM msg_positions p JOIN topic_messages t ON p.topic = t.topic AND p.partition = t.partition AND p."offset" = t."offset"
    WHERE p.reason = 'accepted' AND p.f_city_id IS NOT NULL
),
pauses AS (
    SELECT city_id, seen_at AS last_seen, lead(seen_at) OVER (PARTITION BY city_id ORDER BY seen_at) AS ended_at FROM seen
)
SELECT p.city_id, c.city_name AS city, last_seen, last_seen + INTERVAL 3 HOUR AS alarm_at, ended_at
FROM pauses p LEFT JOIN cities c ON p.city_id = c.city_id
WHERE coalesce(ended_at, (SELECT max("timestamp") FROM topic_messages)) - last_seen >= INTERVAL 3 HOUR
