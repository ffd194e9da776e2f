-- Accepted log positions per whole hour of delay, and the share arrived by then.
WITH delays AS (
    SELECT DISTINCT topic, partition, "offset",
        floor((epoch_us("timestamp") - epoch_us(f_created_at) + 3600000000) / 3600000000.0)::BIGINT AS delay_hours
    FROM msg_classified WHERE reason = 'accepted' AND f_created_at IS NOT NULL
)
SELECT delay_hours, count(*) AS messages,
    (SELECT count(*) FROM delays e WHERE e.delay_hours <= d.delay_hours) / (SELECT count(*) FROM delays)::DOUBLE AS arrived
FROM delays d GROUP BY delay_hours
