-- Rounded all-time means per town at hour 14.
SELECT
    city,
    round_even(sum(round(temp_F * 100)::BIGINT)::DOUBLE / nullif(count(temp_F), 0), 0) / 100 AS temp_F,
    round_even(sum(round(temp_C * 100)::BIGINT)::DOUBLE / nullif(count(temp_C), 0), 0) / 100 AS temp_C,
    round_even(sum(humidity::BIGINT * 100)::DOUBLE / nullif(count(humidity), 0), 0) / 100 AS humidity
FROM readings
WHERE city IS NOT NULL AND hour = 14
GROUP BY city
