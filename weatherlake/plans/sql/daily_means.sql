-- Mean °F, °C and humidity per date and town over all readings of the day.
SELECT
    date, city,
    sum(round(temp_F * 100)::BIGINT)::DOUBLE / nullif(count(temp_F) * 100, 0) AS temp_F,
    sum(round(temp_C * 100)::BIGINT)::DOUBLE / nullif(count(temp_C) * 100, 0) AS temp_C,
    sum(humidity::BIGINT)::DOUBLE / nullif(count(humidity), 0) AS humidity
FROM readings
WHERE city IS NOT NULL AND created_at IS NOT NULL
GROUP BY date, city
