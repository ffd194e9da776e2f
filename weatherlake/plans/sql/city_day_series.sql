-- Mean °C by day of month for the first town of the dimension.
SELECT
    day(created_at)::INTEGER AS day,
    sum(round(temp_C * 100)::BIGINT)::DOUBLE / nullif(count(temp_C) * 100, 0) AS temp_C
FROM readings
WHERE created_at IS NOT NULL AND lower(city) = (SELECT lower(town) FROM first_town)
GROUP BY day(created_at)::INTEGER
