-- Mean °C by date for the first town of the dimension.
SELECT
    date,
    sum(round(temp_C * 100)::BIGINT)::DOUBLE / nullif(count(temp_C) * 100, 0) AS temp_C
FROM readings
WHERE city IS NOT NULL AND created_at IS NOT NULL AND lower(city) = (SELECT lower(town) FROM first_town)
GROUP BY date, city
