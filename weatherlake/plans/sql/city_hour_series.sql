-- Mean °C by day of month and hour for the first town of the dimension.
SELECT
    day, hour,
    sum(round(temp_C * 100)::BIGINT)::DOUBLE / nullif(count(temp_C) * 100, 0) AS temp_C
FROM wide_docs
WHERE lower(city) = (SELECT lower(town) FROM first_town)
GROUP BY city, day, hour
