-- Degrees below 18 °C, summed over the hours of a month and divided by 24.
SELECT CAST(date_trunc('month', h) AS DATE) AS month, city, count(*) AS hours, sum(greatest(18 - temp_C, 0)) / 24 AS degree_days
FROM filled_hours GROUP BY ALL
