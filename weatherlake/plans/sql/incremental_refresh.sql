-- Hourly means over the documents of the newest export.
SELECT
    hour, CAST(created_at AS DATE) AS date, city,
    sum(round(temp_F * 100)::BIGINT)::DOUBLE / nullif(count(temp_F) * 100, 0) AS temp_F,
    sum(round(temp_C * 100)::BIGINT)::DOUBLE / nullif(count(temp_C) * 100, 0) AS temp_C,
    sum(humidity::BIGINT)::DOUBLE / nullif(count(humidity), 0) AS humidity
FROM landing_standard
WHERE city IS NOT NULL AND created_at IS NOT NULL
GROUP BY CAST(created_at AS DATE), hour, city
