-- Mean humidity, °F, °C and kelvin feels-like per town, NULL town included.
SELECT
    city,
    sum(humidity::BIGINT)::DOUBLE / nullif(count(humidity), 0) AS humidity,
    sum(round(temp_F * 100)::BIGINT)::DOUBLE / nullif(count(temp_F) * 100, 0) AS temp_F,
    sum(round(temp_C * 100)::BIGINT)::DOUBLE / nullif(count(temp_C) * 100, 0) AS temp_C,
    sum(round(feels_like * 100)::BIGINT)::DOUBLE / nullif(count(feels_like) * 100, 0) AS feels_like
FROM readings
GROUP BY city
