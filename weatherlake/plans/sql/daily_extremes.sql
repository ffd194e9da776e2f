-- Lowest and highest °C per date and town.
SELECT date, city,
    round(min(min_temp) FILTER (NOT isnan(min_temp))::DECIMAL(18,6) - 273.15, 2)::DOUBLE AS min_temp_C,
    round(max(max_temp) FILTER (NOT isnan(max_temp))::DECIMAL(18,6) - 273.15, 2)::DOUBLE AS max_temp_C
FROM readings
WHERE city IS NOT NULL AND date IS NOT NULL
GROUP BY date, city
