-- One point per town, day and hour with a label of upper-cased town, °C and humidity to one decimal.
WITH g AS (
    SELECT
        city, day, hour, avg(lat) AS lat, avg(lon) AS lon,
        sum(round(temp_C * 100)::BIGINT) AS t_sum, count(temp_C) AS t_n,
        sum(humidity::BIGINT) AS h_sum, count(humidity) AS h_n
    FROM wide_docs
    GROUP BY city, day, hour
), tenths AS (
    SELECT *,
        -- exact means in tenths, halves away from zero
        CASE WHEN t_n > 0 THEN (abs(t_sum) * 2 + 10 * t_n) // (20 * t_n) END AS t_tenths,
        CASE WHEN h_n > 0 THEN (abs(h_sum) * 20 + h_n) // (2 * h_n) END AS h_tenths
    FROM g
)
SELECT
    city, day, hour, lat, lon,
    t_sum::DOUBLE / nullif(t_n * 100, 0) AS temp_C,
    h_sum::DOUBLE / nullif(h_n, 0) AS humidity,
    upper(city) || chr(10) || 'Temp (C): '
        || (CASE WHEN t_sum < 0 AND t_tenths > 0 THEN '-' ELSE '' END) || (t_tenths // 10)::VARCHAR || '.' || (t_tenths % 10)::VARCHAR
        || chr(10) || 'Humidity: '
        || (CASE WHEN h_sum < 0 AND h_tenths > 0 THEN '-' ELSE '' END) || (h_tenths // 10)::VARCHAR || '.' || (h_tenths % 10)::VARCHAR
        AS label
FROM tenths
