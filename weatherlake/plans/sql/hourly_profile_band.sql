-- Mean over dates of the hourly mean °C with a normal 95% band (NULL below two dates).
SELECT
    city, hour, count(temp_C) AS n, avg(temp_C) AS temp_C,
    CASE WHEN count(temp_C) >= 2 THEN avg(temp_C) - 1.96 * stddev_samp(temp_C) / sqrt(count(temp_C)) END AS band_low,
    CASE WHEN count(temp_C) >= 2 THEN avg(temp_C) + 1.96 * stddev_samp(temp_C) / sqrt(count(temp_C)) END AS band_high
FROM hourly
WHERE temp_C IS NOT NULL
GROUP BY city, hour
