-- The last seven hourly-means rows by date, hour and town, in ascending order.
SELECT city, temp_F, temp_C, humidity
FROM (SELECT * FROM hourly ORDER BY date DESC, hour DESC, city DESC LIMIT 7)
ORDER BY date, hour, city
