-- Each town's most recent hourly means.
SELECT city, date, hour, temp_F, temp_C, humidity
FROM (SELECT *, row_number() OVER (PARTITION BY city ORDER BY date DESC, hour DESC) AS rn FROM hourly)
WHERE rn = 1
