-- Mean over dates of the hourly mean °C per town and hour.
SELECT city, hour, avg(temp_C) AS temp_C FROM hourly GROUP BY city, hour
