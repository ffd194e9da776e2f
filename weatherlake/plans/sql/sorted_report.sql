-- Hourly means ordered by date, hour and town.
SELECT * FROM hourly ORDER BY date, hour, city
