-- Mean °F, °C and humidity per date, hour and town.
SELECT * FROM hourly
