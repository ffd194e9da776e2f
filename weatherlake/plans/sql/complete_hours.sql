-- Hourly temperatures per town, short holes filled on a straight line.
SELECT city, CAST(h AS DATE) AS date, hour(h)::INTEGER AS hour, temp_C, filled FROM filled_hours
