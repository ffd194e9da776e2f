-- Hourly means of the latest hour of the most recent date.
SELECT * FROM hourly
WHERE date = (SELECT max(date) FROM hourly)
  AND hour = (SELECT max(hour) FROM hourly WHERE date = (SELECT max(date) FROM hourly))
