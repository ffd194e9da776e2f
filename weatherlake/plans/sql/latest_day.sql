-- Hourly means of the most recent date.
SELECT * FROM hourly WHERE date = (SELECT max(date) FROM hourly)
