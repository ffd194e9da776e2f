-- The hourly means report written to the trusted layer: the same rows as the hourly means of the collection.
SELECT * FROM hourly
