-- The frame written to a lake layer for the run date, read back.
SELECT * FROM landing_standard
