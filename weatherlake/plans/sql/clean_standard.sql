-- The newest landing export in the standard shape.
SELECT * FROM landing_standard
