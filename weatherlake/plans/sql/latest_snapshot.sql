-- Typed documents of the newest landing export only.
SELECT * FROM landing_newest
