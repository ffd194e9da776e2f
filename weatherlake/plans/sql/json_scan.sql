-- One typed row per document of every landing export.
SELECT * FROM landing_typed
