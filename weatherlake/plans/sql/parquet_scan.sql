-- The cleansed standard rows of the run date, read back from Parquet.
SELECT * FROM landing_standard
