-- Stored documents with the extracted id in front and typed raw columns.
SELECT id, created_at, city_id, lat, lon, country, temp, max_temp, min_temp, feels_like, humidity FROM parsed_docs
