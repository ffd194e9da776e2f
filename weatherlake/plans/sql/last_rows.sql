-- The five most recent standard readings.
SELECT created_at, city_id, lat, lon, country, temp, max_temp, min_temp, feels_like, humidity, id, city, temp_F, temp_C, hour
FROM standard_docs
ORDER BY created_at DESC NULLS LAST, id DESC NULLS LAST
LIMIT 5
