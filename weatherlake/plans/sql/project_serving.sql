-- The nine served columns of every standard reading.
SELECT created_at, hour, country, city, lat, lon, temp_F, temp_C, humidity FROM standard_docs
