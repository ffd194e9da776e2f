-- One document per reading, under the first of its ids.
SELECT min(_id) AS _id, created_at, city_id, city_name, lat, lon, country, temp, max_temp, min_temp, feels_like, humidity,
    count(*) AS copies
FROM stored_docs
GROUP BY created_at, city_id, city_name, lat, lon, country, temp, max_temp, min_temp, feels_like, humidity
