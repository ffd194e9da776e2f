-- Standard readings of the first town of the dimension, matched ignoring case.
SELECT created_at, city_id, lat, lon, country, temp, max_temp, min_temp, feels_like, humidity, id, city, temp_F, temp_C, hour
FROM standard_docs
WHERE lower(city) = (SELECT lower(town) FROM first_town)
