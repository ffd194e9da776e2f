-- Accepted log positions appended once each as documents.
SELECT substr(sha256(topic || ':' || partition || ':' || "offset"), 1, 24) AS _id, partition, "offset",
    f_created_at AS created_at, f_city_id AS city_id, f_city_name AS city_name, f_lat AS lat, f_lon AS lon,
    f_country AS country, f_temp AS temp, f_max_temp AS max_temp, f_min_temp AS min_temp,
    f_feels_like AS feels_like, f_humidity AS humidity
FROM msg_positions WHERE reason = 'accepted'
