-- Mean position, humidity and the eight converted temperatures per town, day of month and hour.
SELECT
    city, day, hour, avg(lat) AS lat, avg(lon) AS lon,
    sum(humidity::BIGINT)::DOUBLE / nullif(count(humidity), 0) AS humidity,
    sum(round(min_temp_F * 100)::BIGINT)::DOUBLE / nullif(count(min_temp_F) * 100, 0) AS min_temp_F,
    sum(round(temp_F * 100)::BIGINT)::DOUBLE / nullif(count(temp_F) * 100, 0) AS temp_F,
    sum(round(max_temp_F * 100)::BIGINT)::DOUBLE / nullif(count(max_temp_F) * 100, 0) AS max_temp_F,
    sum(round(feels_like_F * 100)::BIGINT)::DOUBLE / nullif(count(feels_like_F) * 100, 0) AS feels_like_F,
    sum(round(min_temp_C * 100)::BIGINT)::DOUBLE / nullif(count(min_temp_C) * 100, 0) AS min_temp_C,
    sum(round(temp_C * 100)::BIGINT)::DOUBLE / nullif(count(temp_C) * 100, 0) AS temp_C,
    sum(round(max_temp_C * 100)::BIGINT)::DOUBLE / nullif(count(max_temp_C) * 100, 0) AS max_temp_C,
    sum(round(feels_like_C * 100)::BIGINT)::DOUBLE / nullif(count(feels_like_C) * 100, 0) AS feels_like_C
FROM wide_docs
GROUP BY city, day, hour
