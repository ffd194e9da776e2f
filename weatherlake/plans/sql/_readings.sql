-- Shared CTEs: stored documents typed, in the standard and wide shapes, and the hourly means.
parsed_docs AS (
    SELECT
        d._id,
        CASE WHEN regexp_full_match(d.created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(d.created_at, '%Y-%m-%d %H:%M:%S') END AS created_at,
        d.city_id, d.lat, d.lon, d.country, d.temp, d.max_temp, d.min_temp, d.feels_like, d.humidity,
        CASE WHEN regexp_full_match(d._id, '\{\s*"\$oid"\s*:\s*"[0-9a-fA-F]{24}"\s*\}')
                 THEN regexp_extract(d._id, '"([0-9a-fA-F]{24})"', 1)
             WHEN regexp_full_match(d._id, '[0-9a-fA-F]{24}') THEN d._id END AS id
    FROM stored_docs d
),
standard_docs AS (
    SELECT
        p.created_at, p.city_id, p.lat, p.lon, k.country_name AS country,
        p.temp, p.max_temp, p.min_temp, p.feels_like, p.humidity, p.id, c.city_name AS city,
        round((p.temp::DECIMAL(18,6) - 273.15) * 1.8 + 32, 2)::DOUBLE AS temp_F,
        round(p.temp::DECIMAL(18,6) - 273.15, 2)::DOUBLE AS temp_C,
        hour(p.created_at)::INTEGER AS hour
    FROM parsed_docs p
    LEFT JOIN cities c ON p.city_id = c.city_id
    LEFT JOIN countries k ON p.country = k.country_code
),
readings AS (
    SELECT *, CAST(created_at AS DATE) AS date FROM standard_docs
),
wide_docs AS (
    SELECT
        p.id, p.created_at, month(p.created_at)::INTEGER AS month, day(p.created_at)::INTEGER AS day,
        hour(p.created_at)::INTEGER AS hour, p.city_id, c.city_name AS city, k.country_name AS country,
        p.lat, p.lon, p.humidity,
        round((p.min_temp::DECIMAL(18,6) - 273.15) * 1.8 + 32, 2)::DOUBLE AS min_temp_F,
        round((p.temp::DECIMAL(18,6) - 273.15) * 1.8 + 32, 2)::DOUBLE AS temp_F,
        round((p.max_temp::DECIMAL(18,6) - 273.15) * 1.8 + 32, 2)::DOUBLE AS max_temp_F,
        round((p.feels_like::DECIMAL(18,6) - 273.15) * 1.8 + 32, 2)::DOUBLE AS feels_like_F,
        round(p.min_temp::DECIMAL(18,6) - 273.15, 2)::DOUBLE AS min_temp_C,
        round(p.temp::DECIMAL(18,6) - 273.15, 2)::DOUBLE AS temp_C,
        round(p.max_temp::DECIMAL(18,6) - 273.15, 2)::DOUBLE AS max_temp_C,
        round(p.feels_like::DECIMAL(18,6) - 273.15, 2)::DOUBLE AS feels_like_C
    FROM parsed_docs p
    LEFT JOIN cities c ON p.city_id = c.city_id
    LEFT JOIN countries k ON p.country = k.country_code
),
hourly AS (
    SELECT
        hour, date, city,
        sum(round(temp_F * 100)::BIGINT)::DOUBLE / nullif(count(temp_F) * 100, 0) AS temp_F,
        sum(round(temp_C * 100)::BIGINT)::DOUBLE / nullif(count(temp_C) * 100, 0) AS temp_C,
        sum(humidity::BIGINT)::DOUBLE / nullif(count(humidity), 0) AS humidity
    FROM readings
    WHERE city IS NOT NULL AND created_at IS NOT NULL
    GROUP BY date, hour, city
),
first_town AS (
    SELECT upper(city_name) AS town FROM cities LIMIT 1
)
