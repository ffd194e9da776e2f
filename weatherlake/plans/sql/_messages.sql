-- Shared CTEs: topic messages as text, with per-field JSON kinds and the validation outcome.
msg_text AS (
    SELECT *, decode(value) AS text FROM topic_messages
),
msg_valid AS (
    SELECT *, CASE WHEN json_valid(text) THEN text END AS valid_text FROM msg_text
),
msg_kinds AS (
    SELECT *, coalesce(json_type(valid_text) = 'OBJECT', false) AS is_object,
        CASE WHEN coalesce(json_type(valid_text) = 'OBJECT', false) THEN valid_text END AS obj
    FROM msg_valid
),
msg_fields AS (
    SELECT *,
        CASE WHEN is_object THEN json_type(obj, '$.created_at') END AS k_created_at,
        CASE WHEN is_object THEN json_type(obj, '$.city_id') END AS k_city_id,
        CASE WHEN is_object THEN json_type(obj, '$.city_name') END AS k_city_name,
        CASE WHEN is_object THEN json_type(obj, '$.lat') END AS k_lat,
        CASE WHEN is_object THEN json_type(obj, '$.lon') END AS k_lon,
        CASE WHEN is_object THEN json_type(obj, '$.country') END AS k_country,
        CASE WHEN is_object THEN json_type(obj, '$.temp') END AS k_temp,
        CASE WHEN is_object THEN json_type(obj, '$.max_temp') END AS k_max_temp,
        CASE WHEN is_object THEN json_type(obj, '$.min_temp') END AS k_min_temp,
        CASE WHEN is_object THEN json_type(obj, '$.feels_like') END AS k_feels_like,
        CASE WHEN is_object THEN json_type(obj, '$.humidity') END AS k_humidity,
        CASE WHEN is_object THEN try_strptime(json_extract_string(obj, '$.created_at'), '%Y-%m-%d %H:%M:%S') END AS clock
    FROM msg_kinds
),
msg_checked AS (
    SELECT *,
        (k_created_at IS NOT NULL AND k_created_at <> 'NULL' AND NOT (k_created_at = 'VARCHAR'
            AND regexp_full_match(json_extract_string(obj, '$.created_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND clock IS NOT NULL))
        OR (k_city_id NOT IN ('NULL', 'UBIGINT', 'BIGINT'))
        OR (k_city_name NOT IN ('NULL', 'VARCHAR'))
        OR (k_lat NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
        OR (k_lon NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
        OR (k_country NOT IN ('NULL', 'VARCHAR'))
        OR (k_temp NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
        OR (k_max_temp NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
        OR (k_min_temp NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
        OR (k_feels_like NOT IN ('NULL', 'UBIGINT', 'BIGINT', 'DOUBLE'))
        OR (k_humidity NOT IN ('NULL', 'UBIGINT', 'BIGINT')) AS any_bad,
        k_created_at IS NULL OR k_city_id IS NULL OR k_city_name IS NULL OR k_lat IS NULL OR k_lon IS NULL
        OR k_country IS NULL OR k_temp IS NULL OR k_max_temp IS NULL OR k_min_temp IS NULL
        OR k_feels_like IS NULL OR k_humidity IS NULL AS any_missing
    FROM msg_fields
),
msg_classified AS (
    SELECT *,
        CASE WHEN NOT is_object THEN 'malformed'
             WHEN any_missing THEN 'missing_key'
             WHEN coalesce(any_bad, false) THEN 'bad_type'
             ELSE 'accepted' END AS reason,
        CASE WHEN k_created_at = 'VARCHAR' THEN clock END AS f_created_at,
        CASE WHEN k_city_id IN ('UBIGINT', 'BIGINT') THEN json_extract(obj, '$.city_id')::BIGINT END AS f_city_id,
        CASE WHEN k_city_name = 'VARCHAR' THEN json_extract_string(obj, '$.city_name') END AS f_city_name,
        CASE WHEN k_lat IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(obj, '$.lat')::DOUBLE END AS f_lat,
        CASE WHEN k_lon IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(obj, '$.lon')::DOUBLE END AS f_lon,
        CASE WHEN k_country = 'VARCHAR' THEN json_extract_string(obj, '$.country') END AS f_country,
        CASE WHEN k_temp IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(obj, '$.temp')::DOUBLE END AS f_temp,
        CASE WHEN k_max_temp IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(obj, '$.max_temp')::DOUBLE END AS f_max_temp,
        CASE WHEN k_min_temp IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(obj, '$.min_temp')::DOUBLE END AS f_min_temp,
        CASE WHEN k_feels_like IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(obj, '$.feels_like')::DOUBLE END AS f_feels_like,
        CASE WHEN k_humidity IN ('UBIGINT', 'BIGINT') THEN json_extract(obj, '$.humidity')::INTEGER END AS f_humidity
    FROM msg_checked
),
msg_positions AS (
    SELECT DISTINCT topic, partition, "offset", reason, text,
        f_created_at, f_city_id, f_city_name, f_lat, f_lon, f_country, f_temp, f_max_temp, f_min_temp, f_feels_like, f_humidity
    FROM msg_classified
),
stream_clean_rows AS (
    SELECT
        p.f_created_at AS created_at, p.f_city_id AS city_id, p.f_lat AS lat, p.f_lon AS lon,
        k.country_name AS country, p.f_temp AS temp, p.f_max_temp AS max_temp, p.f_min_temp AS min_temp,
        p.f_feels_like AS feels_like, p.f_humidity AS humidity,
        substr(sha256(p.topic || ':' || p.partition || ':' || p."offset"), 1, 24) AS id,
        c.city_name AS city,
        round((p.f_temp::DECIMAL(18,6) - 273.15) * 1.8 + 32, 2)::DOUBLE AS temp_F,
        round(p.f_temp::DECIMAL(18,6) - 273.15, 2)::DOUBLE AS temp_C,
        hour(p.f_created_at)::INTEGER AS hour
    FROM msg_positions p
    LEFT JOIN cities c ON p.f_city_id = c.city_id
    LEFT JOIN countries k ON p.f_country = k.country_code
    WHERE p.reason = 'accepted' AND p.topic = 'weather.current'
)
