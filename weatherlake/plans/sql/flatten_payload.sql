-- The ten observation fields of every complete provider reply.
SELECT
    response_id,
    CASE WHEN json_type(body, '$.id') IN ('UBIGINT', 'BIGINT') THEN json_extract(body, '$.id')::BIGINT END AS city_id,
    CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN json_extract_string(body, '$.name') END AS city_name,
    CASE WHEN json_type(body, '$.coord.lat') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(body, '$.coord.lat')::DOUBLE END AS lat,
    CASE WHEN json_type(body, '$.coord.lon') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(body, '$.coord.lon')::DOUBLE END AS lon,
    CASE WHEN json_type(body, '$.sys.country') = 'VARCHAR' THEN json_extract_string(body, '$.sys.country') END AS country,
    CASE WHEN json_type(body, '$.main.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(body, '$.main.temp')::DOUBLE END AS temp,
    CASE WHEN json_type(body, '$.main.temp_max') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(body, '$.main.temp_max')::DOUBLE END AS max_temp,
    CASE WHEN json_type(body, '$.main.temp_min') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(body, '$.main.temp_min')::DOUBLE END AS min_temp,
    CASE WHEN json_type(body, '$.main.feels_like') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(body, '$.main.feels_like')::DOUBLE END AS feels_like,
    CASE WHEN json_type(body, '$.main.humidity') IN ('UBIGINT', 'BIGINT') THEN json_extract(body, '$.main.humidity')::INTEGER END AS humidity
FROM (SELECT * FROM api_responses WHERE body IS NOT NULL AND json_valid(body))
WHERE json_type(body) = 'OBJECT'
  AND json_exists(body, '$.id') AND json_exists(body, '$.name')
  AND json_exists(body, '$.coord.lat') AND json_exists(body, '$.coord.lon') AND json_exists(body, '$.sys.country')
  AND json_exists(body, '$.main.temp') AND json_exists(body, '$.main.temp_max') AND json_exists(body, '$.main.temp_min')
  AND json_exists(body, '$.main.feels_like') AND json_exists(body, '$.main.humidity')
