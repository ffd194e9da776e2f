-- Shared CTEs: landing lines exploded into documents, typed, and the newest export in the standard shape.
landing_valid AS (
    SELECT snapshot_date, line, json_type(line) AS top FROM landing_lines WHERE json_valid(line)
),
landing_docs AS (
    SELECT snapshot_date, line::JSON AS doc FROM landing_valid WHERE top = 'OBJECT'
    UNION ALL
    SELECT snapshot_date, unnest(json_extract(line, '$[*]')) AS doc FROM landing_valid WHERE top = 'ARRAY'
),
landing_typed AS (
    SELECT
        snapshot_date,
        CASE json_type(doc, '$._id') WHEN 'OBJECT' THEN json_extract(doc, '$._id')::VARCHAR
                                      WHEN 'VARCHAR' THEN json_extract_string(doc, '$._id') END AS _id,
        CASE WHEN json_type(doc, '$.created_at') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(doc, '$.created_at'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
             THEN try_strptime(json_extract_string(doc, '$.created_at'), '%Y-%m-%d %H:%M:%S') END AS created_at,
        CASE WHEN json_type(doc, '$.city_id') IN ('UBIGINT', 'BIGINT') THEN json_extract(doc, '$.city_id')::BIGINT END AS city_id,
        CASE WHEN json_type(doc, '$.lat') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(doc, '$.lat')::DOUBLE END AS lat,
        CASE WHEN json_type(doc, '$.lon') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(doc, '$.lon')::DOUBLE END AS lon,
        CASE WHEN json_type(doc, '$.country') = 'VARCHAR' THEN json_extract_string(doc, '$.country') END AS country,
        CASE WHEN json_type(doc, '$.temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(doc, '$.temp')::DOUBLE END AS temp,
        CASE WHEN json_type(doc, '$.max_temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(doc, '$.max_temp')::DOUBLE END AS max_temp,
        CASE WHEN json_type(doc, '$.min_temp') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(doc, '$.min_temp')::DOUBLE END AS min_temp,
        CASE WHEN json_type(doc, '$.feels_like') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(doc, '$.feels_like')::DOUBLE END AS feels_like,
        CASE WHEN json_type(doc, '$.humidity') IN ('UBIGINT', 'BIGINT') THEN json_extract(doc, '$.humidity')::INTEGER END AS humidity
    FROM landing_docs
    WHERE json_type(doc) = 'OBJECT'
),
landing_newest AS (
    SELECT * FROM landing_typed WHERE snapshot_date = (SELECT max(snapshot_date) FROM landing_lines)
),
landing_standard AS (
    SELECT
        n.created_at, n.city_id, n.lat, n.lon, k.country_name AS country,
        n.temp, n.max_temp, n.min_temp, n.feels_like, n.humidity,
        CASE WHEN regexp_full_match(n._id, '\{\s*"\$oid"\s*:\s*"[0-9a-fA-F]{24}"\s*\}')
                 THEN regexp_extract(n._id, '"([0-9a-fA-F]{24})"', 1)
             WHEN regexp_full_match(n._id, '[0-9a-fA-F]{24}') THEN n._id END AS id,
        c.city_name AS city,
        round((n.temp::DECIMAL(18,6) - 273.15) * 1.8 + 32, 2)::DOUBLE AS temp_F,
        round(n.temp::DECIMAL(18,6) - 273.15, 2)::DOUBLE AS temp_C,
        hour(n.created_at)::INTEGER AS hour
    FROM landing_newest n
    LEFT JOIN cities c ON n.city_id = c.city_id
    LEFT JOIN countries k ON n.country = k.country_code
)
