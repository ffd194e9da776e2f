-- Sky, air pressure, wind and rain per date and town.
WITH bodies AS (
    SELECT response_id, fetched_at::DATE AS date, CASE WHEN json_valid(body) THEN body END AS body FROM api_responses
),
replies AS (
    SELECT response_id, date, body, json_extract(body, '$.id')::BIGINT AS city_id,
        CASE WHEN json_type(body, '$.main.pressure') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(body, '$.main.pressure')::DOUBLE END AS pressure,
        CASE WHEN json_type(body, '$.wind.speed') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(body, '$.wind.speed')::DOUBLE END AS wind,
        CASE WHEN json_type(body, '$.rain.1h') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN json_extract(body, '$.rain.1h')::DOUBLE END AS rain
    FROM bodies WHERE json_type(body) = 'OBJECT' AND json_type(body, '$.id') IN ('UBIGINT', 'BIGINT')
),
entries AS (
    SELECT date, city_id, unnest(json_extract(body, '$.weather[*]')) AS entry FROM replies
),
counted AS (
    SELECT date, city_id, json_extract_string(entry, '$.main') AS sky, count(*) AS times
    FROM entries WHERE json_type(entry, '$.main') = 'VARCHAR' GROUP BY 1, 2, 3
),
skies AS (
    SELECT *, row_number() OVER (PARTITION BY date, city_id ORDER BY times DESC, sky) AS place FROM counted
)
SELECT r.date, r.city_id, any_value(c.city_name) AS city, count(*) AS replies, any_value(s.sky) AS sky,
    avg(pressure) AS pressure, max(wind) AS wind_speed, coalesce(max(rain), 0) AS rain_1h
FROM replies r
LEFT JOIN cities c ON r.city_id = c.city_id
LEFT JOIN skies s ON s.date = r.date AND s.city_id = r.city_id AND s.place = 1
GROUP BY r.date, r.city_id
