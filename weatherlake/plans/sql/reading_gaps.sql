-- Runs of hours without a reading: every hour from a town's first reading on, less those it has.
WITH seen AS (
    SELECT DISTINCT city_id, date_trunc('hour', created_at) AS h FROM parsed_docs WHERE city_id IS NOT NULL AND created_at IS NOT NULL
),
spans AS (
    SELECT city_id, min(h) AS first, (SELECT max(h) FROM seen) AS last FROM seen GROUP BY city_id
),
silent AS (
    SELECT city_id, unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS h FROM spans
    EXCEPT SELECT city_id, h FROM seen
),
numbered AS (
    SELECT *, h - row_number() OVER (PARTITION BY city_id ORDER BY h) * INTERVAL 1 HOUR AS run FROM silent
)
SELECT n.city_id, any_value(c.city_name) AS city, min(h)::TIMESTAMP AS from_hour, max(h)::TIMESTAMP AS to_hour, count(*) AS hours
FROM numbered n LEFT JOIN cities c ON n.city_id = c.city_id
GROUP BY n.city_id, run
