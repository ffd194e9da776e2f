-- Distinct towns ranked by first appearance, NULL town included.
SELECT
    row_number() OVER (ORDER BY first_seen ASC NULLS LAST, city ASC NULLS LAST)::INTEGER AS position,
    city, first_seen
FROM (SELECT city, min(created_at) AS first_seen FROM readings GROUP BY city)
