-- Mean °C of a day over its time: straight lines between readings at most six hours apart.
WITH points AS (
    SELECT date, city, created_at, avg(temp_C) AS temp_C
    FROM readings
    WHERE city IS NOT NULL AND date IS NOT NULL AND temp_C IS NOT NULL
    GROUP BY ALL
),
steps AS (
    SELECT *, date_diff('second', created_at, lead(created_at) OVER day) AS gap, lead(temp_C) OVER day AS next_C
    FROM points
    WINDOW day AS (PARTITION BY date, city ORDER BY created_at)
)
SELECT
    date, city,
    coalesce(sum((temp_C + next_C) / 2 * gap) FILTER (gap <= 21600) / sum(gap) FILTER (gap <= 21600), avg(temp_C)) AS temp_C,
    coalesce(sum(gap) FILTER (gap <= 21600), 0) / 3600 AS hours
FROM steps
GROUP BY date, city
