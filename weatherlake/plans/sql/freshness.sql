-- Latest date and latest hour of that date, per town and overall (town NULL).
WITH per_city AS (
    SELECT city, max(date) AS latest_date FROM hourly GROUP BY city
), overall AS (
    SELECT NULL::VARCHAR AS city, max(date) AS latest_date FROM hourly
)
SELECT p.city, p.latest_date, (SELECT max(h.hour) FROM hourly h WHERE h.city = p.city AND h.date = p.latest_date) AS latest_hour
FROM per_city p
UNION ALL
SELECT o.city, o.latest_date, (SELECT max(h.hour) FROM hourly h WHERE h.date = o.latest_date) FROM overall o
