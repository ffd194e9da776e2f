-- Daily means per town id, with the commonest name of that date or else of the latest date before it.
WITH dated AS (
    SELECT CAST(r.created_at AS DATE) AS date, d.city_id, upper(trim(d.city_name)) AS name, r.temp_C
    FROM stored_docs d JOIN (SELECT p._id, p.created_at, round(p.temp::DECIMAL(18,6) - 273.15, 2) AS temp_C FROM parsed_docs p) r USING (_id)
    WHERE d.city_id IS NOT NULL AND r.created_at IS NOT NULL
),
named AS (
    SELECT city_id, date, name
    FROM (SELECT city_id, date, name, count(*) AS votes FROM dated WHERE name <> '' GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY city_id, date ORDER BY votes DESC, name) = 1
),
daily AS (
    SELECT date, city_id, count(*) AS readings, avg(temp_C)::DOUBLE AS temp_C FROM dated GROUP BY ALL
)
SELECT daily.date, daily.city_id, named.name AS city, readings, temp_C
FROM daily ASOF LEFT JOIN named ON daily.city_id = named.city_id AND daily.date >= named.date
