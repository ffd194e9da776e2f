-- Shared CTEs: hourly temperatures with holes of up to six hours filled in.
hour_steps AS (
    SELECT city, date + hour * INTERVAL 1 HOUR AS h, temp_C,
        lead(date + hour * INTERVAL 1 HOUR) OVER w AS next_h, lead(temp_C) OVER w AS next_C
    FROM hourly WHERE temp_C IS NOT NULL WINDOW w AS (PARTITION BY city ORDER BY date, hour)
),
filled_hours AS (
    SELECT city, h, temp_C, false AS filled FROM hour_steps
    UNION ALL
    SELECT city, h + n * INTERVAL 1 HOUR, temp_C + (next_C - temp_C) * n / date_diff('hour', h, next_h), true
    FROM hour_steps, unnest([1, 2, 3, 4, 5, 6]) AS t(n)
    WHERE n < date_diff('hour', h, next_h) AND date_diff('hour', h, next_h) <= 7
)
