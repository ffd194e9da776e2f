-- Each temperature against the median of its town and date and the median distance from it.
WITH usable AS (
    SELECT _id, city_id, CAST(created_at AS DATE) AS day, round(temp * 100)::BIGINT AS units
    FROM parsed_docs WHERE temp IS NOT NULL AND NOT isnan(temp) AND city_id IS NOT NULL AND created_at IS NOT NULL
),
usual AS (SELECT city_id, day, median(units) AS usual FROM usable GROUP BY city_id, day HAVING count(*) >= 10),
spreads AS (
    SELECT u.city_id, u.day, usual, median(abs(units - usual)) AS spread
    FROM usable u JOIN usual USING (city_id, day) GROUP BY u.city_id, u.day, usual
)
SELECT d._id, d.temp, usual / 100 AS usual_temp, spread / 100 AS spread,
    abs(units - usual) > 1000 AND abs(units - usual) > 6 * spread AS faulty
FROM stored_docs d LEFT JOIN usable u ON d._id = u._id LEFT JOIN spreads s ON u.city_id = s.city_id AND u.day = s.day
