-- The whole collection as exported for the run date, read back.
SELECT
    DATE '2024-03-29' AS snapshot_date,
    CASE WHEN regexp_full_match(_id, '\{\s*"\$oid"\s*:\s*"[0-9a-fA-F]{24}"\s*\}')
         THEN '{"$oid":"' || regexp_extract(_id, '"([0-9a-fA-F]{24})"', 1) || '"}' ELSE _id END AS _id,
    created_at, city_id, city_name, lat, lon, country, temp, max_temp, min_temp, feels_like, humidity
FROM stored_docs
