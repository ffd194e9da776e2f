-- Every message decoded into typed fields, or kept aside as corrupt text.
SELECT partition, "offset",
    CASE WHEN dec THEN f_created_at END AS created_at, CASE WHEN dec THEN f_city_id END AS city_id,
    CASE WHEN dec THEN f_city_name END AS city_name, CASE WHEN dec THEN f_lat END AS lat,
    CASE WHEN dec THEN f_lon END AS lon, CASE WHEN dec THEN f_country END AS country,
    CASE WHEN dec THEN f_temp END AS temp, CASE WHEN dec THEN f_max_temp END AS max_temp,
    CASE WHEN dec THEN f_min_temp END AS min_temp, CASE WHEN dec THEN f_feels_like END AS feels_like,
    CASE WHEN dec THEN f_humidity END AS humidity,
    CASE WHEN NOT dec THEN text END AS corrupt
FROM (SELECT *, is_object AND NOT coalesce(any_bad, false) AS dec FROM msg_classified)
