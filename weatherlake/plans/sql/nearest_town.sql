-- The nearest of all towns within 50 km, for readings without a known town id.
WITH lost AS (SELECT _id, lat, lon FROM stored_docs WHERE city_id IS NULL OR city_id NOT IN (SELECT city_id FROM cities)),
valid AS (SELECT * FROM lost WHERE NOT isnan(lat) AND NOT isnan(lon) AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
pairs AS (
    SELECT _id, city_id, city_name, 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(v.lat - c.lat) / 2), 2)
        + cos(radians(v.lat)) * cos(radians(c.lat)) * pow(sin(radians(v.lon - c.lon) / 2), 2)))) AS km
    FROM valid v CROSS JOIN cities c
),
nearest AS (SELECT * FROM pairs WHERE km <= 50 QUALIFY row_number() OVER (PARTITION BY _id ORDER BY km, city_id) = 1)
SELECT l._id, n.city_id, n.city_name AS city, n.km AS distance_km FROM lost l LEFT JOIN nearest n USING (_id)
