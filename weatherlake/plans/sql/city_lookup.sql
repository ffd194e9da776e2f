-- Town name for every stored document, NULL for unknown ids.
SELECT d._id, d.city_id, c.city_name AS city FROM stored_docs d LEFT JOIN cities c ON d.city_id = c.city_id
