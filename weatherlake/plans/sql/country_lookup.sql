-- Country name for every stored document's code, matched exactly.
SELECT d._id, d.country AS code, k.country_name AS country FROM stored_docs d LEFT JOIN countries k ON d.country = k.country_code
