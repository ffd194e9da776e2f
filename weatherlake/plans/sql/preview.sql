-- The twenty documents with the smallest ids.
SELECT * FROM stored_docs ORDER BY _id LIMIT 20
