-- The whole document collection.
SELECT * FROM stored_docs
